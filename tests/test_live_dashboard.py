"""Tests for the live dashboard's scan volume and handling of edge-case reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from casemill.analytics.live_dashboard import build_dashboard_panels
from casemill.model.star import LINKS, REPORTS
from casemill.plans.features import add_features
from casemill.plans.star_load import import_tables
from tests.builders import links, reports
from tests.support import collect_rows, count_action_input_rows


def test_refresh_scans_reports_at_most_twice(spark, store):
    reports_df = reports(spark, {}).withColumn(
        "dr_no", F.explode(F.sequence(F.lit(1), F.lit(1_000)))
    )
    import_tables(
        store, {REPORTS: add_features(reports_df), LINKS: links(spark, (1, 510))}
    )
    input_row_count = count_action_input_rows(
        spark, lambda: build_dashboard_panels(spark, store.root).collect()
    )
    assert 1_000 <= input_row_count < 2_100


def test_panels_count_duplicate_reports_and_group_nulls_separately(spark, store):
    reports_df = reports(
        spark,
        {"dr_no": 1},
        {"dr_no": 1},
        {"dr_no": None, "timeocc": 1259, "lat": 34.0599, "lon": -118.2401},
        dict.fromkeys(("timeocc", "areaid", "dateocc", "lat", "lon")),
        {"lat": -34.05, "lon": 0.0},
        {"lat": 0.0},
        {"lat": float("nan")},
        {"lat": 0.001},
    )
    import_tables(
        store,
        {REPORTS: add_features(reports_df), LINKS: links(spark, (1, 510), (4, 510))},
    )
    assert collect_rows(build_dashboard_panels(spark, store.root)) == [
        ("area_ranking", "", None, 1),
        ("area_ranking", "1", None, 7),
        ("category_trend", "510", "flat", 2),
        ("hotspots", "0:-11825", "2", 1),
        ("hotspots", "3405:-11825", "1", 3),
        ("period_trend", "day:2020-03-01", None, 7),
        ("period_trend", "week:2020-02-24", None, 7),
        ("time_of_day_profile", "", "evening", 1),
        ("time_of_day_profile", "12", "afternoon", 7),
        ("top_crime_types", "510", None, 2),
    ]
