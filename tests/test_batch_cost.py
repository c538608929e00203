"""Tests that the rows read per micro-batch stay roughly constant as history grows."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from casemill.model.star import AREAS, CRIMES, LINKS
from casemill.plans.star_load import import_tables
from casemill.sources.table_store import TableStore
from casemill.streaming import alerts, dashboard, enrichment, versions
from casemill.streaming.star_load import start_star_load
from tests.builders import (
    StreamHarness,
    make_feed_lines,
    make_json_line,
    make_raw_records,
    reports,
)
from tests.support import count_job_group_input_rows


def make_history(spark, num_rows):
    base_df = reports(spark, {}).withColumn(
        "dr_no", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
    )
    report_id = F.col("dr_no").cast("bigint")
    overrides = dict.fromkeys(("dr_no", "victid"), report_id)
    overrides |= {"location": report_id.cast("string"), "crmcd": F.lit(510)}
    return base_df.withColumns(overrides)


def star_load(store, stored):
    import_tables(store, {LINKS: stored})
    return partial(start_star_load, target=store, quarantine=store)


def dashboard_refresh(store, stored):
    dashboard.seed_dashboard(store, stored.drop("crmcd"), LINKS.conform(stored))
    return partial(dashboard.start_dashboard_refresh, store=store)


def status_changes(store, stored):
    return partial(versions.start_status_changes, reports=stored, store=store)


def area_alerts(store, stored):
    return partial(alerts.start_area_alerts, reports=stored, store=store)


def enriching(store, stored):
    dimensions = {
        "areas": AREAS.empty(store.spark),
        "crimes": CRIMES.empty(store.spark),
    }
    return partial(
        enrichment.start_enrichment, reports=stored, store=store, **dimensions
    )


@pytest.mark.parametrize(
    "job", [star_load, dashboard_refresh, status_changes, area_alerts, enriching]
)
def test_rows_read_per_batch_do_not_scale_with_history(spark, tmp_path, job):
    takes_lines = job in (star_load, dashboard_refresh)
    batch_df = (
        make_feed_lines(spark, make_json_line())
        if takes_lines
        else make_raw_records(spark, {})
    )
    rows_read = []
    for num_rows in (20_000, 200_000):
        store = TableStore(
            spark, str(tmp_path / f"store-{num_rows}"), rows_per_folder=30_000
        )
        query = StreamHarness(
            tmp_path / str(num_rows), job(store, make_history(spark, num_rows))
        ).deliver(batch_df)
        rows_read.append(count_job_group_input_rows(spark, str(query.runId)))
    assert 0 < rows_read[1] <= 1.5 * rows_read[0] < 10_000


def test_multi_key_lookup_prunes_unrelated_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), rows_per_folder=100)
    import_tables(store, {LINKS: make_history(spark, 6_400)})
    matched_df = store.lookup(LINKS, spark.range(1, 9).toDF("dr_no"))
    assert matched_df.count() == 8
    assert len(matched_df.inputFiles()) <= 8 < 64 <= len(store.read(LINKS).inputFiles())
