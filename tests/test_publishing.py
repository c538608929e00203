"""Tests for publishing reports partitioned by calendar month."""

from __future__ import annotations

from datetime import date

from casemill.plans.publishing import (
    MonthlyStore,
    publish_reports,
    read_published_reports,
)
from tests.builders import reports
from tests.support import collect_rows


def make_report_in_month(month, **overrides):
    return {"dateocc": date(2020, month, 1), **overrides}


def test_republishing_overwrites_all_partitions(spark, tmp_path):
    publish_reports(
        reports(spark, make_report_in_month(1), make_report_in_month(2)), str(tmp_path)
    )
    publish_reports(
        reports(spark, make_report_in_month(2), {"dateocc": None}), str(tmp_path)
    )
    published_df = read_published_reports(spark, str(tmp_path))
    assert collect_rows(published_df, "dr_no", "year", "month") == [
        (1, 2020, 2),
        (2, None, None),
    ]
    assert [partition_dir.name for partition_dir in tmp_path.glob("year=2020/*")] == [
        "month=2"
    ]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    def list_partition_files(month):
        return sorted(tmp_path.glob(f"month_key={month}/*.parquet"))

    store = MonthlyStore(spark, str(tmp_path))
    store.create(
        reports(
            spark,
            make_report_in_month(1),
            make_report_in_month(2),
            make_report_in_month(3),
            make_report_in_month(3),
        )
    )
    january_files = list_partition_files("2020-01")
    updates_df = reports(
        spark, {"dr_no": 2, "dateocc": None}, make_report_in_month(4, dr_no=3)
    )

    affected_months_df = store.refresh(updates_df, order=["daterptd"])

    assert collect_rows(affected_months_df) == [
        ("2020-02", 1),
        ("2020-03", 1),
        ("2020-04", 0),
        ("unknown", 0),
    ]
    assert january_files and list_partition_files("2020-01") == january_files
    assert collect_rows(store.read(), "dr_no", "month_key") == [
        (1, "2020-01"),
        (2, "unknown"),
        (3, "2020-04"),
        (4, "2020-03"),
    ]
