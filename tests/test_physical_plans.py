"""Tests for physical plan properties that determine whether a job scales to large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from casemill.model.star import LINKS
from casemill.operators.skew import salted_join
from casemill.plans.publishing import publish_reports, read_published_reports
from casemill.queries.catalog import all_queries
from tests.builders import links, reports


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_physical_plan(
        all_queries()[query](spark, str(data_root / "sf0.001"))
    )


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        "parse_json_records",
        "clean_records",
        "clean_typed_records",
        "implausible_reports",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", ["drop_corrupt_records", "clean_typed_records"])
def test_json_is_parsed_once_per_line(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        ("hotspots", "lat:double,lon:double"),
        ("period_trend", "dateocc:date"),
        ("dim_areas", "area:string,area_name:string"),
    ],
)
def test_scan_prunes_unused_columns(plan_of, query, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(query)) == [columns]


def test_small_lookup_shuffles_only_lookup_keys(spark, store):
    with store.writer() as writer:
        writer.append(LINKS, links(spark, (1, 510)))
    plan = get_physical_plan(
        store.lookup(LINKS, spark.range(20).selectExpr("id % 5 AS dr_no"))
    )
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "BroadcastHashJoin"),
    ) == (1, 1)


def test_month_filter_prunes_partitions(spark, tmp_path):
    publish_reports(reports(spark, {}), str(tmp_path))
    march_df = read_published_reports(spark, str(tmp_path)).filter("month = 3")
    assert re.search(r"PartitionFilters: .*month#\d+ = 3", get_physical_plan(march_df))


@pytest.mark.parametrize("query", ["star_split", "missing_keys"])
def test_raw_reports_are_scanned_once(plan_of, query):
    assert (
        len(re.findall(r"ReadSchema: .*(?:weapon_used_cd|crm_cd)", plan_of(query))) == 1
    )


@pytest.mark.parametrize(("length", "broadcasts"), [(10, 1), (400_000, 0)])
def test_salted_join_broadcasts_only_when_byte_size_is_small(spark, length, broadcasts):
    wide_df = spark.range(100).selectExpr(
        "id", f"array(repeat('x', {length})) AS items"
    )
    plan = get_physical_plan(salted_join(spark.range(100), wide_df, ["id"]))
    assert count_operators(plan, "BroadcastHashJoin") == broadcasts
