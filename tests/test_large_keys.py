"""Tests that skew-aware operators return the same results as their standard equivalents."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from casemill.execution import run_concurrently
from casemill.operators.ranking import rank_by_count
from casemill.operators.sequences import collapse_runs, with_predecessor
from casemill.operators.skew import repartition_with_salt, lookup_join, salted_join
from tests.builders import make_df
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key int, id int, value string"

QUERIES_THAT_SPLIT_KEYS = (
    "crime_series",
    "density_clusters",
    "stream_address_bursts",
    "stream_area_alerts",
    "stream_drop_resends",
    "stream_enrich_reports",
    "stream_status_changes",
    "double_filed_reports",
    "fill_missing_coordinates",
    "hotspot_regions",
    "near_repeats",
    "repeat_victims",
    "report_field_changes",
    "report_status_history",
    "similar_method_reports",
)


@pytest.fixture(scope="module")
def events():
    """Return events skewed towards keys 1 and 2, with long runs that span block boundaries."""
    rng = Random(1)
    values = ["a"] * 20 + ["b", None]
    keys = (rng.choice([1, 1, 2, rng.randrange(3, 40)]) for _ in range(600))
    return sorted((key, i, rng.choice(values)) for i, key in enumerate(keys))


def group_by_key(events):
    return (list(rows) for _, rows in groupby(events, itemgetter(0)))


@pytest.mark.parametrize("max_key_rows", [20, 10_000])
def test_predecessors_are_found_across_blocks(spark, events, max_key_rows):
    result_df = with_predecessor(
        make_df(spark, SCHEMA, events), ["key"], ["id"], [], max_key_rows
    )
    expected = (
        (row[1], i + 1, rows[i - 1][1] if i else None, rows[0][1])
        for rows in group_by_key(events)
        for i, row in enumerate(rows)
    )
    assert_same_rows(
        collect_rows(result_df, "id", "nth", "previous.id", "earliest.id"), expected
    )


@pytest.mark.parametrize("max_key_rows", [20, 10_000])
def test_runs_continue_across_blocks(spark, events, max_key_rows):
    runs_df = collapse_runs(
        make_df(spark, SCHEMA, events),
        ["key"],
        ["id"],
        "value",
        max_key_rows=max_key_rows,
    )
    expected = []
    for rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, itemgetter(2))]
        start_ids = [run[0][1] for run in runs] + [None]
        expected += [
            (start_ids[i], i + 1, len(run), start_ids[i + 1])
            for i, run in enumerate(runs)
        ]
    assert_same_rows(
        collect_rows(runs_df, "id", "run_no", "run_length", "next_run.id"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("counts_are_known", [False, True])
def test_salted_lookup_join_matches_standard_join(spark, events, how, counts_are_known):
    events_df = make_df(spark, SCHEMA, events + [(None, i, "a") for i in range(50)])
    lookup_df = make_df(
        spark, "key int, label string", [(1, "one"), (5, "five"), (None, "none")]
    )
    counts_df = events_df.groupBy("key").count() if counts_are_known else None
    joined_df = lookup_join(
        events_df, lookup_df, ["key"], how, counts=counts_df, max_rows=10
    )
    assert collect_rows(joined_df) == collect_rows(
        events_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_salted_join_emits_each_match_once(spark, events, max_rows):
    left_df = make_df(
        spark, "key int, side string", [(1, "x"), (1, "x"), (2, "y"), (99, "z")]
    )
    right_df = make_df(spark, SCHEMA, events)
    joined_df = salted_join(left_df, right_df, ["key"], max_rows)
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(6_000).withColumn("key", F.col("id") % 1)
    joined_df = lookup_join(
        skewed_df, session.range(5).toDF("key"), ["key"], max_rows=50
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(count for (count,) in collect_rows(partition_counts_df, "count")) < 3_000


def test_repartition_with_salt_splits_only_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(1_000).withColumn("is_hot", F.col("id") % 20 != 0)
    salted_df = repartition_with_salt(skewed_df, ["is_hot"], max_rows=100).withColumn(
        "task", F.spark_partition_id()
    )
    key_partitions = {(row.is_hot, row.task) for row in salted_df.collect()}
    assert sorted(is_hot for is_hot, _ in key_partitions) == [False, True, True, True]


def test_tied_counts_have_same_rank_and_cumulative_share(spark):
    counts_df = make_df(
        spark, "name string, n bigint", [("a", 5), ("b", 2), ("c", 2), ("d", 1)]
    )
    assert collect_rows(
        rank_by_count(counts_df, "n"), "name", "rank", "cumulative_share"
    ) == [
        ("a", 1, 0.5),
        ("b", 2, 0.9),
        ("c", 2, 0.9),
        ("d", 4, 1.0),
    ]


def test_salting_supports_map_columns(spark):
    df = spark.range(50).selectExpr("id % 2 AS key", "map('id', id) AS details")
    assert (
        lookup_join(df, spark.range(1).toDF("key"), ["key"], max_rows=5).count() == 25
    )
