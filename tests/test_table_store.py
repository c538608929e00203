"""Tests for key-based merges on DataFrames and stored Parquet tables."""

from __future__ import annotations

from math import nan
from random import Random

import pytest
from pyspark.sql import functions as F

from casemill.model.table import Table
from casemill.operators import merge
from casemill.operators.integrity import missing_keys
from casemill.plans.table_merge import with_upsert_actions, insert_batch, upsert_batch
from casemill.sources.table_store import TableStore
from casemill.sources.warehouse import StreamBatch
from tests.builders import make_df
from tests.support import collect_rows

NOTES = Table("notes", key=("id",), columns={"id": "bigint", "note": "string"})
SCORES = Table("scores", key=("id",), columns={"id": "bigint", "score": "double"})


def make_notes(spark, *rows):
    return make_df(spark, NOTES.schema, rows)


def test_upsert_overwrites_with_nulls_and_breaks_ties_by_value(spark):
    target = make_notes(spark, (1, "a"), (2, "b"))
    batch = make_notes(spark, (1, None), (3, "y"), (3, "x"))
    assert collect_rows(merge.upsert(target, batch, ["id"])) == [
        (1, None),
        (2, "b"),
        (3, "y"),
    ]
    assert collect_rows(merge.insert_new(target, batch, ["id"])) == [
        (1, "a"),
        (2, "b"),
        (3, "y"),
    ]


def test_upsert_order_column_takes_precedence_over_values(spark):
    batch = make_df(spark, f"{NOTES.schema}, position int", [(1, "z", 1), (1, "a", 2)])
    assert collect_rows(
        merge.upsert(make_notes(spark), batch, ["id"], ["position"])
    ) == [(1, "a")]


def test_null_key_counts_as_missing(spark):
    child = make_notes(spark, (1, ""), (1, ""), (2, ""), (None, ""))
    assert collect_rows(missing_keys(child, make_notes(spark, (2, "")), "id")) == [
        (None,),
        (1,),
    ]


@pytest.mark.parametrize(("small", "per_folder"), [(0, 100), (30, 100), (0, 2)])
def test_store_matches_reference_dict_across_random_merges(
    spark, tmp_path, small, per_folder
):
    store = TableStore(
        spark, str(tmp_path), 3, small_table_rows=small, rows_per_folder=per_folder
    )
    expected, rng = {}, Random(1)
    for step in range(12):
        batch = {
            key: f"step {step}" for key in rng.sample(range(40), rng.choice([0, 3, 15]))
        }
        with store.writer() as writer:
            if step % 3:
                writer.upsert(NOTES, make_notes(spark, *batch.items()))
                expected = expected | batch
            else:
                writer.insert_new(NOTES, make_notes(spark, *batch.items()))
                expected = batch | expected
        assert len(store.segments(NOTES)) <= 3
        assert collect_rows(store.read(NOTES)) == sorted(expected.items())

    matched_df = store.lookup(NOTES, spark.range(10))
    assert collect_rows(matched_df) == sorted(
        item for item in expected.items() if item[0] < 10
    )
    store.compact(NOTES)
    reopened_store = TableStore(spark, store.root)
    assert len(reopened_store.segments(NOTES)) == 1
    assert collect_rows(reopened_store.read(NOTES)) == sorted(expected.items())


def test_upsert_into_large_table_writes_only_batch_rows(spark, store):
    with store.writer() as writer:
        writer.append(NOTES, spark.range(5_000).withColumn("note", F.lit("old")))
    [initial_segment] = store.segments(NOTES)
    with store.writer() as writer:
        writer.upsert(NOTES, make_notes(spark, (1, "new")))
    base_segment, new_segment = store.segments(NOTES)
    assert (base_segment, new_segment.rows) == (initial_segment, 1)


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    with store.writer() as writer:
        writer.append(NOTES, make_notes(spark, (1, "old")))
    failing_df = spark.range(1).withColumn("score", F.raise_error("lost in mid-write"))
    with pytest.raises(Exception, match="lost in mid-write"), store.writer() as writer:
        writer.upsert(NOTES, make_notes(spark, (1, "new")))
        writer.upsert(SCORES, failing_df)
    assert collect_rows(TableStore(spark, store.root).read(NOTES)) == [(1, "old")]


def test_reads_use_snapshot_isolation(spark, store):
    with store.writer() as writer:
        writer.append(NOTES, make_notes(spark, (1, "old")))
    snapshot_df = store.read(NOTES)
    with TableStore(spark, store.root).writer() as writer:
        writer.replace(NOTES, make_notes(spark, (2, "new")))
    assert collect_rows(snapshot_df) == [(1, "old")]
    assert collect_rows(store.read(NOTES)) == [(2, "new")]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.writer() as slow_writer:
        slow_writer.append(NOTES, make_notes(spark, (1, "slower")))
        with TableStore(spark, store.root).writer() as fast_writer:
            fast_writer.append(NOTES, make_notes(spark, (1, "faster")))
    assert collect_rows(store.read(NOTES)) == [(1, "faster")]


def test_store_tracks_committed_batches_per_stream(store):
    with store.writer(StreamBatch("first", 4)):
        assert not store.holds(StreamBatch("first", 4))
    assert store.holds(StreamBatch("first", 4))
    assert not store.holds(StreamBatch("first", 5))
    assert not store.holds(StreamBatch("second", 0))


@pytest.mark.parametrize(
    ("merge_batch", "first_actions", "repeat_action"),
    [
        (upsert_batch, ["unchanged", "unchanged", "updated", "inserted"], "unchanged"),
        (insert_batch, ["ignored", "ignored", "ignored", "inserted"], "ignored"),
    ],
)
def test_replayed_batch_writes_no_new_segments(
    spark, store, merge_batch, first_actions, repeat_action
):
    with store.writer() as writer:
        writer.append(
            SCORES, make_df(spark, SCORES.schema, [(1, nan), (2, None), (3, 1.0)])
        )
    batch = make_df(spark, SCORES.schema, [(1, nan), (2, None), (3, None), (4, 1.0)])
    with store.writer() as writer:
        actions_df = merge_batch(writer, SCORES, batch)
    assert collect_rows(actions_df, "id", "action") == list(enumerate(first_actions, 1))
    segments = store.segments(SCORES)
    with store.writer() as writer:
        assert set(collect_rows(merge_batch(writer, SCORES, batch), "action")) == {
            (repeat_action,)
        }
    assert store.segments(SCORES) == segments


def test_with_upsert_actions_labels_every_stored_row(spark, store):
    with store.writer() as writer:
        writer.append(NOTES, make_notes(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = store.read(NOTES)
    with store.writer() as writer:
        upserted_df = upsert_batch(
            writer, NOTES, make_notes(spark, (2, "b"), (3, None), (4, "d"))
        )
    actions_df = with_upsert_actions(snapshot_df, upserted_df, NOTES.key)
    assert collect_rows(actions_df.drop("action")) == collect_rows(store.read(NOTES))
    assert [row[-1] for row in collect_rows(actions_df)] == [
        "kept",
        "unchanged",
        "updated",
        "inserted",
    ]


@pytest.mark.parametrize(
    ("kind", "key"),
    [("string", r"concat('O\'Hé\\', id)"), ("date", "date_from_unix_date(int(id))")],
)
def test_lookup_handles_varying_key_counts_and_types(spark, tmp_path, kind, key):
    table = Table("seen", key=("name",), columns={"name": kind})
    store = TableStore(spark, str(tmp_path), rows_per_folder=2_000)

    def make_keys(*bounds):
        return spark.range(*bounds).selectExpr(f"{key} AS name")

    with store.writer() as writer:
        writer.append(table, make_keys(12_000))
    for count in (0, 3, 400):
        assert collect_rows(store.lookup(table, make_keys(-1, count))) == collect_rows(
            make_keys(count)
        )
    assert store.lookup(table, make_keys(0)).isEmpty()


def test_unused_folders_lists_replaced_segments(spark, store):
    with store.writer() as writer:
        writer.append(NOTES, make_notes(spark, (1, "old")))
    [initial_segment] = store.segments(NOTES)
    assert store.unused_folders() == []
    with store.writer() as writer:
        writer.replace(NOTES, make_notes(spark, (2, "new")))
    assert store.unused_folders() == [f"{store.root}/{initial_segment.folder}"]
    assert collect_rows(store.as_of(1).read(NOTES)) == [(1, "old")]
