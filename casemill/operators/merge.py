"""Merge a batch into a target table by key. Keys must be non-null, and unique in the target."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.ranking import first_per_group


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last."""
    return first_per_group(df, key, [F.desc(name) for name in order_by])


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in the batch.

    If the batch keys fit within Spark's broadcast threshold, the target is scanned without a
    shuffle. Otherwise this falls back to a shuffle join.
    """
    return target.join(batch.select(*key).distinct(), list(key), "left_semi")


def filter_new_rows(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target.

    An anti join cannot broadcast its left side, so the target keys are first filtered to those
    in the batch. This avoids shuffling a large table for a small batch.
    """
    return batch.join(
        filter_by_batch_keys(target.select(*key), batch, key), list(key), "left_anti"
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys and fully overwrite existing rows, including with nulls.

    The batch is deduplicated by key, keeping the greatest row by ``order_by``, then by value.
    """
    deduplicated = deduplicate_by_key(batch, target.columns, key, order_by)
    unmatched = target.join(batch.select(*key).distinct(), list(key), "left_anti")
    return deduplicated.unionByName(unmatched)


def insert_new(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys, deduplicated as in ``upsert``. Existing rows are unchanged."""
    deduplicated = deduplicate_by_key(batch, target.columns, key, order_by)
    return target.unionByName(filter_new_rows(deduplicated, target, key))


def deduplicate_by_key(
    batch: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` from the latest row per key, breaking ties by value for determinism."""
    sort_cols = [*order_by, *(name for name in columns if name not in key)]
    if not sort_cols:
        return batch.select(*columns).distinct()
    return latest_per_key(batch, key, sort_cols).select(*columns)


def classify_changes(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column with each row's upsert outcome: inserted, updated or unchanged.

    If ``target`` is large, filter it to the batch keys first.
    """
    values = F.struct(*(name for name in target.columns if name not in key))
    existing = target.select(*key, values.alias("_before"))
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        batch.join(existing, list(key), "left")
        .withColumn("action", action)
        .drop("_before")
    )
