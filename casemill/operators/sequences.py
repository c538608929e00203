"""Skew-tolerant window operators over the ordered rows of each key.

A plain window sends all rows of a key to one task. These operators first split hot keys into
blocks of consecutive rows. Windows then run per block, and a one-row summary of each block
propagates counts and adjacent rows across block boundaries. Without hot keys, a plain window
is used.

Keys must not be null, and ``order_by`` must be unique within a key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize, get_shuffle_partitions
from casemill.operators.skew import MAX_KEY_ROWS, HotKeys

_BLOCK = "_block"
_BLOCKS_PER_TASK = 4


def with_predecessor(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Add ``nth`` (the 1-based row number within the key), ``previous`` and ``earliest``.

    ``previous`` is a struct of the preceding row's ``order_by`` and ``columns``, or null if there
    is no such row. ``earliest`` is the same struct for the key's first row.
    """
    blocks = _split_hot_keys(df, keys, order_by, max_key_rows)
    windowed = _with_adjacent_rows(blocks, keys, order_by, columns)
    return windowed.select(*df.columns, "nth", "previous", "earliest")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    *,
    carry: Sequence[str] = (),
    counts_as: Column | None = None,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same ``value_col``.

    Adds a 1-based ``run_no``, ``run_length``, ``previous_value``, and ``next_run``, a struct of
    the ``carry`` columns of the next run's first row. For a row that summarises a key's earlier
    history, ``counts_as`` gives the number of runs it represents, so that numbering continues.
    """
    blocks = _split_hot_keys(df, keys, order_by, max_key_rows)
    previous_value = F.col("previous")[value_col]
    run_starts = (
        _with_adjacent_rows(blocks, keys, order_by, [value_col])
        .filter(
            F.col("previous").isNull() | ~previous_value.eqNullSafe(F.col(value_col))
        )
        .select(
            *blocks.columns,
            previous_value.alias("previous_value"),
            (F.col("key_rows") - F.col("nth") + 1).alias("_rows_left"),
        )
    )
    rows_after_run = F.coalesce("following._rows_left", F.lit(0))
    return _with_adjacent_rows(
        run_starts, keys, order_by, [*carry, "_rows_left"], counts_as
    ).select(
        *df.columns,
        F.col("nth").alias("run_no"),
        (F.col("_rows_left") - rows_after_run).alias("run_length"),
        "previous_value",
        F.col("following").dropFields("_rows_left").alias("next_run"),
    )


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_key_rows: int
) -> DataFrame:
    """Assign the rows of hot keys a block ID that increases with ``order_by``."""
    hot_keys = HotKeys.among(df.groupBy(*keys).count(), keys, max_key_rows)
    if not hot_keys:
        return df
    is_hot = hot_keys.is_hot()
    num_tasks = min(
        get_shuffle_partitions(df.sparkSession),
        sum(hot_keys.sizes.values()) / max_key_rows,
    )
    num_blocks = math.ceil(_BLOCKS_PER_TASK * num_tasks)
    partitioned = df.filter(is_hot).repartitionByRange(num_blocks, *keys, *order_by)
    # Range boundaries vary between evaluations, so materialize to keep the block IDs stable.
    hot_blocks = materialize(
        partitioned.withColumn(_BLOCK, F.spark_partition_id()), "blocks"
    )
    return df.filter(~is_hot).unionByName(hot_blocks, allowMissingColumns=True)


def _with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add weighted row counts and the ``earliest``, ``previous`` and ``following`` row structs.

    ``nth`` is the running sum of ``weight`` within the key, and ``key_rows`` is its total.
    """
    weight = F.lit(1) if weight is None else weight
    row_struct = F.struct(*dict.fromkeys([*order_by, *columns]))
    has_blocks = _BLOCK in df.columns
    block_keys = [*keys, _BLOCK] if has_blocks else list(keys)

    within_block = _build_window_columns(
        block_keys, order_by, weight, first=row_struct, last=row_struct
    )
    if not has_blocks:
        return df.withColumns(within_block)

    summaries = (
        df.filter(F.col(_BLOCK).isNotNull())
        .groupBy(*block_keys)
        .agg(
            F.sum(weight).alias("weight"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
    )
    across_blocks = _build_window_columns(
        keys, [_BLOCK], F.col("weight"), F.col("first"), F.col("last")
    )
    # Safe to broadcast: at most one row per block plus one per hot key, and both are bounded.
    block_context = summaries.withColumns(across_blocks).select(
        *block_keys, F.struct("weight", *across_blocks).alias("_c")
    )
    return (
        df.withColumns(within_block)
        .join(F.broadcast(block_context), block_keys, "left")
        .withColumns(
            {
                "nth": F.col("nth")
                + F.coalesce(F.col("_c.nth") - F.col("_c.weight"), F.lit(0)),
                "key_rows": F.coalesce("_c.key_rows", "key_rows"),
                "earliest": F.coalesce("_c.earliest", "earliest"),
                "previous": F.coalesce("previous", "_c.previous"),
                "following": F.coalesce("following", "_c.following"),
            }
        )
        .drop("_c")
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    first: Column,
    last: Column,
) -> dict[str, Column]:
    """Build window expressions over rows or blocks, given the first and last row of each."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "nth": F.sum(weight).over(running_window),
        "key_rows": F.sum(weight).over(full_window),
        "earliest": F.first(first).over(running_window),
        "previous": F.lag(last).over(window),
        "following": F.lead(first).over(window),
    }
