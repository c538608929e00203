"""Distributed prefix sums in random key order, for groups too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize, get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def compute_range_totals(
    df: DataFrame, group_col: str, key_col: str, amount: Column
) -> DataFrame:
    """Split each group into key ranges and compute their ``total`` and prefix sum, ``before``.

    The key is a uniform bigint hash, so its leading bits give balanced ranges without sampling.
    Each group has a few ranges per shuffle partition, regardless of its row count.
    """
    totals = df.groupBy(group_col, _key_range(df, key_col)).agg(
        F.sum(amount).alias("total")
    )
    range_offset = _exclusive_prefix_sum(F.col("total"), [group_col], "key_range")
    return materialize(totals.withColumn("before", range_offset), "range-totals")


def with_prefix_sums(
    df: DataFrame, totals: DataFrame, group_col: str, key_col: str, amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum within each group, and any extra ``totals`` columns.

    ``totals`` must come from ``compute_range_totals`` with the same arguments. The group column
    must not contain nulls. The join and the sort within each range share one shuffle.
    """
    join_keys = [group_col, "key_range"]
    joined = df.select("*", _key_range(df, key_col)).join(
        totals.drop("total"), join_keys
    )
    return joined.withColumn(
        "before", F.col("before") + _exclusive_prefix_sum(amount, join_keys, key_col)
    )


def _key_range(df: DataFrame, key_col: str) -> Column:
    bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    return F.shiftright(key_col, 64 - bits).alias("key_range")


def _exclusive_prefix_sum(
    amount: Column, partition_cols: list[str], order_col: str
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(running_window) - amount
