"""Top-k, ranking and global aggregates that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark plans this as a window group limit: each map task keeps only its local top ``k`` rows
    per group, so large groups are pruned before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with the same map-side pruning as ``top_per_group``."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Only those go to a single partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", row_number)


def with_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a global 1-based row number.

    Only the row counts of the range partitions are processed in a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_columns), "ranges")
    sizes = indexed.groupBy("_range").agg(
        F.min("_row").alias("first"), F.count("*").alias("rows")
    )
    offset = (
        F.sum("rows").over(Window.orderBy("_range"))
        - F.col("rows")
        - F.col("first")
        + 1
    )
    offsets = F.broadcast(sizes.select("_range", offset.alias("_shift")))
    row_number = (F.col("_row") + F.col("_shift")).alias("position")
    return indexed.join(offsets, "_range").select(*df.columns, row_number)


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return aggregates over all of ``df`` as a struct column that can be selected on any row.

    The result is a scalar subquery. If ``df`` is grouped and the aggregates read all its measures,
    Spark reuses the grouping's shuffle in the outer query instead of scanning twice.
    """
    return df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank`` by descending count, and the ``cumulative_share`` of the total, ties included.

    Only the distinct counts are sorted and broadcast. Distinct integer counts that sum to at most
    N number fewer than sqrt(2N): 1.5 million for a total of one trillion.
    """
    running_window = Window.orderBy(F.desc(count_col))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(F.col(count_col) * F.col("ties"))
    histogram = df.groupBy(count_col).agg(F.count("*").alias("ties"))
    ranks = histogram.select(
        count_col,
        (F.sum("ties").over(running_window) - F.col("ties") + 1).alias("rank"),
        (total.over(running_window) / total.over(full_window)).alias(
            "cumulative_share"
        ),
    )
    return df.join(F.broadcast(ranks), count_col)
