"""Write plain Parquet tables that any tool can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casemill.operators.skew import repartition_with_salt


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    keep_others: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_columns``, with few files per partition.

    Overwrites the table at ``path``. With ``keep_others``, uses dynamic partition overwrite to
    replace only the partitions present in ``df``.
    """
    (
        repartition_with_salt(df, partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*partition_columns)
        .parquet(path)
    )
