"""Publish reports as date-partitioned Parquet so readers can prune partitions by month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.functions.reports import or_unknown
from casemill.model.star import BASE_REPORTS, REPORTS
from casemill.operators.merge import latest_per_key
from casemill.plans.features import add_features
from casemill.sources.parquet_folders import write_partitioned


def publish_reports(reports: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the reports and their features, partitioned by year and month."""
    write_partitioned(add_features(reports), path, ["year", "month"])


def read_published_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the published reports. Filtering on ``year`` or ``month`` prunes partitions."""
    return spark.read.schema(REPORTS.schema).parquet(path).select(*REPORTS.columns)


@dataclass(frozen=True)
class MonthlyStore:
    """A report store partitioned by ``month_key`` (``yyyy-MM`` or ``unknown``)."""

    spark: SparkSession
    path: str

    def create(self, reports: DataFrame) -> None:
        """Write the reports, overwriting any existing data."""
        write_partitioned(_with_month_key(reports), self.path, ["month_key"])

    def read(self) -> DataFrame:
        """Read the stored reports with their ``month_key``."""
        return self.spark.read.schema(
            f"{BASE_REPORTS.schema}, month_key string"
        ).parquet(self.path)

    def refresh(self, versions: DataFrame, order: Sequence[str]) -> DataFrame:
        """Upsert the latest version of each report, rewriting only the affected partitions.

        Returns the affected months. ``moved_out`` counts reports that moved to another month.
        """
        latest = BASE_REPORTS.conform(latest_per_key(versions, ["dr_no"], order))
        updates = materialize(_with_month_key(latest), "winners")
        stored = self.read()
        affected_months = materialize(
            _find_affected_months(stored, updates), "touched-months"
        )
        months = _collect_month_keys(affected_months)

        merged = (
            stored.filter(_is_in_months(months))
            .join(updates, "dr_no", "left_anti")
            .unionByName(updates)
        )
        # Only a partition with no incoming rows can become empty.
        delete_only_months = _collect_month_keys(
            affected_months.filter(~F.col("receives"))
        )
        empty_months = delete_only_months - _collect_month_keys(
            merged.filter(_is_in_months(delete_only_months))
        )

        write_partitioned(merged, self.path, ["month_key"], keep_others=True)
        empty_df = BASE_REPORTS.empty(self.spark)
        for month in empty_months:
            empty_df.write.mode("overwrite").parquet(f"{self.path}/month_key={month}")
        return affected_months.drop("receives")


def _find_affected_months(stored: DataFrame, updates: DataFrame) -> DataFrame:
    new_months = updates.select("dr_no", F.col("month_key").alias("new_month"))
    old_months = stored.join(new_months, "dr_no").select(
        "month_key", (F.col("month_key") != F.col("new_month")).alias("moves")
    )
    return (
        old_months.unionByName(updates.select("month_key"), allowMissingColumns=True)
        .groupBy("month_key")
        .agg(
            F.count_if("moves").alias("moved_out"),
            F.some(F.col("moves").isNull()).alias("receives"),
        )
    )


def _collect_month_keys(df: DataFrame) -> set[str]:
    """Collect distinct month keys to the driver, which is safe given their low cardinality."""
    return {row.month_key for row in df.select("month_key").distinct().collect()}


def _is_in_months(months: set[str]) -> Column:
    return F.col("month_key").isin(sorted(months))


def _with_month_key(reports: DataFrame) -> DataFrame:
    return reports.withColumn("month_key", month_key())


def month_key() -> Column:
    """Return the expression for a report's monthly partition key."""
    return or_unknown(F.substring(F.col("dateocc").cast("string"), 1, len("yyyy-MM")))
