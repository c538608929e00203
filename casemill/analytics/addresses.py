"""Address-level analytics. Addresses are locations normalized for padding and case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.functions.evaluation import pushdown_barrier
from casemill.functions.geo import has_valid_coordinates
from casemill.functions.reports import normalized_address
from casemill.operators.ranking import first_per_group, rank_by_count
from casemill.operators.skew import lookup_join


def _with_valid_address(reports: DataFrame) -> DataFrame:
    return reports.withColumn("address", pushdown_barrier(normalized_address())).dropna(
        subset="address"
    )


def compute_address_concentration(reports: DataFrame) -> DataFrame:
    """Rank addresses by report count and compute their cumulative share of reports."""
    address_stats = (
        _with_valid_address(reports)
        .groupBy("address")
        .agg(
            F.count("*").alias("reports"),
            F.min("dateocc").alias("first_date"),
            F.max("dateocc").alias("last_date"),
        )
    )
    return rank_by_count(materialize(address_stats, "addresses"), "reports").select(
        *address_stats.columns, F.col("rank").alias("address_rank"), "cumulative_share"
    )


def fill_missing_coordinates(reports: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates from the address's most frequent ones, if any.

    Only reports that lack valid coordinates are returned. ``support`` is the number of geocoded
    reports at the same address that have the imputed coordinates.
    """
    coordinate_counts = (
        _with_valid_address(reports.filter(has_valid_coordinates()))
        .groupBy("address", "lat", "lon")
        .agg(F.count("*").alias("support"))
    )
    modal_coordinates = first_per_group(
        coordinate_counts, ["address"], [F.desc("support"), "lat", "lon"]
    )
    ungeocoded = reports.filter(~has_valid_coordinates()).select(
        "dr_no", normalized_address().alias("address")
    )
    return (
        lookup_join(ungeocoded, modal_coordinates, ["address"], "left")
        .select("dr_no", "lat", "lon", "support")
        .fillna({"support": 0})
    )
