"""Approximate aggregates from fixed-size sketches for low-latency dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.analytics.offences import DELAY_PERCENTILES
from casemill.analytics.overview import ALL
from casemill.functions.reports import delay_days

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_victim_sketches(reports: DataFrame) -> DataFrame:
    """Count known-victim reports and build a HyperLogLog victim sketch per area and month."""
    victim_reports = reports.filter(
        (F.col("victid") != 0) & F.col("dateocc").isNotNull()
    )
    return victim_reports.groupBy(
        "areaid", F.trunc("dateocc", "month").alias("month")
    ).agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg("victid", HLL_LG_CONFIG_K).alias("victims"),
    )


def estimate_distinct_victims(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct victims by area, by year, by both and overall.

    Filter the sketches first to query a different range of months.
    """
    dimensions = {
        "area": F.col("areaid").cast("string"),
        "year": F.year("month").cast("string"),
    }
    return (
        sketches.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("reports").alias("reports"),
            F.hll_sketch_estimate(F.hll_union_agg("victims")).alias("victims"),
        )
        .fillna(ALL, subset=list(dimensions))
    )


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the reporting delay per area and year."""
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    delay_stats = (
        reports.filter(delay_days() >= 0)
        .groupBy("areaid", F.year("dateocc").alias("year"))
        .agg(
            F.count("*").alias("reports"),
            F.percentile_approx(delay_days(), probabilities, PERCENTILE_ACCURACY).alias(
                "days"
            ),
        )
    )
    percentile_cols = (
        F.col("days")[i].alias(f"p{p}_days") for i, p in enumerate(DELAY_PERCENTILES)
    )
    return delay_stats.select("areaid", "year", "reports", *percentile_cols)
