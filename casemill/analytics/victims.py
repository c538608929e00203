"""Victim demographics and repeat victimization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.reports import or_unknown
from casemill.functions.text import tidy
from casemill.operators.sequences import with_predecessor
from casemill.operators.skew import lookup_join

# Inclusive bounds of each age band. Ages outside these ranges are treated as unknown.
AGE_BANDS = ((1, 17), (18, 29), (30, 44), (45, 64), (65, 110))


def summarize_victim_demographics(export: DataFrame) -> DataFrame:
    """Count distinct reports in a typed export by offence class, age band, sex and descent."""
    age = F.col("vict_age")
    age_band = F.coalesce(
        *(F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS)
    )
    counts = (
        export.filter(F.col("dr_no").isNotNull())
        .groupBy(
            F.coalesce("part_1_2", F.lit(0)).alias("part_1_2"),
            or_unknown(age_band).alias("age_band"),
            *(
                or_unknown(tidy(F.col(name))).alias(name)
                for name in ("vict_sex", "vict_descent")
            ),
        )
        .agg(F.count_distinct("dr_no").alias("reports"))
    )
    class_total = F.sum("reports").over(Window.partitionBy("part_1_2"))
    return counts.withColumn("share", F.col("reports") / class_total)


def repeat_victims(reports: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute repeat victimization metrics for each dated report with a known victim.

    ``nth`` is the report's sequence number for that victim, ``gap_days`` is the number of days
    since their previous report, and ``prior_year`` is their report count in the preceding
    ``lookback_days``, excluding the current day.
    """
    victim_reports = reports.filter(
        (F.col("victid") != 0) & F.col("dateocc").isNotNull()
    ).select("dr_no", "victid", "timeocc", F.unix_date("dateocc").alias("day"))
    sequenced_reports = with_predecessor(
        victim_reports, ["victid"], ["day", "timeocc", "dr_no"]
    ).select(
        "dr_no",
        "victid",
        "day",
        "nth",
        F.col("previous.dr_no").alias("previous_dr_no"),
        (F.col("day") - F.col("previous.day")).alias("gap_days"),
    )
    daily_counts = victim_reports.groupBy("victid", "day").count()
    # Subtracting two running sums is O(1) per row, unlike a sliding window frame.
    lookback_count = _cumulative_report_count(days_ago=1) - _cumulative_report_count(
        days_ago=lookback_days + 1
    )
    prior_counts = daily_counts.select(
        "victid", "day", lookback_count.alias("prior_year")
    )
    return lookup_join(
        sequenced_reports, prior_counts, ["victid", "day"], counts=daily_counts
    ).select("dr_no", "victid", "nth", "previous_dr_no", "gap_days", "prior_year")


def _cumulative_report_count(days_ago: int) -> Column:
    """Return a victim's running report count through ``days_ago`` days before the current row."""
    victim_window = Window.partitionBy("victid").orderBy("day")
    total = F.sum("count").over(
        victim_window.rangeBetween(Window.unboundedPreceding, -days_ago)
    )
    return F.coalesce(total, F.lit(0))
