"""Time-series trends by occurrence date. Reports without a date are excluded.

Reports are pre-aggregated, so each window partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.calendar import month_index, week_start
from casemill.functions.reports import report_count
from casemill.operators.ranking import global_aggregates

FLAT_SLOPE_TOLERANCE = 0.0000005


def _filter_dated(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("dateocc").isNotNull())


def period_trend(reports: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute gap-filled daily and weekly report counts with the period-over-period change."""
    day, start = F.col("dateocc"), F.col("start")
    period_counts = (
        _filter_dated(reports)
        .groupBy(day.alias("day"), week_start(day).alias("week"))
        .agg(report_count(weight).alias("count"))
        .unpivot("count", ["day", "week"], "grain", "start")
        .groupBy("grain", "start")
        .agg(F.sum("count").alias("count"))
    )
    # Fill gaps by generating the empty periods between each non-empty period and the next.
    fill_end = F.date_sub(
        F.lead(start).over(Window.partitionBy("grain").orderBy(start)), 1
    )
    step = F.make_dt_interval(F.when(F.col("grain") == "week", 7).otherwise(1))
    filled_periods = (
        period_counts.withColumn("until", F.coalesce(fill_end, start))
        .withColumn("period_start", F.explode(F.sequence(start, "until", step)))
        .withColumn(
            "reports",
            F.when(F.col("period_start") == start, F.col("count")).otherwise(0),
        )
    )
    previous_count = F.lag("reports").over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    return filled_periods.select(
        "grain",
        "period_start",
        "reports",
        (F.col("reports") - previous_count).alias("change"),
    )


def category_trend(
    reports: DataFrame, links: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Fit a least-squares slope to each offence's monthly counts over the global month range.

    Empty months contribute zero to the sums in the slope formula, so no gap filling is needed.
    """
    month = month_index(F.col("dateocc"))
    offence_stats = (
        links.join(_filter_dated(reports), "dr_no")
        .groupBy("crmcd")
        .agg(
            F.count("*").alias("reports"),
            F.sum(month).alias("month_sum"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )
    global_window = Window.partitionBy()
    first_month = F.min("first_month").over(global_window)
    last_month = F.max("last_month").over(global_window)
    num_months = (last_month - first_month + 1).cast("double")
    covariation = (
        2 * F.col("month_sum") - (first_month + last_month) * F.col("reports")
    ) / 2
    fitted_slope = F.try_divide(
        covariation, num_months * (num_months * num_months - 1) / 12
    )

    slope = F.col("slope")
    direction = (
        F.when(slope > 0, "increasing").when(slope < 0, "decreasing").otherwise("flat")
    )
    return (
        offence_stats.withColumn("slope", fitted_slope)
        .withColumn(
            "slope", F.when(F.abs(slope) >= FLAT_SLOPE_TOLERANCE, slope).otherwise(0.0)
        )
        .join(crimes, "crmcd", "left")
        .select("crmcd", "crmcddesc", "reports", "slope", direction.alias("direction"))
    )


def compute_area_year_over_year(reports: DataFrame) -> DataFrame:
    """Compare each area's gap-filled monthly and year-to-date counts with the prior year."""
    counts = (
        _filter_dated(reports)
        .groupBy("areaid", F.trunc("dateocc", "month").alias("month"))
        .count()
    )
    area_stats = counts.groupBy("areaid").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("counts"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    global_window = Window.partitionBy()
    month_spine = F.sequence(
        F.min("first").over(global_window),
        F.max("last").over(global_window),
        F.expr("INTERVAL 1 MONTH"),
    )
    month = F.col("month_start")
    count = F.col("reports")
    area_window = Window.partitionBy("areaid").orderBy(month)
    ytd_window = Window.partitionBy("areaid", F.year(month)).orderBy(month)
    prior_year_count = F.col("reports_year_before")
    return (
        area_stats.withColumn("calendar", month_spine)
        .withColumn("month_start", F.explode("calendar"))
        .select(
            "areaid",
            month,
            F.coalesce(F.col("counts")[month], F.lit(0)).alias("reports"),
        )
        .withColumn("year_to_date", F.sum(count).over(ytd_window))
        .withColumn("reports_year_before", F.lag(count, 12).over(area_window))
        .withColumn("year_to_date_before", F.lag("year_to_date", 12).over(area_window))
        .withColumn("growth", F.try_divide(count - prior_year_count, prior_year_count))
    )


def area_daily_spikes(
    reports: DataFrame, baseline_days: int = 28, factor: int = 3, min_reports: int = 3
) -> DataFrame:
    """Find days when an area's report count is at least ``factor`` times its trailing daily mean.

    The first ``baseline_days`` days of the dataset lack a full baseline and are excluded.
    """
    daily_counts = (
        _filter_dated(reports)
        .groupBy("areaid", "dateocc")
        .agg(F.count("*").alias("reports"))
    )
    first_day = global_aggregates(
        daily_counts, first=F.min("dateocc"), reports=F.sum("reports")
    )["first"]
    baseline_window = (
        Window.partitionBy("areaid")
        .orderBy(F.unix_date("dateocc"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("reports")
    prior_count = F.col("prior")
    baseline = prior_count / baseline_days
    return (
        daily_counts.withColumn(
            "prior", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(F.datediff("dateocc", first_day) >= baseline_days)
        .filter(
            (count >= min_reports) & (count * baseline_days >= prior_count * factor)
        )
        .select(
            *daily_counts.columns,
            baseline.alias("baseline"),
            F.try_divide(count, baseline).alias("ratio"),
        )
    )
