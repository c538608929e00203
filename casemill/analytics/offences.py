"""Offence-level metrics over report-offence links. A report counts once for each offence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize_counted
from casemill.functions.reports import delay_days, has_weapon, or_unknown
from casemill.operators.ranking import global_aggregates, top_overall, top_per_group

ARRESTED = "AR"

# Maps each outcome to its status codes.
OUTCOMES = {
    "still_open": ("OP",),
    "arrested": (ARRESTED,),
    "cited": ("CT",),
    "referred": ("YR",),
    "dropped": ("WD", "NF"),
}

DELAY_PERCENTILES = (50, 90, 99)


def _report_count_ordering() -> list[Column | str]:
    return [F.desc("reports"), "crmcd"]


def top_crime_types(links: DataFrame, crimes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` offences by link count, breaking ties by lowest code."""
    counts = links.groupBy("crmcd").agg(F.count("*").alias("reports"))
    top_offences = top_overall(counts, _report_count_ordering(), k)
    return top_offences.join(crimes, "crmcd", "left").select(
        "crmcd", "crmcddesc", "reports", "position"
    )


def get_top_crimes_by_area(
    reports: DataFrame, links: DataFrame, crimes: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` offences per area with their ``share`` of the area's links.

    ``quotient`` is the location quotient: the offence's area share divided by its citywide share.
    """
    report_offences = links.join(reports, "dr_no")
    counts = report_offences.groupBy("areaid", "crmcd").agg(
        F.count("*").alias("reports")
    )

    def sum_reports_by(key: str) -> Column:
        return F.sum("reports").over(Window.partitionBy(key))

    shares = (
        counts.withColumn("city", global_aggregates(counts, reports=F.sum("reports")))
        .withColumn("city_share", sum_reports_by("crmcd") / F.col("city.reports"))
        .withColumn("share", F.col("reports") / sum_reports_by("areaid"))
    )
    return (
        top_per_group(shares, ["areaid"], _report_count_ordering(), k)
        .join(crimes, "crmcd", "left")
        .withColumn("quotient", F.col("share") / F.col("city_share"))
        .select(
            "areaid", "crmcd", "crmcddesc", "position", "reports", "share", "quotient"
        )
    )


def category_summary(
    reports: DataFrame, links: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Roll up offence and weapon-use counts by offence (level 0), class (1) and grand total (2)."""
    counts = (
        links.join(reports, "dr_no")
        .groupBy("crmcd")
        .agg(
            F.count("*").alias("offences"),
            F.count_if(has_weapon()).alias("with_weapon"),
        )
    )
    return (
        counts.join(crimes, "crmcd", "left")
        .withColumn("part1_2", or_unknown(F.col("part1_2")))
        .rollup("part1_2", "crmcd")
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.sum("offences").alias("offences"),
            F.sum("with_weapon").alias("with_weapon"),
        )
        .select("level", "part1_2", "crmcd", "offences", "with_weapon")
    )


def summarize_outcomes(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Pivot outcome counts by offence and year, and compute the arrest rate."""
    status = F.col("statusid")
    outcome_aggs = (
        F.count_if(status.isin(*codes)).alias(name) for name, codes in OUTCOMES.items()
    )
    return (
        links.join(reports.filter(F.col("dateocc").isNotNull()), "dr_no")
        .groupBy("crmcd", F.year("dateocc").alias("year"))
        .agg(F.count("*").alias("reports"), *outcome_aggs)
        .withColumn("other", F.col("reports") - sum(map(F.col, OUTCOMES)))
        .withColumn("arrest_rate", F.col("arrested") / F.col("reports"))
    )


def summarize_reporting_delay(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of each offence's reporting delay in days.

    Percentiles are derived from a delay histogram to avoid sorting every row of a common offence.
    """
    delays = reports.select("dr_no", delay_days().alias("delay")).filter(
        F.col("delay") >= 0
    )
    offence_window = Window.partitionBy("crmcd")
    histogram = (
        links.join(delays, "dr_no")
        .groupBy("crmcd", "delay")
        .count()
        .withColumn("reached", F.sum("count").over(offence_window.orderBy("delay")))
        .withColumn("total", F.sum("count").over(offence_window))
    )
    delay = F.col("delay")
    percentile_aggs = (
        F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, delay)).alias(
            f"p{p}_days"
        )
        for p in DELAY_PERCENTILES
    )
    return histogram.groupBy("crmcd").agg(
        F.sum("count").alias("reports"),
        (F.sum(delay * F.col("count")) / F.sum("count")).alias("mean_days"),
        *percentile_aggs,
        F.max(delay).alias("max_days"),
    )


def find_offence_pairs(links: DataFrame) -> DataFrame:
    """Find co-occurring offence pairs and their ``lift``, the ratio of observed to expected count.

    Reports with identical offence sets are pre-aggregated before pairs are generated.
    """
    code_sets = links.groupBy("dr_no").agg(
        F.sort_array(F.collect_set("crmcd")).alias("codes")
    )
    baskets, total = materialize_counted(
        code_sets.groupBy("codes").count(), "offence-sets", F.sum("count")
    )
    exploded_codes = baskets.select(
        "*", F.posexplode("codes").alias("index", "crmcd_a")
    )
    offence_counts = exploded_codes.groupBy("crmcd_a").agg(
        F.sum("count").alias("reports_a")
    )
    higher_codes = F.slice("codes", F.col("index") + 2, F.size("codes"))
    marginal_product = F.col("reports_a").cast("double") * F.col("reports_b")
    return (
        exploded_codes.withColumn("crmcd_b", F.explode(higher_codes))
        .groupBy("crmcd_a", "crmcd_b")
        .agg(F.sum("count").alias("together"))
        .join(offence_counts, "crmcd_a")
        .join(offence_counts.toDF("crmcd_b", "reports_b"), "crmcd_b")
        .select("crmcd_a", "crmcd_b", "together", "reports_a", "reports_b")
        .withColumn("lift", F.col("together") * float(total) / marginal_product)
    )
