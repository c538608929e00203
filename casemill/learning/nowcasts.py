"""Nowcast recent weekly report counts to correct for undercounting caused by reporting delay.

Completeness by week age is estimated citywide with the chain-ladder method. The unreported part of
each area's week is then imputed at a rate that blends the area's historical rate with the rate
observed so far for that week.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.functions.calendar import weeks_since
from casemill.learning.features import EvaluationResult

log = logging.getLogger(__name__)

HALF_LIFE_WEEKS = 26
# Pseudocount that weights an area's historical rate against a week's observed reports.
PRIOR_REPORTS = 40


def nowcast_late_reports(
    reports: DataFrame, cutoff: date, weeks: int = 12
) -> EvaluationResult:
    """Estimate final counts per area for the weeks before ``cutoff`` from reports filed before it.

    Each row includes the count ``known`` at the cutoff and the ``actual`` count. Weeks start on the
    cutoff's weekday. The baseline divides the known count by the empirical CDF of reporting lag.
    """
    age, known = F.col("age"), F.col("known")
    filed_week, event_week = (
        weeks_since(F.col(name), cutoff) for name in ("daterptd", "dateocc")
    )
    valid_df = reports.filter(
        (F.col("dateocc") <= F.col("daterptd")) & (event_week < 0)
    )
    by_lag = valid_df.groupBy(
        "areaid", (-1 - event_week).alias("age"), (filed_week - event_week).alias("lag")
    )
    counts = by_lag.agg(
        F.count_if(filed_week < 0).alias("known"), F.count("*").alias("actual")
    )
    counts = materialize(counts, "lag-counts")

    completeness_df = materialize(
        _estimate_completeness(counts.filter(known > 0), weeks), "completeness"
    )
    weight = F.pow(0.5, age / HALF_LIFE_WEEKS)
    exposure = completeness_df.agg(F.sum(weight * F.col("complete"))).scalar()
    area_history = (
        counts.filter(known > 0)
        .groupBy("areaid")
        .agg(F.sum(weight * known).alias("weighted"))
    )
    totals = counts.groupBy("areaid", "age").agg(
        *(F.sum(c).alias(c) for c in ("known", "actual"))
    )

    prior_rate = F.try_divide("weighted", exposure)
    completeness = F.col("complete")
    week_rate = (
        prior_rate
        * (PRIOR_REPORTS + known)
        / (PRIOR_REPORTS + prior_rate * completeness)
    )
    estimates = (
        area_history.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
        )
        .join(completeness_df, "age")
        .join(totals, ["areaid", "age"], "left")
        .fillna(0, ["known", "actual"])
        .select(
            "areaid",
            F.date_sub(F.lit(cutoff), 7 * (age + 1)).alias("week_start"),
            "known",
            "actual",
            (known + F.coalesce((1 - completeness) * week_rate, F.lit(0.0))).alias(
                "estimate"
            ),
            F.when(known > 0, known / F.col("share")).otherwise(0.0).alias("baseline"),
        )
    )
    return _evaluate_nowcasts(materialize(estimates, "nowcast"))


def _estimate_completeness(counts: DataFrame, weeks: int) -> DataFrame:
    """Estimate completeness (``complete``) and the empirical lag CDF (``share``) for each ``age``.

    For each lag, the reverse-time hazard is the fraction of reports with exactly that lag, among
    those old enough to observe it and filed within it. Completeness is the product of (1 - hazard)
    over all lags greater than the age. Returns one row per week of history.
    """
    age, zero = F.col("age"), F.lit(0)
    max_age = F.greatest(F.max(age), F.lit(weeks - 1))
    age_spine = counts.agg(F.sequence(zero, max_age).alias("ages"))
    events = (
        age_spine.select(F.explode("ages"), zero, zero)
        .union(counts.select("lag", "known", zero))
        .union(counts.select(age, zero, "known"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("at_lag", "of_age"))
    by_age = events.toDF("age", "at_lag", "of_age").groupBy(age).agg(*sum_exprs)

    cumulative_window = Window.orderBy(age)
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    cumulative_filed = F.sum("at_lag").over(cumulative_window)
    at_risk = (
        cumulative_filed - F.sum("of_age").over(cumulative_window) + F.col("of_age")
    )
    lag_stats = by_age.withColumns(
        {
            "filed": cumulative_filed,
            "log_earlier": F.log1p(-F.col("at_lag") / (at_risk + 1)),
        }
    )
    return lag_stats.select(
        age,
        F.exp(F.coalesce(F.sum("log_earlier").over(following_window), zero)).alias(
            "complete"
        ),
        F.try_divide("filed", F.max("filed").over(Window.partitionBy())).alias("share"),
    )


def _evaluate_nowcasts(estimates: DataFrame) -> EvaluationResult:
    names = {
        "estimate": "root_mean_squared_error",
        "baseline": "baseline_root_mean_squared_error",
    }
    metrics = estimates.agg(
        *(
            F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2)).alias(name)
            for c, name in names.items()
        )
    ).first()
    log.info(
        "root mean squared error: %s for the estimate, %s for the baseline", *metrics
    )
    return EvaluationResult(estimates.drop("baseline"), metrics.asDict())
