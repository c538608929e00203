"""Detect potentially miscoded reports whose features are unusual for their offence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.learning.features import categorical_feature
from casemill.operators.skew import lookup_join

FEATURE_NAMES = ("area", "premises", "hours", "weapon", "delay")

# Pseudocount for smoothing each offence's feature distribution toward the citywide distribution.
PRIOR_REPORTS = 20


def score_outliers(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Score each report by the surprisal of its location, time, weapon and delay given its offence.

    ``score`` is the surprisal in bits minus the mean for the offence, so it is near zero for a
    typical report of any offence. ``unusual_trait`` and ``unusual_value`` identify the feature that
    contributes most. A report with several offences gets the lowest of its scores, and reports
    with no offence are compared with each other under offence code 0.
    """
    features_df = (
        reports.select(
            "dr_no", *(categorical_feature(name).alias(name) for name in FEATURE_NAMES)
        )
        .join(links, "dr_no", "left")
        .fillna({"crmcd": 0})
    )
    observations = features_df.unpivot("crmcd", list(FEATURE_NAMES), "trait", "value")
    surprisal_df = materialize(_compute_excess_surprisal(observations), "surprises")

    for name in FEATURE_NAMES:
        lookup = surprisal_df.filter(F.col("trait") == name).select(
            "crmcd",
            F.col("value").alias(name),
            "count",
            F.col("excess").alias(f"{name}_excess"),
        )
        features_df = lookup_join(
            features_df, lookup.drop("count"), ["crmcd", name], counts=lookup
        )
    excess = {name: F.col(f"{name}_excess") for name in FEATURE_NAMES}
    terms = (
        F.struct(
            bits.alias("excess"), F.lit(name).alias("trait"), F.col(name).alias("value")
        )
        for name, bits in excess.items()
    )
    score = F.struct(
        sum(excess.values()).alias("score"), "crmcd", F.greatest(*terms).alias("top")
    )
    min_scores = features_df.groupBy("dr_no").agg(F.min(score).alias("fit"))
    return min_scores.select(
        "dr_no",
        "fit.crmcd",
        "fit.score",
        F.col("fit.top.trait").alias("unusual_trait"),
        F.col("fit.top.value").alias("unusual_value"),
    )


def _compute_excess_surprisal(observations: DataFrame) -> DataFrame:
    """Compute each value's surprisal minus the mean for its offence and feature.

    Leave-one-out counts prevent a report from inflating the likelihood of its own rare values.
    The windows run over aggregated code combinations, which do not scale with the report count.
    """

    def window_sum(*keys: str, column: Column | str = "count") -> Column:
        return F.sum(column).over(Window.partitionBy("trait", *keys))

    count = F.col("count")
    prior = window_sum("value") / window_sum()
    likelihood = (count - 1 + PRIOR_REPORTS * prior) / (
        window_sum("crmcd") - 1 + PRIOR_REPORTS
    )
    mean = window_sum("crmcd", column=count * F.col("surprise")) / window_sum("crmcd")
    return (
        observations.groupBy("crmcd", "trait", "value")
        .count()
        .withColumn("surprise", -F.log2(likelihood))
        .select(
            "crmcd",
            "trait",
            "value",
            "count",
            (F.col("surprise") - mean).alias("excess"),
        )
    )
