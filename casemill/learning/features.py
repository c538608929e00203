"""Encode reports as bags of feature tokens, such as ``premises=118``.

All features are categorical and use feature hashing, so no token is dropped and unseen values need
no special handling.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.calendar import day_period, hour_of, is_valid_time, weekday_name
from casemill.functions.reports import delay_days, has_weapon

# Caps model size, regardless of how many invalid codes the feed contains.
MAX_MODEL_WEIGHTS = 2**22
FEATURES_PER_TOKEN = 32


@dataclass(frozen=True)
class EvaluationResult:
    """Model predictions and evaluation metrics. A metric is None if it has no rows to evaluate."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def categorical_feature(name: str) -> Column:
    """Return the named categorical feature of a report as a string column."""
    time = F.col("timeocc")
    feature_builders = {
        "area": lambda: F.col("areaid"),
        "premises": lambda: F.col("premisid"),
        "weapon": lambda: F.col("weaponid"),
        "armed": has_weapon,
        "period": lambda: day_period(time),
        "hours": lambda: F.when(is_valid_time(time), hour_of(time) - hour_of(time) % 3),
        "weekday": lambda: weekday_name(F.col("dateocc")),
        "delay": lambda: F.when(delay_days() >= 0, F.length(F.bin(delay_days() + 1))),
    }
    return F.coalesce(feature_builders[name]().cast("string"), F.lit("unknown"))


def feature_tokens(*names: str) -> Column:
    """Return an array with one ``name=value`` token per feature."""
    return F.array(
        *(F.concat(F.lit(f"{name}="), categorical_feature(name)) for name in names)
    )


def code_tokens(name: str, codes: Column) -> Column:
    """Return an array with one ``name=code`` token per code."""
    return F.transform(
        codes, lambda code: F.concat(F.lit(f"{name}="), code.cast("string"))
    )


def build_token_vectorizer(df: DataFrame, num_vectors: int = 1) -> HashingTF:
    """Build the pipeline stage that hashes ``tokens`` into ``features``.

    The feature dimension is chosen to make hash collisions among the tokens in ``df`` rare,
    subject to the size cap for a model with ``num_vectors`` weight vectors.
    """
    vocab_size = df.select(F.explode("tokens")).distinct().count()
    dim = min(
        max(vocab_size, 1) * FEATURES_PER_TOKEN,
        max(MAX_MODEL_WEIGHTS // num_vectors, 1),
    )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=dim, binary=True
    )


def with_offences(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``offences``, the sorted array of each report's linked codes, which may be empty."""
    codes = links.groupBy("dr_no").agg(
        F.sort_array(F.collect_list("crmcd")).alias("offences")
    )
    joined_df = reports.join(codes, "dr_no", "left")
    return joined_df.withColumn("offences", F.coalesce("offences", F.array()))
