"""Predict each report's arrest probability with logistic regression on historical reports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.analytics.offences import ARRESTED
from casemill.execution import materialize, materialize_counted
from casemill.learning.features import (
    EvaluationResult,
    code_tokens,
    build_token_vectorizer,
    feature_tokens,
    with_offences,
)

log = logging.getLogger(__name__)

# Precision of the Gaussian prior on each weight (L2 penalty). Shrinks rare codes' weights toward 0.
PRIOR_PRECISION = 4.0
MAX_ITERATIONS = 25

_DEFAULT_PROBABILITY = 0.5
_ROC_BINS = 100_000


def predict_arrest_probability(
    reports: DataFrame, links: DataFrame, cutoff: date, model_path: str
) -> EvaluationResult:
    """Train on reports before ``cutoff`` and predict a ``probability`` for those on or after it.

    Features cover offences, weapon, premises, time, area and reporting delay. The model is saved
    to ``model_path``, which must not already exist, and reloaded for scoring.
    """
    is_train = F.col("dateocc") < cutoff
    examples, train_count = materialize_counted(
        _build_examples(reports, links), "cases", F.count_if(is_train)
    )
    test_df = examples.filter(~is_train)
    if train_count:
        _fit(examples.filter(is_train), train_count).save(model_path)
        predictions = PipelineModel.load(model_path).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        log.warning("nothing to learn from: no report is dated before %s", cutoff)
        predictions = test_df
        probability = F.lit(_DEFAULT_PROBABILITY)

    scores = predictions.select("dr_no", "arrested", probability.alias("probability"))
    scores = materialize(scores, "scores")
    auc = area_under_roc(scores, "arrested", "probability")
    log.info("area under the ROC curve on the scored reports: %s", auc)
    return EvaluationResult(scores, {"area_under_roc": auc})


def _build_examples(reports: DataFrame, links: DataFrame) -> DataFrame:
    tokens = F.concat(
        code_tokens("offence", F.col("offences")),
        F.array(F.format_string("offences=%d", F.size("offences"))),
        feature_tokens("armed", "weapon", "premises", "hours", "area", "delay"),
    )
    return with_offences(reports.filter(F.col("dateocc").isNotNull()), links).select(
        "dr_no",
        "dateocc",
        F.col("statusid").eqNullSafe(ARRESTED).alias("arrested"),
        tokens.alias("tokens"),
    )


def _fit(train_df: DataFrame, train_count: int) -> PipelineModel:
    classifier = LogisticRegression(
        regParam=PRIOR_PRECISION / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    labelled_df = train_df.withColumn("label", F.col("arrested").cast("double"))
    return Pipeline(stages=[build_token_vectorizer(train_df), classifier]).fit(
        labelled_df
    )


def area_under_roc(
    scores: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or None if either class is absent.

    The AUC is approximated from a fine-grained probability histogram to avoid sorting all rows.
    """
    is_positive = F.col(label_col)
    histogram = scores.groupBy(
        F.floor(F.col(probability_col) * _ROC_BINS).alias("step")
    ).agg(
        F.count_if(is_positive).cast("double").alias("positives"),
        F.count_if(~is_positive).cast("double").alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    pair_counts = histogram.withColumn("wins", F.col("positives") * negatives_below)
    return pair_counts.agg(
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    ).first()[0]
