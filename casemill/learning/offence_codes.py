"""Suggest offence codes with naive Bayes on method, premises, weapon, time and reporting delay."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.functions.reports import method_codes
from casemill.learning.features import (
    EvaluationResult,
    code_tokens,
    build_token_vectorizer,
    feature_tokens,
    with_offences,
)

log = logging.getLogger(__name__)

# Features are sparse for each offence, so add-one (Laplace) smoothing would oversmooth rare ones.
# Instead, this total pseudocount is divided evenly across all features.
PRIOR_TOKENS = 500


def suggest_offence_codes(
    reports: DataFrame, links: DataFrame, cutoff: date, model_path: str
) -> EvaluationResult:
    """Train on labelled reports before ``cutoff`` and suggest an offence code for all others.

    ``is_hit`` indicates whether the suggestion matches one of the report's linked codes. Training
    takes a fixed number of passes regardless of data size. The model is saved to ``model_path``,
    which must not already exist.
    """
    tokens = F.concat(
        code_tokens("method", method_codes()),
        feature_tokens("premises", "weapon", "hours", "delay"),
    )
    is_train = F.coalesce(F.col("dateocc") < cutoff, F.lit(False)) & (
        F.size("offences") > 0
    )
    tokenized_df = with_offences(reports, links).select(
        "dr_no", "offences", tokens.alias("tokens"), is_train.alias("is_example")
    )
    examples, train_count = materialize_counted(
        tokenized_df, "cases", F.count_if("is_example")
    )

    scoring_df = examples.filter(~F.col("is_example"))
    if train_count:
        model = _fit(examples.filter("is_example"))
        model.save(model_path)
        predictions = model.transform(scoring_df)
    else:
        log.warning(
            "nothing to learn from: no linked report is dated before %s", cutoff
        )
        predictions = scoring_df.withColumn("suggestion", F.lit(None))

    predicted_code = F.col("suggestion").cast("bigint")
    suggestions = materialize(
        predictions.select(
            "dr_no",
            predicted_code.alias("suggested_crmcd"),
            F.size("offences").cast("bigint").alias("link_count"),
            F.coalesce(
                F.array_contains("offences", predicted_code), F.lit(False)
            ).alias("is_hit"),
        ),
        "suggestions",
    )
    labelled_df = suggestions.filter(F.col("link_count") > 0)
    hit_rate = labelled_df.agg(F.avg(F.col("is_hit").cast("double"))).first()[0]
    log.info("hit rate on the reports that have links: %s", hit_rate)
    return EvaluationResult(suggestions, {"hit_rate": hit_rate})


def _fit(train_df: DataFrame) -> PipelineModel:
    examples = train_df.select("tokens", F.explode("offences").alias("crmcd"))
    label_indexer = StringIndexer(inputCol="crmcd", outputCol="label").fit(examples)
    vectorizer = build_token_vectorizer(train_df, len(label_indexer.labels))
    smoothing = PRIOR_TOKENS / vectorizer.getNumFeatures()
    stages = [
        vectorizer,
        NaiveBayes(smoothing=smoothing, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="suggestion", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))
