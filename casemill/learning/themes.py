"""Cluster reports by method, premises, weapon and time of day, independent of offence code."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.functions.reports import method_codes
from casemill.learning.features import (
    code_tokens,
    build_token_vectorizer,
    feature_tokens,
)
from casemill.operators.ranking import top_per_group

TOKENS_PER_DESCRIPTION = 5
MAX_ITERATIONS = 15

# K-means initialization holds several candidate centroids per cluster.
_CANDIDATES_PER_THEME = 8


def cluster_method_themes(
    reports: DataFrame, themes: int = 20, seed: int = 7
) -> DataFrame:
    """Assign each report to one of at most ``themes`` clusters, labelled with their top tokens.

    Runs k-means on L2-normalized TF-IDF vectors. IDF downweights common tokens such as "no weapon",
    and normalization keeps long method lists from outweighing short ones.
    """
    tokens = F.concat(
        code_tokens("method", method_codes()),
        feature_tokens("premises", "weapon", "period"),
    )
    examples, count = materialize_counted(
        reports.select("dr_no", tokens.alias("tokens")), "cases"
    )
    if not count:
        return examples.select(
            "dr_no", F.lit(1).alias("theme_id"), F.lit("").alias("theme")
        )

    tfidf_model = Pipeline(
        stages=[
            build_token_vectorizer(examples, _CANDIDATES_PER_THEME * themes),
            IDF(inputCol="features", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="direction"),
        ]
    ).fit(examples)
    vectors = tfidf_model.transform(examples).select("dr_no", "tokens", "direction")
    vectors = materialize(vectors, "vectors")
    kmeans = KMeans(
        featuresCol="direction", k=themes, maxIter=MAX_ITERATIONS, seed=seed
    )
    theme_id = (F.col("prediction") + 1).alias("theme_id")
    assignments = (
        kmeans.fit(vectors).transform(vectors).select("dr_no", "tokens", theme_id)
    )
    assignments = materialize(assignments, "themes")
    labelled_df = assignments.join(
        F.broadcast(_describe_themes(assignments, count)), "theme_id"
    )
    return labelled_df.select("dr_no", "theme_id", "theme")


def _describe_themes(assignments: DataFrame, reports: int) -> DataFrame:
    """Return one row per theme, labelled with its top tokens by TF-IDF score."""
    theme_tokens = assignments.select("theme_id", F.explode("tokens").alias("token"))
    doc_frequency = F.sum("count").over(Window.partitionBy("token"))
    tfidf = F.col("count") * F.log((reports + 1) / (doc_frequency + 1))
    token_scores = (
        theme_tokens.groupBy("theme_id", "token").count().withColumn("strength", tfidf)
    )
    order_by = [F.desc("strength"), "token"]
    top_tokens = top_per_group(
        token_scores, ["theme_id"], order_by, TOKENS_PER_DESCRIPTION
    )
    tokens = F.sort_array(F.collect_list(F.struct("position", "token")))["token"]
    return top_tokens.groupBy("theme_id").agg(F.array_join(tokens, " ").alias("theme"))
