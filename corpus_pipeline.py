"""Pipeline that transforms raw documents into shuffled training shards.

Each stage consumes the previous stage's output. All but the last preserve the schema of the
``documents`` table. Null and empty texts pass the three filters and are dropped during mixing,
because they contribute no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.execution import materialize_with_cleanup
from casemill.llm.decontamination import drop_contaminated
from casemill.llm.mixing import assign_cyclic_weights, mix_sources
from casemill.llm.near_duplicates import drop_near_duplicates
from casemill.llm.queries import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)
from casemill.llm.sharding import shuffle_into_shards
from casemill.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the dataset's labels, and drop toxic rows."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 threshold)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents so each source exactly meets its word budget."""
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the mixed corpus uniformly and assign each row a ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset, materializing each as Parquet in shared scratch space."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages, freeing each one's input once its output is written."""
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    return materialize_with_cleanup(
        spark,
        lambda: stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir),
        name,
    )
