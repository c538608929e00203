"""Preconfigured corpus queries over a directory containing ``documents``, ``pages``, ``labels`` and
``benchmark`` as ``<name>.parquet``. Each query returns a result for every row of its input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.llm import toxicity
from casemill.llm.decontamination import find_contamination
from casemill.llm.exact_copies import find_exact_duplicates
from casemill.llm.frames import text_bytes
from casemill.llm.html_extraction import extract_main_text
from casemill.llm.language_id import identify_languages, learn_profiles
from casemill.llm.mixing import assign_cyclic_weights, plan_mix
from casemill.llm.near_duplicates import Similarity, find_near_duplicates
from casemill.llm.repeated_spans import remove_repeated_spans
from casemill.llm.sharding import shuffle_into_shards
from casemill.llm.url_filter import Rule, classify_urls, looks_like_junk

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = 24
RECORD_HEADER_BYTES = 8
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus (max two epochs)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated spans of at least 100 bytes."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 24 shards of equal row count."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = shuffle_into_shards(materialize(records, "records"), SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), similarity)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's share of junk pages."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(pages, looks_like_junk(F.col("html")), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a fifth of them from profile training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
