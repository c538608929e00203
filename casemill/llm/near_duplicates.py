"""Cluster near-duplicate documents with a chosen-path similarity join over MinHash signatures.

Identical shingle sets are deduplicated first. The ``chosen_paths`` trees then generate candidates
from signatures alone, and texts are fetched for verification only for sets that share a leaf.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_with_cleanup
from casemill.llm.batches import make_text_udf
from casemill.llm.chosen_paths import find_candidate_groups
from casemill.llm.frames import (
    KEY_COLUMNS,
    document_key,
    filter_kept_documents,
    broadcast_or_salted_join,
    text_bytes,
)
from casemill.llm.set_comparison import SetComparison
from casemill.llm.shingles import SKETCH_SCHEMA, sketches
from casemill.operators.components import relabel


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search settings for near-duplicate detection.

    ``recall`` is the minimum probability of finding a matching pair. The worst case is a pair
    exactly at ``threshold`` whose nodes stay large down to the maximum depth. A node is compared
    exhaustively once it has at most ``leaf_sets`` sets and about ``leaf_shingles`` total shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_sets: int = 512
    leaf_shingles: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.shingle_words < 1 or self.leaf_sets < 2 or self.leaf_shingles < 1:
            raise ValueError(
                "a shingle needs a word, and a leaf needs room for two sets"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Two documents match if the Jaccard similarity of their full word shingle sets is at least the
    threshold. ``component_id`` is the smallest id in a connected component of matches, and that
    document is kept.

    Texts that are null or have no words never match. Duplicate rows count as one document and get
    the same result. Null ids sort last, and ties between connected texts with the same id are
    broken deterministically. Empty input returns an empty result.
    """
    return _materialize_duplicate_flags(docs, similarity).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row, with all its columns, per document kept by ``find_near_duplicates``."""
    return filter_kept_documents(docs, _materialize_duplicate_flags(docs, similarity))


def _materialize_duplicate_flags(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize the flags and release the intermediate signatures, nodes and fetched texts."""
    return materialize_with_cleanup(
        docs.sparkSession, partial(_flag_duplicates, docs, similarity), "verdicts"
    )


def _flag_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(*document_key(), "doc_id", text_bytes().alias("text"))
    compute_sketches = partial(
        sketches, width=similarity.shingle_words, seed=similarity.seed
    )
    with_sketches = texts.withColumn(
        "sketch", make_text_udf(compute_sketches, SKETCH_SCHEMA)(F.col("text"))
    )
    doc = F.struct(*KEY_COLUMNS, "doc_id").alias("doc")
    doc_sketches = materialize(with_sketches.select(doc, "sketch.*"), "sketches")
    sets = _deduplicate_sets(doc_sketches, similarity)

    labelled = relabel(sets, "set_id", _find_set_components(sets, texts, similarity))
    components = labelled.groupBy("set_id").agg(
        F.min("doc").alias("keeper"), F.sum("rows").alias("n")
    )
    canonical_docs = components.filter(F.col("n") > 1).drop("n")
    canonical_by_digest = broadcast_or_salted_join(
        labelled.select("set_id", "digest"), canonical_docs, ["set_id"], F.lit(56)
    )
    canonical_by_digest = canonical_by_digest.drop("set_id")
    joined = broadcast_or_salted_join(
        doc_sketches.drop("signature"),
        canonical_by_digest,
        ["digest"],
        F.lit(72),
        "left",
    )
    canonical_doc = F.coalesce("keeper", "doc")
    return joined.select(
        "doc.*",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == F.col("doc")).alias("kept"),
    )


def _deduplicate_sets(doc_sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return distinct non-empty sets with their first ``doc`` and ``weight`` (leaf slots used)."""
    non_empty = doc_sketches.filter(F.col("n_shingles") > 0)
    sets = non_empty.groupBy("digest", "n_shingles").agg(
        F.min("doc").alias("doc"),
        F.first("signature").alias("signature"),
        F.count("*").alias("rows"),
    )
    leaf_slots = F.ceil(
        F.col("n_shingles") * similarity.leaf_sets / similarity.leaf_shingles
    )
    weight = F.least(leaf_slots, F.lit(similarity.leaf_sets // 2)).cast("int")
    # The generated ids are stable because they are materialized before anything reads them.
    with_ids = sets.withColumns(
        {"set_id": F.monotonically_increasing_id(), "weight": weight}
    )
    return materialize(with_ids, "sets")


def _find_set_components(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the id (``node``) and ``component`` of each set that has a verified match."""
    threshold = similarity.threshold
    leaf_capacity = similarity.leaf_sets
    groups = find_candidate_groups(
        sets, threshold, similarity.recall, leaf_capacity, similarity.seed
    )
    groups = materialize(groups, "candidates")
    candidates = sets.join(groups.select("set_id").distinct(), "set_id")
    candidates = candidates.select("doc.*", "set_id", "n_shingles").drop("doc_id")
    candidate_texts = broadcast_or_salted_join(
        texts.drop("doc_id"), candidates, KEY_COLUMNS, F.lit(40)
    ).drop(*KEY_COLUMNS)
    candidate_texts = materialize(candidate_texts.dropDuplicates(["set_id"]), "texts")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    return SetComparison(
        similarity.shingle_words, exact_threshold, leaf_capacity
    ).components(groups, candidate_texts)
