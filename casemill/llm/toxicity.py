"""Toxicity scoring with weak supervision.

1. Mine lexicons from the labelled documents and combine them with fixed word lists and regexes to
   form the voters (labelling functions).
2. Apply the voters to all documents. A generative ``LabelModel`` estimates their accuracies and
   correlations from the vote pattern counts.
3. Train a logistic regression on votes and hashed words, using the posterior labels as targets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize_with_metrics, scratch_scope
from casemill.llm import batches
from casemill.llm.frames import text_bytes
from casemill.llm.label_model import LabelModel
from casemill.llm.lexicon_mining import mine_lexicon
from casemill.llm.voters import VoterPanel

THRESHOLD = 0.7
MAX_LABELS = 30_000
MAX_TRAINING_DOCS = 30_000
WORD_FEATURES = 1 << 18

_DOCS_PER_FIT = 4_000
_TRAINING_STEPS = 150
_VOTE_PENALTY, _WORD_PENALTY = 0.05, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with ``weights`` ordered as hashed words, voters, then the bias."""

    panel: VoterPanel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        return batches.make_text_udf(self._scores, "double")(text.cast("binary"))

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _FeatureMatrix(_extract_features(texts, self.panel), self.panel)
        return pa.array(_sigmoid(features.times(self.weights)))


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labels: int = MAX_LABELS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Train on the texts in ``docs_df`` and on ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_labels`` labels are used, and the classifier is fitted on about
    ``max_training_docs`` deduplicated documents. Both are sampled by hash. The label model is
    fitted on all rows.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to
    toxic. With no labels, only the fixed voters are modelled. With no documents, the model always
    scores 0.5. Training is deterministic for the same input rows.
    """
    with scratch_scope(docs_df.sparkSession):
        texts_df = docs_df.select("doc_id", text_bytes().alias("text"))
        labelled_df = texts_df.join(
            F.broadcast(_sample_labels(labels_df, max_labels)), "doc_id", "left"
        )
        examples_df, metrics = materialize_with_metrics(
            labelled_df.filter(F.col("label").isNotNull()),
            "examples",
            share=F.avg("label"),
        )
        panel = VoterPanel(mine_lexicon(examples_df, metrics["share"]))

    votes = batches.make_text_udf(partial(_compute_votes, panel=panel), "bigint")(
        F.col("text")
    ).alias("votes")
    vote_patterns = (
        labelled_df.select(votes, "label").groupBy("votes", "label").count().toArrow()
    )
    if not len(vote_patterns):
        return ToxicityModel(panel, np.zeros(WORD_FEATURES + len(panel.names) + 1))
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    vote_masks, labels, counts = (column.to_numpy() for column in vote_patterns.columns)
    label_model = LabelModel.fit(panel.matrix(vote_masks), labels.astype(float), counts)
    weights = _fit_classifier(
        texts_df, int(counts.sum()), max_training_docs, panel, label_model
    )
    return ToxicityModel(panel, weights)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column that depends only on each row's text."""
    return docs_df.withColumn("score", model.score(F.col("text")))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs_df.filter(model.score(F.col("text")) < threshold)


def _sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    binary_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    deduplicated_df = (
        binary_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return deduplicated_df.orderBy(F.xxhash64("doc_id")).limit(limit)


def _fit_classifier(
    texts: DataFrame,
    num_docs: int,
    max_docs: int,
    panel: VoterPanel,
    label_model: LabelModel,
) -> np.ndarray:
    """Fit models in parallel on equal random splits of the sample and average their weights."""
    sample_size = min(num_docs, max_docs)
    num_splits = math.ceil(sample_size / _DOCS_PER_FIT)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_docs))
    features_udf = batches.make_text_udf(
        partial(_extract_features, panel=panel), "votes bigint, words array<int>"
    )
    sample_df = texts.filter(bucket < sample_size).select(
        bucket.alias("lot"),
        F.xxhash64("text").alias("order"),
        features_udf("text").alias("doc"),
    )
    # Duplicate rows hash to the same bucket and could otherwise make a split arbitrarily large.
    training_df = sample_df.dropDuplicates(["lot", "order"]).withColumn(
        "share", F.col("lot") % num_splits
    )

    def fit_split(split: pa.Table) -> pa.Table:
        features = _FeatureMatrix(split.sort_by("order")["doc"].combine_chunks(), panel)
        split_weights = _fit_logistic_regression(
            features, label_model.posterior(features.votes)
        )
        nonzero_indices = np.flatnonzero(split_weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": split_weights[nonzero_indices]}
        )

    weights_df = training_df.groupBy("share").applyInArrow(
        fit_split, "feature bigint, weight double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total_weight = (
        F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double").alias("weight")
    )
    weight_sums = weights_df.groupBy("feature").agg(total_weight).toArrow()
    weights = np.zeros(WORD_FEATURES + len(panel.names) + 1)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_splits
    )
    return weights


def _compute_votes(texts: pa.Array, panel: VoterPanel) -> pa.Array:
    return pa.array(
        panel.votes(texts, batches.split_words(texts, batches.ASCII_NON_ALPHANUMERIC))
    )


def _extract_features(texts: pa.Array, panel: VoterPanel) -> pa.StructArray:
    """Return each text's ``votes`` bitmask and the distinct feature indices of its ``words``."""
    words = batches.split_words(texts, batches.ASCII_NON_ALPHANUMERIC)
    feature_ids = (batches.hash_values(words.vocabulary) % WORD_FEATURES).astype(
        np.int64
    )
    pairs = batches.distinct(
        batches.parent_indices(words.bounds) << 32 | feature_ids[words.codes]
    )
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    columns = [
        pa.array(panel.votes(texts, words)),
        batches.to_list_array(offsets, pairs.astype(np.int32)),
    ]
    return pa.StructArray.from_arrays(columns, ["votes", "words"])


class _FeatureMatrix:
    """A sparse matrix with one row per text: L2-normalized word features, votes and a bias term."""

    def __init__(self, features: pa.StructArray, panel: VoterPanel) -> None:
        words = features.field("words")
        self.votes = panel.matrix(features.field("votes").to_numpy())
        self.dense = np.column_stack([self.votes, np.ones(len(features))])
        self._words = words.flatten().to_numpy().astype(np.int64)
        self._rows = batches.parent_indices(words.offsets.to_numpy())
        self._scales = 1 / np.sqrt(np.maximum(words.value_lengths().to_numpy(), 1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sums = np.bincount(self._rows, weights[self._words], len(self.dense))
        return sums * self._scales + (self.dense * weights[WORD_FEATURES:]).sum(axis=1)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ values``."""
        sums = np.bincount(
            self._words, (values * self._scales)[self._rows], WORD_FEATURES
        )
        return np.concatenate([sums, values @ self.dense])


def _fit_logistic_regression(
    features: _FeatureMatrix, targets: np.ndarray
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy on soft targets with Nesterov's accelerated gradient.

    Gradients are preconditioned with curvature bounds: a full matrix for the few correlated vote
    features and the bias, and a diagonal for the word features.
    """
    dense = features.dense
    penalty = np.repeat([_WORD_PENALTY, _VOTE_PENALTY], [WORD_FEATURES, dense.shape[1]])
    word_mask = np.arange(len(penalty)) < WORD_FEATURES
    word_sums = features.transposed_times(features.times(word_mask))[word_mask]
    word_curvature = word_sums / 2 + _WORD_PENALTY
    vote_preconditioner = np.linalg.inv(
        dense.T @ dense / 2 + _VOTE_PENALTY * np.eye(dense.shape[1])
    )
    weights = lookahead = np.zeros(len(penalty))
    for step in range(_TRAINING_STEPS):
        errors = _sigmoid(features.times(lookahead)) - targets
        gradient = features.transposed_times(errors) + penalty * lookahead
        word_grad, vote_grad = np.split(gradient, [WORD_FEATURES])
        previous = weights
        weights = lookahead - np.append(
            word_grad / word_curvature, vote_preconditioner @ vote_grad
        )
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
