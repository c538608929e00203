"""Tests for the label model on simulated votes and the toxicity classifier on synthetic text."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from casemill.llm.label_model import LabelModel
from casemill.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import collect_rows


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def generate_random_text(rng, num_words=30):
    return " ".join(f"word{rng.randrange(300)}" for _ in range(num_words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels; 10% of texts have an English insult, 10% an invented slur."""
    rng = Random(1)
    endings = {0: lambda: "you idiot", 5: lambda: f"grölk{rng.choice('abcdefgh')}"}
    rows = [
        (n, f"{generate_random_text(rng)} {endings.get(n % 10, str)()}")
        for n in range(1_500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
    ]
    return make_documents(spark, [*rows, rows[0], (None, None), (2, "")]), make_labels(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*map(with_clashing_columns, corpus))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.array([[0.05, 0.1, 0.02, 0.2, 0.05], [0.8, 0.7, 0.5, 0.6, 0.9]])
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]) * 1, axis=0, return_counts=True
    )
    label_model = LabelModel.fit(patterns, np.full(len(counts), np.nan), counts)

    assert label_model.balance[1] == pytest.approx(0.2, abs=0.02)
    assert label_model.fire_rates[:, 0, 0] == pytest.approx(rates[:, 0], abs=0.03)
    assert label_model.parents[5] == 3 or label_model.parents[3] == 5
    clean_likelihood, toxic_likelihood = np.where(
        patterns[:, :5], rates[:, None], 1 - rates[:, None]
    ).prod(axis=2)
    errors = np.abs(
        label_model.posterior(patterns)
        - 0.2 * toxic_likelihood / (0.2 * toxic_likelihood + 0.8 * clean_likelihood)
    )
    assert np.average(errors, weights=counts) < 0.02


def test_classifies_unlabelled_documents_using_seed_and_mined_words(corpus, model):
    scored = score_toxicity(corpus[0].filter("doc_id >= 500"), model).collect()
    assert all((row.score >= THRESHOLD) == (row.doc_id % 5 == 0) for row in scored)


def test_scores_full_text_and_matches_stems_with_unseen_suffixes(spark, model):
    long_text = generate_random_text(Random(2), 200_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} GRölkz!"),
        (3, None),
        (None, ""),
        (3, None),
        (4, "Idiot."),
    ]
    filtered = drop_toxic(with_clashing_columns(make_documents(spark, rows)), model)
    assert collect_rows(filtered, "doc_id") == [(None,), (1,), (3,), (3,)]
    assert_keeps_clashing_columns(filtered)


def test_training_is_independent_of_partitioning(corpus, model):
    docs, labels = corpus
    assert np.array_equal(
        train_toxicity_model(docs.repartition(5), labels).weights, model.weights
    )


def test_trains_from_fixed_labelling_functions_without_labels(spark, corpus):
    unsupervised_model = train_toxicity_model(corpus[0], make_labels(spark, []))
    docs = make_documents(spark, [(1, "word1 you idiot"), (2, "word1 word2")])
    assert collect_rows(drop_toxic(docs, unsupervised_model), "doc_id") == [(2,)]


def test_handles_non_toxic_or_empty_corpus(spark):
    docs = make_documents(spark, [(n, f"kind word{n}") for n in range(20)])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, make_labels(spark, [(1, 0)]))
        ).count()
        == 20
    )
    untrained_model = train_toxicity_model(docs.limit(0), make_labels(spark, []))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {
        0.5
    }
