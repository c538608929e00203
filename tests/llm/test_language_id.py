"""Tests for rank-order language profiles against a reference implementation."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from casemill.llm.language_id import (
    MAX_NGRAM_LENGTH,
    identify_languages,
    learn_profiles,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

EXAMPLES = [
    (1, "The weather is rather good this morning, and they think so.", "en"),
    (2, "Der Bär läuft über die Straße und sucht sich Früchte.", "de"),
    (3, "Погода сегодня утром довольно хорошая.", "ru"),
    (4, "Unlabelled words teach nothing.", None),
    (5, None, "en"),
    (None, "1234", "numbers"),
]
PROFILE_SIZE = 60


def reference_profile(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    sizes = range(1, MAX_NGRAM_LENGTH + 1)
    counts = Counter(
        w[i : i + n] for w in words for n in sizes for i in range(len(w) - n + 1)
    )
    return sorted(set(counts) - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :PROFILE_SIZE
    ]


def reference_nearest_language(text, profiles):
    if not (text_profile := reference_profile(text)):
        return "und", 0.0

    def rank_distance(profile):
        return sum(
            abs(profile.index(g) - rank) if g in profile else PROFILE_SIZE
            for rank, g in enumerate(text_profile)
        )

    min_distance, lang = min(
        (rank_distance(profile), lang) for lang, profile in profiles.items()
    )
    return lang, 1 - min_distance / (PROFILE_SIZE * len(text_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(make_documents(spark, EXAMPLES, "lang string"), PROFILE_SIZE)


def test_profiles_contain_most_frequent_ngrams_of_labelled_texts(profiles):
    assert profiles == {lang: reference_profile(text) for _, text, lang in EXAMPLES[:3]}


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    mostly_german = "they think so " * 100 + "über die Straße sucht " * 50_000
    texts = [
        "THEY THINK",
        "über sich",
        "погода",
        "漢字",
        mostly_german,
        None,
        "",
        "42 — ¿?",
        "a",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    actual = collect_rows(identify_languages(make_documents(spark, rows), profiles))
    assert_same_rows(
        actual, [(*row, *reference_nearest_language(row[1], profiles)) for row in rows]
    )
    assert [row[2] for row in actual[2:]] == "en de ru de de und und und en".split()


def test_handles_empty_input_and_clashing_columns(spark, profiles):
    empty_docs = make_documents(spark, [], "lang string")
    assert identify_languages(empty_docs, profiles).isEmpty()
    docs = with_clashing_columns(make_documents(spark, [(1, "words")]))
    untrained_predictions = identify_languages(docs, learn_profiles(empty_docs))
    assert collect_rows(untrained_predictions, "lang_pred", "score") == [("und", 0.0)]
    assert_keeps_clashing_columns(untrained_predictions, "Score")
    assert (
        identify_languages(make_documents(spark, [(1, None)]), profiles)
        .first()
        .lang_pred
        == "und"
    )
