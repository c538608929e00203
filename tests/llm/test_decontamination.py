"""Test Wu-Manber search and benchmark decontamination against brute-force references."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from casemill.llm.decontamination import drop_contaminated, find_contamination
from casemill.llm.wu_manber import WuManber
from tests.llm.corpus import (
    ascii_lower,
    assert_keeps_clashing_columns,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_contamination(text, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) - width + 1 if item_words else 0):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("length", [1, 2, 3, 7, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    words = rng.integers(0, 3, 5_000)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    patterns = np.unique(windows[[0, 127, 128, 900, -1]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(WuManber(patterns).search(words)).tolist()) == expected
    )
    assert not len(WuManber(patterns).search(words[: length - 1])[0])


@pytest.mark.parametrize("bytes_per_pass", [10**6, 400])
def test_find_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = Random(2)
    a, b, c = (prose(rng, 25).split() for _ in range(3))
    items = [
        (10, " ".join(a)),
        (9, " ".join(a[5:] + b)),
        (None, " ".join(c)),
        (3, "Été, short!"),
    ]
    items += [(4, None), (5, "?!"), (9, "la " * 12), items[0]]
    texts = [
        *(" ".join(a[:count]) for count in (9, 10, 25)),
        f"{prose(rng, 30_000)} {'-'.join(b[3:15]).upper()} end",
        # These two would match only if an n-gram could span a document boundary.
        " ".join(b[:6]),
        " ".join(b[6:12]),
        *(" ".join(c), "ÉTÉ short Été SHORT", "la " * 50, None, "", "..."),
    ]
    rows = [*enumerate(texts), (None, texts[2]), (1, texts[1])]
    docs = make_documents(spark, rows)
    benchmark = make_benchmark(spark, items)
    result = find_contamination(docs, benchmark, 10, bytes_per_pass)
    assert_same_rows(
        collect_rows(result),
        [(*row, *reference_contamination(row[1], items, 10)) for row in rows],
    )


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a secret item"), (2, "item"), (3, None)])
    )
    clean_docs = drop_contaminated(
        docs, with_clashing_columns(make_benchmark(spark, [(1, "secret item")]))
    )
    assert collect_rows(clean_docs, "doc_id") == [(2,), (3,)]
    assert_keeps_clashing_columns(clean_docs)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
