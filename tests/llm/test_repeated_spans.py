"""Tests for induced suffix sorting and repeated span removal against brute-force references."""

from __future__ import annotations

import tracemalloc
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.anchors import (
    find_hot_anchors,
    route_hot_segments,
    find_candidate_spans,
)
from casemill.llm.external_memory import Workspace
from casemill.llm.frames import MAX_ROWS_PER_KEY, document_key, text_bytes
from casemill.llm.induced_sorting import sort_suffixes
from casemill.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_with_peak_row_count, collect_rows

PHRASES = st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 8))


def reference_span_removal(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        retained_bytes = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(PHRASES, max_size=8), st.integers(1, 40), st.sampled_from([5, 1_000]))
def test_suffix_and_lcp_arrays_match_naive_sort(phrases, depth, block):
    text = [symbol for phrase, repeats in phrases for symbol in phrase * repeats] + [0]
    suffixes, lcp = sort_suffixes(
        np.array(text, np.uint16), 4, depth, Workspace(block, block)
    )
    prefixes = [text[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def test_suffix_sort_peak_memory_is_below_input_size():
    half = np.random.default_rng(1).integers(1, 5, 250_000, np.uint16)
    text = np.concatenate([half, half, np.zeros(1, np.uint16)])
    tracemalloc.start()
    _, lcp = sort_suffixes(text, 5, 30, Workspace(block=2_048, array_bytes=4_096))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < text.nbytes / 2
    assert (lcp == 30).sum() == len(half) - 29


@pytest.mark.parametrize(("window", "block"), [(100, 1 << 18), (7, 500), (2, 500)])
def test_removed_bytes_match_brute_force(spark, window, block):
    rng = Random(window)
    base = prose(rng, 80)
    long_text = prose(rng, 25_000)
    texts = [
        base,
        base,
        replace_random_words(rng, base, 3),
        base[:99],
        base[200:300],
        "é" * 400,
        "é" * 50,
    ]
    # The first two texts below contain a repeated window only if concatenated.
    texts += [base[:60], base[60:120], None, "", "ab" * 3_000]
    texts += [long_text, f"{long_text[900:9_000]} {base * 2}"]
    rng.shuffle(ids := list(range(len(texts))))
    rows = list(zip(ids, texts, strict=True))
    actual = remove_repeated_spans(
        make_documents(spark, rows), window, Workspace(block, block)
    )
    assert_same_rows(collect_rows(actual), reference_span_removal(rows, window))


def test_hot_passage_is_split_and_matches_brute_force(spark):
    rng = Random(3)
    passage = prose(rng, 11)
    endings = [prose(rng, 5) for _ in range(300)]
    rows = [
        (n, f"{prose(rng, 4)} {passage} {rng.choice(endings)}") for n in range(1_500)
    ]
    docs = make_documents(spark, rows)
    spans = find_candidate_spans(
        docs.select(*document_key(), text_bytes().alias("text")), 100, 200
    )
    assert not spans.filter("route IS NULL").isEmpty()
    actual = remove_repeated_spans(docs, min_crowd=200)
    assert_same_rows(collect_rows(actual), reference_span_removal(rows, 100))


def test_hot_passage_does_not_explode_into_one_row_per_window(spark):
    rng = Random(5)
    passage = prose(rng, 20)
    rows = [
        (n, f"{prose(rng, 9)} {passage} {'and so on ' * (20 + n % 60)}")
        for n in range(1_500)
    ]
    actual = remove_repeated_spans(make_documents(spark, rows), min_crowd=200)
    actual_rows, peak_row_count = collect_with_peak_row_count(actual)
    assert_same_rows(actual_rows, reference_span_removal(rows, 100))
    assert peak_row_count < sum(len(text) - 99 for _, text in rows) / 20


def test_hot_passage_in_varied_contexts_is_distributed_across_routes(spark):
    rng = Random(6)
    passage = prose(rng, 11)
    rows = [
        (n, f"{prose(rng, 2)[::-1]}{passage}{prose(rng, 2)[::-1]}")
        for n in range(3_000)
    ]
    texts = make_documents(spark, rows).select(
        *document_key(), text_bytes().alias("text")
    )
    segments = texts.selectExpr("ordinal", "variant", "0 AS start", "text AS piece")
    route_counts = (
        route_hot_segments(segments, 100, find_hot_anchors(texts, 100, 200))
        .groupBy("route")
        .count()
    )
    assert max(count for _, count in route_counts.collect()) < len(rows) / 5


@pytest.mark.parametrize("window", [2, 7, 21, 100])
def test_frequent_duplicates_variants_and_character_runs_match_brute_force(
    spark, window
):
    rng = Random(window)
    base = prose(rng, 20)
    texts = [base] * 300 + [replace_random_words(rng, base, 1) for _ in range(900)]
    texts += [
        f"{prose(rng, 2)}{'é' * (50 + n % 70)}{prose(rng, 2)}" for n in range(900)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = remove_repeated_spans(make_documents(spark, rows), window, min_crowd=1)
    assert_same_rows(collect_rows(actual), reference_span_removal(rows, window))


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(None, "abcd"), (5, "abcx"), (5, "abcx")])
    )
    actual = remove_repeated_spans(docs, 3)
    assert collect_rows(actual, "doc_id", "kept") == [
        (None, b"d"),
        (5, b"abcx"),
        (5, b"abcx"),
    ]


@pytest.mark.parametrize(
    ("length", "repeats"), [(200, 2), (50_000, 7), (120, MAX_ROWS_PER_KEY + 2)]
)
def test_removes_repeated_spans_from_every_duplicate_row(spark, length, repeats):
    text = prose(Random(4), length)[:length]
    original, duplicate = reference_span_removal([(1, text), (5, text)], 100)
    docs = make_documents(spark, [(1, text), *[(5, text)] * repeats]).coalesce(1)
    assert_same_rows(
        collect_rows(remove_repeated_spans(docs)), [original, *[duplicate] * repeats]
    )


def test_rejects_invalid_window_and_handles_empty_input_and_null_text(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_spans(make_documents(spark, []), 1)
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()
    assert collect_rows(remove_repeated_spans(make_documents(spark, [(1, None)]))) == [
        (1, 0, [], b"")
    ]
