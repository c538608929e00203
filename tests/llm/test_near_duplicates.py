"""The chosen-path join against comparing all pairs."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from casemill.llm import frames
from casemill.llm.chosen_paths import num_trees_for_recall
from casemill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from casemill.llm.set_comparison import SetComparison
from tests.llm.corpus import (
    ascii_lower,
    assert_keeps_clashing_columns,
    make_documents,
    replace_random_words,
    prose,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_clusters(rows, similarity):
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {" ".join(words[at : at + width]) for at in starts}
    classes = {doc_id: {doc_id} for doc_id in sets}
    for (a, first), (b, second) in combinations(sets.items(), 2):
        if classes[a] is not classes[b] and not first.isdisjoint(second):
            shared = len(first & second)
            if shared >= threshold * (len(first) + len(second) - shared):
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    return [(n, len(sets[n]), min(classes[n]), n == min(classes[n])) for n in sets]


def assert_equals_brute_force(spark, texts, similarity):
    Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    found = find_near_duplicates(make_documents(spark, rows), similarity)
    assert_same_rows(collect_rows(found), reference_clusters(rows, similarity))


def test_pairs_at_the_threshold_chains_and_odd_texts(spark):
    random = Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "Two one",
        "É",
        "é",
        "la " * 500,
        "la la la",
    ]
    for _ in range(60):
        # 17 of 20 shingles are exactly enough, and 84 of 100 are just too few.
        for words, kept in ((22, 19), (102, 86)):
            texts += [text := prose(random, words), " ".join(text.split()[:kept])]
    chain, long = prose(random, 200), prose(random, 40_000)
    texts += [chain := replace_random_words(random, chain, 4) for _ in range(12)]
    texts += [
        long,
        replace_random_words(random, long, 500),
        long[: len(long) // 2] + prose(random, 20_000),
    ]
    assert_equals_brute_force(spark, texts, Similarity(3, 0.85))


def test_groups_far_larger_than_a_leaf(spark):
    random = Random(2)
    base = prose(random, 300)
    passage = prose(random, 60)
    cousin = replace_random_words(random, base, 9)
    texts = [
        replace_random_words(random, base, random.randrange(10)) for _ in range(350)
    ]
    texts += [
        replace_random_words(random, cousin, random.randrange(3)) for _ in range(30)
    ]
    texts += [f"{passage} {prose(random, 12)}" for _ in range(150)]
    assert_equals_brute_force(spark, texts, Similarity(leaf_sets=16))


def test_many_pairs_around_one_passage_without_any_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    random = Random(4)
    passage = prose(random, 150)
    texts = [f"{passage} {prose(random, 50)}" for _ in range(400)]
    texts += [
        replace_random_words(random, text, random.randrange(1, 7)) for text in texts
    ]
    split = SetComparison._split_by_rare_shingles
    with patch.object(
        SetComparison, split.__name__, autospec=True, side_effect=split
    ) as splitting:
        assert_equals_brute_force(spark, texts, Similarity(leaf_sets=8))
    assert splitting.called


def test_large_classes_that_are_alike_are_parted_but_keep_their_only_link(spark):
    random = Random(5)
    passage = prose(random, 250)
    endings = [prose(random, 40) for _ in range(3)]
    texts = [
        f"{passage} {ending} {prose(random, 1)}"
        for ending in endings
        for _ in range(200)
    ]
    # Only these two, through the words that they add, tie the first class to the second.
    addition = prose(random, 71)
    texts += [
        f"{addition} {passage} {' '.join(ending.split()[:39])}"
        for ending in endings[:2]
    ]
    texts += [
        f"{' '.join(addition.split()[40:])} {passage} {ending}"
        for ending in endings[:2]
    ]
    texts += [" ".join(texts[500].split()[40:]), f"{passage} {prose(random, 40)}"]

    units, lay_out = [], SetComparison._layout

    def counting(comparison, members):
        units.append((layout := lay_out(comparison, members)).units)
        return layout

    similarity = Similarity(leaf_sets=32)
    assert (
        len({row[2] for row in reference_clusters(enumerate(texts), similarity)}) == 3
    )
    with patch.object(SetComparison, lay_out.__name__, counting):
        assert_equals_brute_force(spark, texts, similarity)
    assert units[-1] < units[0] / 5


def test_one_row_stays_among_repeated_rows_and_null_ids(spark):
    text = prose(Random(3), 100)
    rows = [
        (4, text),
        (4, text),
        (None, text + " more"),
        (9, text.upper()),
        (None, "x"),
        (1, None),
    ]
    kept = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, [*rows, (2, None)]))
    )
    assert collect_rows(kept, "doc_id", "text") == [
        (None, "x"),
        (1, None),
        (2, None),
        (4, text),
    ]
    assert_keeps_clashing_columns(kept)


def test_no_rows_give_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_more_recall_or_a_lower_threshold_takes_more_trees():
    assert num_trees_for_recall(1.0, 0.999) == 1
    assert (
        num_trees_for_recall(0.85, 0.9)
        < num_trees_for_recall(0.85, 0.99)
        < num_trees_for_recall(0.7, 0.99)
    )
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
