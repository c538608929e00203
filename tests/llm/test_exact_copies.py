"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from casemill.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    ascii_lower,
    assert_keeps_clashing_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, keep, choose):
    rng, long_text = Random(1), "x" * 300_000
    texts = [f"{'same start ' * 5}{rng.randrange(150)}" for _ in range(400)]
    texts += ["Hot", "hOT"] * 150 + [
        None,
        "",
        " ",
        "É",
        "é",
        long_text,
        long_text.upper(),
        long_text + "y",
    ]
    rng.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = find_exact_duplicates(
        make_documents(session, list(enumerate(texts))), keep
    )
    assert_same_rows(collect_rows(result), expected)


def test_keeps_one_row_per_group_with_identical_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert find_exact_duplicates(docs).filter("kept").count() == 4
    deduplicated = drop_exact_duplicates(docs)
    assert collect_rows(deduplicated, "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
        (2, None),
    ]
    assert_keeps_clashing_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
