"""Tests for data skew: heavily duplicated rows are distributed across tasks without data loss."""

from __future__ import annotations

from collections import Counter

import pytest

from casemill.llm import frames
from casemill.llm.mixing import assign_cyclic_weights, plan_mix
from casemill.llm.sharding import shuffle_into_shards
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import collect_rows

ROWS = [(n, f"text {n}", "a") for n in range(300)]
ROWS += (
    [(7, "said three times", "a")] * 201
    + [(None, None, None)] * 100
    + [(8, "twice", "a")] * 2
)


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ROWS_PER_KEY", 50)
    return with_clashing_columns(make_documents(spark, ROWS, "source string"))


def test_heavily_duplicated_rows_get_distinct_keys(docs):
    keyed = frames.pack_with_random_keys(docs, seed=0)
    keys = collect_rows(keyed, "key")
    assert Counter(Counter(keys).values()) == {1: len(ROWS) - 2, 2: 1}
    assert (
        collect_rows(frames.pack_with_random_keys(docs.repartition(5), seed=0), "key")
        == keys
    )
    assert Counter(
        collect_rows(frames.unpack_rows(keyed), "doc_id", "text", "source")
    ) == Counter(ROWS)
    assert_keeps_clashing_columns(frames.unpack_rows(keyed).filter("doc_id IS NULL"))


def test_sharding_assigns_a_slot_to_every_duplicate(docs):
    sharded = shuffle_into_shards(docs, 4)
    assignments = collect_rows(sharded, "slot", "shard", "doc_id", "text", "source")
    assert [row[:2] for row in assignments] == [divmod(n, 4) for n in range(len(ROWS))]
    assert Counter(row[2:] for row in assignments) == Counter(ROWS)
    assert "EvalPython" not in sharded._jdf.queryExecution().executedPlan().toString()


def test_mix_plan_counts_every_duplicate(docs):
    plan = collect_rows(
        plan_mix(docs, assign_cyclic_weights(docs, (1,)), volume=0.4), "size", "taken"
    )
    assert len(plan) == len(ROWS)
    assert [sum(column) for column in zip(*plan, strict=True)] == [1_205, 482]
    assert 50 < plan.count((3, 3)) < 110
