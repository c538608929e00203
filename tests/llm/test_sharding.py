"""Tests for exact shard sizes, shuffle uniformity and slot order in output files."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from casemill.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import collect_rows


@pytest.mark.parametrize("sizes", [[30, 0, 7, 63], [400, 3 * 10**9, 10**9 + 1]])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_moments(sizes):
    total, num_shards = sum(sizes), 3
    matrices = np.array(
        [communication_matrix(sizes, num_shards, seed) for seed in range(150)]
    )
    assert (matrices.sum(axis=2) == sizes).all() and matrices.min() >= 0
    assert np.ptp(matrices.sum(axis=1)) <= 1
    fraction = matrices[0, :, 0].sum() / total
    variance = sizes[0] * fraction * (1 - fraction) * (total - sizes[0]) / (total - 1)
    samples = matrices[:, 0, 0]
    assert samples.mean() == pytest.approx(
        sizes[0] * fraction, abs=4 * (variance / 150) ** 0.5
    )
    assert samples.var() == pytest.approx(variance, rel=0.4)


def test_assigns_unique_slots_independent_of_partitioning(spark):
    rows = [(n, f"text {n}") for n in range(2_000)] + [
        (None, None),
        (5, ""),
        (6, "x" * 10**6),
    ]
    docs = make_documents(spark, rows + [(7, "a repeated row")] * 1_000)
    sharded = shuffle_into_shards(docs, 7)
    assignments = collect_rows(sharded)
    assert [row[:2] for row in assignments] == collect_rows(docs)
    assert {row[2:] for row in assignments} == {(n % 7, n // 7) for n in range(3_003)}
    assert collect_rows(shuffle_into_shards(docs.repartition(5), 7)) == assignments
    assert "EvalPython" not in sharded._jdf.queryExecution().executedPlan().toString()

    duplicate_positions = [row[2:] for row in assignments if row[1] == "a repeated row"]
    assert min(Counter(shard for shard, _ in duplicate_positions).values()) > 100
    assert 190 < np.mean([slot for _, slot in duplicate_positions]) < 240
    ids, _, shards, slots = zip(
        *(row for row in assignments if "text" in (row[1] or "")), strict=True
    )
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.08


def test_handles_small_or_empty_input_and_clashing_columns(spark):
    assert shuffle_into_shards(make_documents(spark, []), 4).isEmpty()
    sharded = shuffle_into_shards(
        with_clashing_columns(make_documents(spark, [(1, "a"), (2, "b")])), 24
    )
    assert collect_rows(sharded, "shard", "slot") == [(0, 0), (1, 0)]
    assert_keeps_clashing_columns(sharded)
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(sharded, 0)


def test_writes_shards_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(50))
