"""Tests for source mixing against hand-computed targets and a reference water-filling algorithm."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from casemill.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    make_documents,
    prose,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_rows


def make_documents_with_source(spark, rows):
    return make_documents(spark, rows, "source string")


def make_source_weights(spark, *weights):
    return spark.createDataFrame(weights, "source string, weight double")


def reference_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if level * uncapped[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 6 + ["a", "a", "B", "é", "z", None]
    base_rows = [
        (n, prose(rng, rng.randrange(40)), rng.choice(sources)) for n in range(600)
    ]
    edge_cases = [(None, "x\ty\u00a0z\n", "a"), (700, None, "a"), (701, "", "void")]
    return [*base_rows, *edge_cases, (702, "w " * 9_000, "B"), *base_rows[:5]]


def test_each_source_contributes_its_capped_allocation(spark, rows):
    docs = make_documents_with_source(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        assert row.size == len(split_words(row.text)) and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    weights = {"B": 3, "a": 1, "hot": 2, "void": 3, "z": 1, "é": 2, None: 3}
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, rows):
    docs = make_documents_with_source(spark, rows)
    weights = make_source_weights(spark, ("hot", 1.0))
    baseline, repartitioned, reseeded = (
        collect_rows(plan_mix(df, weights, 0.2, seed=seed), "doc_id", "taken")
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_full_epochs_repeat_text_and_partial_epoch_truncates_it(spark):
    docs = make_documents_with_source(
        spark, [(1, " one  two\nthree four ", "a"), (2, "x y z w", "b"), (3, None, "a")]
    )
    mixed = mix_sources(
        docs, make_source_weights(spark, ("a", 1.0), ("b", None)), volume=11 / 8
    )
    assert mixed.columns == docs.columns
    assert (
        collect_rows(mixed, "text")
        == [(" one  two\nthree",)] + [(" one  two\nthree four ",)] * 2
    )


def test_caps_all_sources_when_volume_is_unreachable(spark):
    docs = make_documents_with_source(spark, [(1, "a b c", "a"), (2, "d", None)])
    plan = plan_mix(
        docs,
        make_source_weights(spark, ("a", 1.0), (None, 9.0)),
        volume=5,
        max_epochs=1.5,
    )
    assert collect_rows(plan, "doc_id", "target", "taken") == [(1, 4.5, 4), (2, 1.5, 1)]


def test_handles_empty_input_and_clashing_columns(spark):
    empty_docs = make_documents_with_source(spark, [])
    assert plan_mix(empty_docs, assign_cyclic_weights(empty_docs, (1,))).isEmpty()
    docs = with_clashing_columns(make_documents_with_source(spark, [(1, "a b", "a")]))
    assert_keeps_clashing_columns(mix_sources(docs, assign_cyclic_weights(docs, (1,))))
