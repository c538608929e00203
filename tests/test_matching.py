"""Tests for frequent itemsets, set similarity and duplicate detection against brute-force results."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from casemill.operators import itemsets
from casemill.operators.itemsets import frequent_itemsets, find_similar_sets
from casemill.plans.double_filing import double_filed_reports
from tests.builders import make_df, links, reports
from tests.support import assert_same_rows, collect_rows


def random_set(rng, num_codes):
    """Sample most of the first `num_codes` codes, so many pairs fall near the similarity threshold."""
    size = max(0, num_codes - rng.randint(0, 1 + num_codes // 5))
    return sorted(str(code) for code in rng.sample(range(num_codes), size))


def test_finds_all_frequent_itemsets_with_weights(spark):
    rng = Random(1)
    baskets = [
        (random_set(rng, rng.randint(0, 9)), rng.randint(1, 3)) for _ in range(60)
    ]
    weights = Counter()
    for items, weight in baskets:
        for size in range(1, 5):
            weights.update(dict.fromkeys(combinations(items, size), weight))
    expected = (
        (" ".join(items), support, len(items))
        for items, support in weights.items()
        if support >= 25
    )
    baskets_df = make_df(spark, "items array<string>, weight bigint", baskets)
    assert_same_rows(
        collect_rows(frequent_itemsets(baskets_df, min_weight=25, max_size=4)), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_finds_each_similar_pair_exactly_once(spark, threshold):
    rng = Random(2)
    sizes = [3, 5, 6, 10, 17, 19, 21, 24, 30]
    sets = [
        (i, i % 2, rng.randint(-8, 8), random_set(rng, rng.choice(sizes)))
        for i in range(200)
    ]
    expected = []
    for (id_a, key_a, day_a, items_a), (id_b, key_b, day_b, items_b) in combinations(
        sets, 2
    ):
        if (
            key_a == key_b
            and abs(day_a - day_b) <= 5
            and min(len(items_a), len(items_b)) >= 4
        ):
            jaccard = Fraction(len({*items_a} & {*items_b}), len({*items_a, *items_b}))
            if jaccard >= threshold:
                expected.append((id_a, id_b, float(jaccard)))
    sets_df = make_df(spark, "id bigint, key int, day int, items array<string>", sets)
    assert_same_rows(
        collect_rows(find_similar_sets(sets_df, ["key"], 5, 4, threshold)), expected
    )


@pytest.mark.parametrize("max_combined_offences", [2, 8])
def test_duplicate_pair_with_multiple_shared_offences_is_counted_once(
    spark, max_combined_offences
):
    rng = Random(3)
    report_ids = range(1, 81)
    victim_ids = {n: rng.choice([70, 70, 71]) for n in report_ids}
    minutes = {n: rng.randrange(660, 800, 10) for n in report_ids}
    codes = {n: set(rng.sample(range(1, 7), rng.randint(0, 4))) for n in report_ids}

    def is_duplicate(a, b):
        return (
            victim_ids[a] == victim_ids[b]
            and abs(minutes[a] - minutes[b]) <= 30
            and codes[a] & codes[b]
        )

    earlier_ids = {
        n: [other for other in range(1, n) if is_duplicate(n, other)]
        for n in report_ids
    }
    times_hhmm = {n: minutes[n] // 60 * 100 + minutes[n] % 60 for n in report_ids}
    duplicates_df = double_filed_reports(
        reports(
            spark,
            *({"victid": victim_ids[n], "timeocc": times_hhmm[n]} for n in report_ids),
        ),
        links(spark, *((n, code) for n in report_ids for code in codes[n])),
        max_combined_offences=max_combined_offences,
    )
    assert collect_rows(duplicates_df) == [
        (n, min(earlier_ids[n]), len(earlier_ids[n]))
        for n in report_ids
        if earlier_ids[n]
    ]


def test_large_sets_sharing_one_code_avoid_all_pairs_comparison(spark):
    sets = [(n, 1, 0, ["0", *(f"{n}-{i:02}" for i in range(16))]) for n in range(6_000)]
    sets_df = make_df(spark, "id bigint, key int, day int, items array<string>", sets)
    with patch.object(itemsets, "salted_join", wraps=itemsets.salted_join) as join_spy:
        assert find_similar_sets(sets_df, ["key"], 30, 4, Fraction(4, 5)).isEmpty()
    _, index_df, join_keys = join_spy.call_args_list[0].args
    assert index_df.groupBy(*join_keys).count().filter("count > 1").isEmpty()
