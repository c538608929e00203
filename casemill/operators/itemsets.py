"""Frequent itemset mining and set similarity joins.

Sets are represented as sorted arrays of distinct strings that contain no spaces.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.operators.merge import union_all
from casemill.operators.skew import lookup_join, salted_join

_SIGNATURE_ITEMS = 4
_SHORT_SET_ITEMS = 20


def frequent_itemsets(baskets: DataFrame, min_weight: int, max_size: int) -> DataFrame:
    """Find each ``itemset`` of up to ``max_size`` items with weighted support >= ``min_weight``.

    ``baskets`` needs ``items`` and ``weight``. As in Apriori, each pass extends only frequent
    itemsets by one item, so a long basket is cheap unless its combinations are frequent. MLlib's
    FP-growth has no size limit and would enumerate every subset of a frequent long basket.
    """
    suffix = F.col("rest")
    prefixes = baskets.select(
        F.lit(None).cast("string").alias("itemset"),
        F.col("items").alias("rest"),
        "weight",
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            "*", F.posexplode(suffix).alias("index", "item")
        ).select(
            F.concat_ws(" ", "itemset", "item").alias("itemset"),
            F.slice(suffix, F.col("index") + 2, F.size(suffix)).alias("rest"),
            "weight",
        )
        support = candidates.groupBy("itemset").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("count")
        )
        frequent, frequent_count = materialize_counted(
            support.filter(F.col("weight") >= min_weight), "sets"
        )
        levels.append(frequent.drop("count").withColumn("size", F.lit(size)))
        # A frequent itemset at the next level requires size + 1 frequent subsets at this level.
        if frequent_count <= size:
            break
        prefixes = lookup_join(
            candidates, frequent.select("itemset"), ["itemset"], counts=frequent
        )
    return union_all(levels)


def find_similar_sets(
    sets: DataFrame, keys: Sequence[str], days: int, min_items: int, threshold: Fraction
) -> DataFrame:
    """Find pairs with equal ``keys``, within ``days``, and Jaccard similarity >= ``threshold``.

    ``sets`` needs ``id``, ``items`` and a ``day`` number. Sets with fewer than ``min_items`` items
    are excluded. Returns ``id_a``, ``id_b`` and ``similarity``, where ``id_a < id_b``.

    Identical sets in a period are deduplicated for comparison, then expanded into member pairs.
    """
    period = F.floor(F.col("day") / (days + 1))
    members = sets.filter(F.size("items") >= min_items).withColumn("period", period)
    group_keys = [*keys, "period", "items"]
    groups = members.groupBy(*group_keys).agg(
        F.min("id").alias("group"), F.count("*").alias("count")
    )
    groups = materialize(groups, "groups")
    members = lookup_join(members, groups, group_keys, counts=groups).select(
        "group", "id", "day"
    )
    members = materialize(members, "members")

    width = min(_SIGNATURE_ITEMS, math.ceil(threshold * min_items))
    cross_group_pairs = _find_similar_groups(
        _sort_items_by_frequency(groups, keys), keys, width, threshold
    )
    self_pairs = groups.filter(F.col("count") > 1).select("group", "group", F.lit(1.0))
    left_members = salted_join(
        materialize(cross_group_pairs.union(self_pairs), "pairs"), members, ["group"]
    )
    right_members = members.toDF("other", "other_id", "other_day")
    return (
        salted_join(left_members, right_members, ["other"])
        .filter((F.col("group") != F.col("other")) | (F.col("id") < F.col("other_id")))
        .filter(F.abs(F.col("day") - F.col("other_day")) <= days)
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
            "similarity",
        )
    )


def _sort_items_by_frequency(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each set's items by ascending frequency to keep common items out of signatures."""
    exploded = groups.select(*keys, "period", "group", F.explode("items").alias("item"))
    item_counts = materialize(exploded.groupBy("item").count(), "item-counts")
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    with_counts = lookup_join(exploded, item_counts, ["item"], counts=item_counts)
    return with_counts.groupBy(*keys, "period", "group").agg(
        sorted_items.alias("items")
    )


def _find_similar_groups(
    groups: DataFrame, keys: Sequence[str], width: int, threshold: Fraction
) -> DataFrame:
    """Find and score similar (``group``, ``other``) pairs in the same or consecutive periods.

    Uses prefix filtering: similar sets differ in only a few items, so their first shared items
    fall within a short prefix of both. Each set is indexed by its possible prefix signatures, and
    only sets that share a signature are compared. Unlike MinHash, this has no false negatives.
    """
    signature = F.explode(_prefix_signatures(width, threshold))
    signatures = materialize(groups.withColumn("signature", signature), "signatures")
    join_keys = [*keys, "period", "signature"]
    left = signatures.withColumn("ahead", F.explode(F.lit([0, 1])))
    left = left.withColumn("period", F.col("period") + F.col("ahead"))
    right = signatures.select(
        *join_keys, F.col("group").alias("other"), F.col("items").alias("others")
    )

    min_size, max_size = (
        fn(F.size("items"), F.size("others")) for fn in (F.least, F.greatest)
    )
    intersection = F.array_intersect("items", "others")
    union_size = min_size + max_size - F.size(intersection)
    # A pair can match on several signatures. Deduplicate by keeping only its first shared items.
    signature_width = F.when(max_size <= _SHORT_SET_ITEMS, width).otherwise(1)
    return (
        salted_join(left, right, join_keys)
        .filter((F.col("ahead") == 1) | (F.col("group") < F.col("other")))
        .filter(min_size * threshold.denominator >= max_size * threshold.numerator)
        .filter(
            F.size(intersection) * threshold.denominator
            >= union_size * threshold.numerator
        )
        .filter(
            F.col("signature")
            == F.array_join(F.slice(intersection, 1, signature_width), " ")
        )
        .select(
            "group", "other", (F.size(intersection) / union_size).alias("similarity")
        )
    )


def _prefix_signatures(width: int, threshold: Fraction) -> Column:
    """Build a signature for each choice of the first ``width`` items shared with a similar set.

    Long sets would produce too many combinations, so they use single-item signatures instead.
    Short sets that could be similar to a long set get both kinds.
    """
    items, size = F.col("items"), F.size("items")
    max_distance = 1 - threshold
    max_unmatched = F.floor(
        size * max_distance.numerator / max_distance.denominator
    ).cast("int")
    index_combos = combinations(
        range(width + math.floor(_SHORT_SET_ITEMS * max_distance)), width
    )
    index_arrays = F.expr(
        f"array({', '.join(_sql_array(indices) for indices in index_combos)})"
    )
    short_set_signatures = F.transform(
        F.filter(
            index_arrays, lambda indices: indices[width - 1] < width + max_unmatched
        ),
        lambda indices: F.concat_ws(" ", *(items[indices[i]] for i in range(width))),
    )
    return F.concat(
        F.when(size <= _SHORT_SET_ITEMS, short_set_signatures).otherwise(F.array()),
        F.when(
            size > math.floor(_SHORT_SET_ITEMS * threshold),
            F.slice(items, 1, max_unmatched + 1),
        ).otherwise(F.array()),
    )


def _sql_array(numbers: Sequence[int]) -> str:
    return f"array({', '.join(map(str, numbers))})"
