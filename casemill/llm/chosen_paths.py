"""Candidate generation for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples 1 / threshold signature positions on average, and splits its sets by their
MinHash token at each. A pair at the threshold therefore shares one child on average, while a pair
below it is quickly separated. Branching stops at nodes small enough for all-pairs comparison.
Enough independent trees are built to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize_counted
from casemill.llm import batches
from casemill.llm.frames import broadcast_or_salted_join
from casemill.llm.shingles import TOKEN_TYPE, TOKENS

# Compute node sizes only every few levels, since that needs a shuffle and branching does not.
LEVELS_PER_STEP = 4
MAX_DEPTH = 12
MAX_TREES = 1_000

_PATHS_PER_BATCH = 1 << 16


def num_trees_for_recall(
    threshold: float, recall: float, depth: int = MAX_DEPTH
) -> int:
    """Return the number of trees needed to reach ``recall`` at ``depth`` for pairs at the threshold.

    More similar pairs, and pairs that reach a leaf sooner, are missed far less often.
    """
    match_counts = np.arange(TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(TOKENS, count) for count in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (TOKENS - match_counts)
    )
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    miss_prob = np.zeros(TOKENS + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / TOKENS * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    for num_trees in range(1, MAX_TREES + 1):
        if match_pmf @ miss_prob**num_trees <= 1 - recall:
            return num_trees
    raise ValueError(f"a recall of {recall} would take more than {MAX_TREES} trees")


def find_candidate_groups(
    sets: DataFrame, threshold: float, recall: float, max_weight: int, seed: int
) -> DataFrame:
    """Return groups of sets to compare pairwise, as ``group``, ``set_id`` and ``weight``.

    ``sets`` has ``set_id``, ``weight`` and ``signature``. A node becomes a leaf if its total weight
    is at most ``max_weight``. A node that is still larger at the maximum depth is left unsplit.
    """
    num_trees = num_trees_for_recall(threshold, recall)
    roots = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(tree)) for tree in range(num_trees))
    )
    signatures = sets.select("set_id", "weight", "signature")
    frontier = signatures.withColumn("nodes", roots)
    expand_fn = partial(_expand_paths, branches=1 / threshold)
    leaves = []
    for depth in range(LEVELS_PER_STEP, MAX_DEPTH + 1, LEVELS_PER_STEP):
        members = frontier.mapInArrow(
            expand_fn, "node bigint, set_id bigint, weight int"
        )
        members, num_pending = _filter_shared_nodes(members, max_weight)
        leaves.append(
            members if depth == MAX_DEPTH else members.filter(~F.col("large"))
        )
        if not num_pending:
            break
        nodes = (
            members.filter("large")
            .groupBy("set_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        frontier = broadcast_or_salted_join(
            signatures, nodes, ["set_id"], 8 * F.size("nodes") + 32
        )
    return _merge_leaves(reduce(DataFrame.union, leaves), max_weight)


def _expand_paths(
    waiting: Iterator[pa.RecordBatch], branches: float
) -> Iterator[pa.RecordBatch]:
    """Extend each set's paths by ``LEVELS_PER_STEP``. A node's hash selects its split tokens."""
    extra_branch_prob, min_branches = math.modf(branches)
    for input_batch in waiting:
        path_offsets = input_batch["nodes"].offsets.to_numpy()[:-1]
        split_points = [
            *batches.find_run_starts(path_offsets // _PATHS_PER_BATCH),
            len(input_batch),
        ]
        for batch in map(input_batch.slice, split_points, np.diff(split_points)):
            data, _ = batches.flatten_bytes(batch["signature"].cast(pa.large_binary()))
            tokens = data.view(TOKEN_TYPE).reshape(-1, TOKENS)
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            rows = batches.parent_indices(batch["nodes"].offsets.to_numpy())
            for _ in range(LEVELS_PER_STEP):
                counts = int(min_branches) + (nodes / 2.0**64 < extra_branch_prob)
                rows, branch_ids = rows.repeat(counts), batches.concat_ranges(
                    1, counts
                ).astype(np.uint64)
                branch_hashes = batches.splitmix64(nodes.repeat(counts) + branch_ids)
                nodes = batches.splitmix64(
                    branch_hashes + tokens[rows, branch_hashes % TOKENS]
                )
            set_columns = {
                name: batch[name].take(rows) for name in ("set_id", "weight")
            }
            yield pa.record_batch({"node": nodes.view(np.int64), **set_columns})


def _filter_shared_nodes(members: DataFrame, max_weight: int) -> tuple[DataFrame, int]:
    """Return the members of nodes with multiple sets, and how many are in ``large`` nodes."""
    node_stats = members.groupBy("node").agg(
        F.min("set_id").alias("first"),
        F.count("*").alias("sets"),
        F.sum("weight").alias("total"),
    )
    is_large = (F.col("total") > max_weight).alias("large")
    shared_nodes = node_stats.filter(F.col("sets") > 1).select(
        "node", "first", is_large
    )
    members = broadcast_or_salted_join(members, shared_nodes, ["node"], F.lit(32))
    return materialize_counted(members, "nodes", F.count_if("large"))


def _merge_leaves(leaves: DataFrame, max_weight: int) -> DataFrame:
    """Merge overlapping leaves, so that a pair found by many trees is compared about once.

    Each leaf is pooled by the minimum set id within two hops of it. A pool replaces its leaves if
    comparing it shuffles no more text than comparing them separately, or if any is already large.
    """
    set_pools = leaves.groupBy("set_id").agg(F.min("first").alias("pool"))
    pool_candidates = broadcast_or_salted_join(leaves, set_pools, ["set_id"], F.lit(24))
    node_pools = pool_candidates.groupBy("node").agg(F.min("pool").alias("pool"))
    pooled_leaves = broadcast_or_salted_join(leaves, node_pools, ["node"], F.lit(24))

    member_counts = pooled_leaves.groupBy("pool", "set_id", "weight").agg(
        F.count("*").alias("count"), F.max("large").alias("large")
    )
    pool_weight = F.sum("weight")
    leaf_weight = F.sum(F.col("count") * F.col("weight"))
    is_merge_efficient = F.ceil(pool_weight / max_weight) <= leaf_weight / pool_weight
    merge_flags = member_counts.groupBy("pool").agg(
        (is_merge_efficient | F.max("large")).alias("merged")
    )
    flagged_leaves = broadcast_or_salted_join(
        pooled_leaves, merge_flags, ["pool"], F.lit(24)
    )
    group = F.when(F.col("merged"), F.col("pool")).otherwise(F.col("node"))
    return flagged_leaves.select(group.alias("group"), "set_id", "weight").distinct()
