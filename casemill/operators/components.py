"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import (
    materialize,
    materialize_counted,
    materialize_with_cleanup,
    get_shuffle_partitions,
)
from casemill.operators.skew import lookup_join

EDGES_PER_TASK = 200_000

# Once all shuffle partitions are in use, task size grows up to this factor before tasks are added.
_TASK_GROWTH_FACTOR = 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable node id.

    ``edges`` has the bigint columns ``src`` and ``dst``. In each iteration, every task contracts
    the components within its partition. Nodes that span partitions link their local roots, and
    these links form the next iteration's graph. Range partitioning spreads a high-degree node's
    edges across tasks. Intermediate results are cleaned up; only the labels stay materialized.
    """
    compute_labels = partial(_label_iteratively, edges, edges_per_task)
    return materialize_with_cleanup(edges.sparkSession, compute_labels, "labels")


def _label_iteratively(edges: DataFrame, edges_per_task: int) -> DataFrame:
    node_mappings = []
    while True:
        edges, edge_count = materialize_counted(
            edges.filter(F.col("src") != F.col("dst")), "edges"
        )
        if edge_count <= edges_per_task:
            break
        mapping, edges = _contract_graph(edges, shares=2 * edge_count / edges_per_task)
        node_mappings.append(mapping)

    labels = _label_each_partition(edges.coalesce(1))
    if not node_mappings:
        return labels
    labels = materialize(labels, "labels")
    for mapping in reversed(node_mappings):
        merged = lookup_join(
            mapping, labels.toDF("component", "merged"), ["component"], "left"
        )
        component = F.coalesce("merged", "component").alias("component")
        labels = materialize(merged.select("node", component), "labels")
    return _relabel_by_min_node(labels)


def _contract_graph(edges: DataFrame, shares: float) -> tuple[DataFrame, DataFrame]:
    """Contract the graph and return the ``node`` to ``component`` mapping and the new edges.

    The new node ids are hashes, which never collide for a single bigint. Hashing randomizes the
    root order; a chain of increasing ids would otherwise double its edges in every iteration.
    """
    num_partitions = max(
        min(shares, get_shuffle_partitions(edges.sparkSession)),
        shares / _TASK_GROWTH_FACTOR,
    )
    symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    local_labels = _label_each_partition(
        symmetric_edges.repartitionByRange(math.ceil(num_partitions), "src", "dst")
    )
    roots = materialize(
        local_labels.groupBy("node").agg(F.collect_set("component").alias("all")),
        "roots",
    )
    relabelled = roots.withColumn("component", F.xxhash64(F.array_min("all")))
    root_edges = relabelled.select("component", F.explode("all").alias("root"))
    next_edges = (
        root_edges.select("component", F.xxhash64("root")).toDF("src", "dst").distinct()
    )
    return relabelled.drop("all"), next_edges


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    joined = lookup_join(labels, min_nodes, ["component"])
    return joined.select("node", F.col("lowest").alias("component"))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Unlabelled nodes keep their id."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = df.join(label_lookup, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _label_each_partition(edges: DataFrame) -> DataFrame:
    """Compute connected components locally within each partition."""

    # A nested function is serialized by value, so executors do not need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (edge_batches := list(batches)):
            return
        endpoints = [
            batch[name].to_numpy() for name in ("src", "dst") for batch in edge_batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        # Union-find: link roots to their lowest neighbour and compress paths until no edges remain.
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            src, dst = parent[src], parent[dst]
            src, dst = src[src != dst], dst[src != dst]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.mapInArrow(label_partition, "node bigint, component bigint")
