"""Verify matches on full shingle sets within groups of any size, and find connected components.

A task compares all pairs in a work *unit* of bounded weight and emits at most one edge per set
rather than every matching pair. Larger groups are first compared within random blocks, which
connects most of a large group of near-duplicates. Only sets outside the largest component are then
compared against the whole group. If there are many, the group is first split using similarity
bounds that preserve all matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from casemill.llm import batches
from casemill.llm.frames import broadcast_or_salted_join
from casemill.llm.shingles import shingle_sets
from casemill.operators.components import connected_components, relabel
from casemill.operators.ranking import top_per_group

Sizes = TypeVar("Sizes", Column, np.ndarray)

_SMALL_GROUP_MAX_BLOCKS = 4
_BANDS_PER_GROUP = 32
_BAND_WIDTH = 1.03
_MAX_MATRIX_CELLS = 1 << 22
_EDGES_PER_BATCH = 10_000


class _BlockLayout(NamedTuple):
    """Block grid per group: ``rows`` for sets outside component ``bulk``, ``columns`` for all."""

    members: DataFrame
    groups: DataFrame
    most_rows: int
    units: int


@dataclass(frozen=True)
class SetComparison:
    """Matches sets of ``width``-word shingles with Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction
    max_weight: int

    def components(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each matched set (``node``) and its ``component``. No in-group match is missed.

        ``groups`` has ``group``, ``set_id`` and ``weight``; ``texts`` has a ``text`` for each set.
        """
        block_counts = groups.groupBy("group").agg(
            self._blocks(F.col("weight")).alias("blocks")
        )
        with_block_counts = broadcast_or_salted_join(
            groups, block_counts, ["group"], F.lit(24)
        )
        is_split = F.col("blocks") > 1
        groups, n_split_rows = materialize_counted(
            with_block_counts, "groups", F.count_if(is_split)
        )

        # Partition each group with two independent hashes so matches connect across blocks.
        unit_ids = F.array(
            *(
                F.xxhash64("group", F.lit(seed), _block("blocks", seed))
                for seed in (0, 1)
            )
        )
        unit = F.explode(F.slice(unit_ids, 1, is_split.cast("int") + 1)).alias("unit")
        labels = connected_components(self._links(groups.select("set_id", unit), texts))
        if not n_split_rows:
            return labels
        extra_edges = self._links(
            self._outsider_units(groups.filter(is_split), labels, texts), texts
        )
        return connected_components(extra_edges.union(labels))

    def _outsider_units(
        self, groups: DataFrame, labels: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Build units pairing blocks outside a group's largest component with all its blocks."""
        candidates = self._linkable(groups, texts).withColumn("label", F.col("set_id"))
        layout = self._layout(relabel(candidates, "label", labels))
        for split in (self._split_by_rare_shingles, self._split_by_large_classes):
            if layout.most_rows > _SMALL_GROUP_MAX_BLOCKS:
                split_layout = self._layout(split(layout.members, texts))
                layout = min(split_layout, layout, key=attrgetter("units"))
        with_layout = broadcast_or_salted_join(
            layout.members, layout.groups, ["group"], F.lit(40)
        )
        outside_largest = with_layout.filter(F.col("label") != F.col("bulk"))
        row_blocks = outside_largest.select(
            "set_id", "group", _block("rows", 0), _explode_block_ids("columns")
        )
        column_blocks = with_layout.select(
            "set_id", "group", _explode_block_ids("rows"), _block("columns", 1)
        )
        cells = row_blocks.union(column_blocks).toDF("set_id", "group", "row", "column")
        return cells.select(
            "set_id", F.xxhash64("group", "row", "column").alias("unit")
        )

    def _layout(self, members: DataFrame) -> _BlockLayout:
        members = materialize(members, "members")
        component_weights = members.groupBy("group", "label").agg(
            F.sum("weight").alias("weight")
        )
        remaining_blocks = (F.sum("weight") - F.max("weight")) / self.max_weight
        groups = component_weights.groupBy("group").agg(
            F.max_by("label", F.struct("weight", "label")).alias("bulk"),
            F.ceil(remaining_blocks).alias("rows"),
            self._blocks(F.col("weight")).alias("columns"),
        )
        groups, metrics = materialize_with_metrics(
            groups.filter(F.col("rows") > 0),
            "layouts",
            most_rows=F.max("rows"),
            units=F.sum(F.col("rows") * F.col("columns")),
        )
        return _BlockLayout(members, groups, **metrics)

    def _split_by_rare_shingles(
        self, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Use prefix filtering to split groups that share only boilerplate, preserving all matches.

        A set's prefix is its rarest shingles, one more than a matching set may lack, so matching
        sets always share a prefix shingle. Sets connected by these shingles form the new groups.
        """
        join_keys = ["group", "shingle"]
        size = F.col("n_shingles")
        shingles = self._held(_join_texts(members, texts))
        counts = shingles.groupBy(*join_keys).count().filter(F.col("count") > 1)
        with_counts = broadcast_or_salted_join(
            shingles, counts, join_keys, F.lit(32), "left"
        )
        rarest_first = Window.partitionBy("group", "set_id").orderBy("count", "shingle")
        ranked = with_counts.withColumn("rarity", F.row_number().over(rarest_first))
        prefixes = ranked.filter(
            _meets_jaccard_threshold(size - F.col("rarity") + 1, size, self.threshold)
        )
        prefixes = materialize(
            prefixes.dropna(subset="count").select(*join_keys, "set_id"),
            "rare-shingles",
        )

        min_set_ids = prefixes.groupBy(*join_keys).agg(F.min("set_id").alias("dst"))
        edges = broadcast_or_salted_join(
            prefixes.withColumnRenamed("set_id", "src"),
            min_set_ids,
            join_keys,
            F.lit(32),
        )
        subgroups = connected_components(edges.select("src", "dst").distinct())
        return (
            members.drop("group")
            .distinct()
            .join(subgroups.toDF("set_id", "group"), "set_id")
        )

    def _split_by_large_classes(
        self, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Split groups whose large components are similar but rarely match, preserving all matches.

        A *band* holds similarly sized sets from one component. Each of the top bands by weight
        becomes a group, and the remaining sets form one more. A set is also added to a heavier band
        of another component if its overlap with that band's combined shingles could yield a match.
        """
        join_keys = ["group", "shingle"]
        position = F.col("position")
        ranked, bands = self._in_bands(members, texts)
        shingles = self._held(_join_texts(ranked, texts))
        band_shingles = shingles.filter(position <= _BANDS_PER_GROUP)
        bands_by_shingle = band_shingles.groupBy(*join_keys).agg(
            F.collect_set(position).alias("bands")
        )
        heavier_bands = F.filter("bands", lambda band: band < position)
        shingle_matches = broadcast_or_salted_join(
            shingles, bands_by_shingle, join_keys, 4 * F.size("bands") + 48
        ).select(
            *members.columns, "n_shingles", F.explode(heavier_bands).alias("position")
        )
        overlaps = shingle_matches.groupBy(*shingle_matches.columns).count()
        target_bands = bands.select(
            "group", "position", "smallest", F.col("label").alias("partner")
        )
        candidates = broadcast_or_salted_join(
            overlaps, target_bands, ["group", "position"], F.lit(40)
        ).filter((F.col("label") != F.col("partner")) & self._may_link(F.col("count")))
        assignments = ranked.union(candidates.select(*ranked.columns))
        return assignments.withColumn("group", F.xxhash64("group", position)).drop(
            "position"
        )

    def _in_bands(
        self, members: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members with their band's rank by weight (``position``), and the top bands."""
        band_keys = ["group", "label", "band"]
        size = F.col("n_shingles")
        with_sizes = _join_texts(members, texts.drop("text"))
        banded = with_sizes.withColumn("band", F.floor(F.log(_BAND_WIDTH, size)))
        bands = banded.groupBy(*band_keys).agg(
            F.sum("weight").alias("total"), F.min(size).alias("smallest")
        )
        large_bands = bands.filter(F.col("total") > self.max_weight)
        order = [F.desc("total"), "label", "band"]
        top_bands = materialize(
            top_per_group(large_bands, ["group"], order, _BANDS_PER_GROUP), "bands"
        )
        ranked = broadcast_or_salted_join(
            banded,
            top_bands.select(*band_keys, "position"),
            band_keys,
            F.lit(40),
            "left",
        )
        position = F.coalesce("position", F.lit(_BANDS_PER_GROUP + 1)).alias("position")
        return ranked.select(*members.columns, position), top_bands

    def _held(self, members: DataFrame) -> DataFrame:
        shingle_udf = batches.make_text_udf(
            partial(_build_shingle_lists, width=self.width), "array<bigint>"
        )
        return members.withColumn("shingle", F.explode(shingle_udf("text"))).drop(
            "text"
        )

    def _linkable(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune sets that cannot match any other set in their group.

        A set's overlap is limited to shingles that also occur elsewhere in the group, and any
        matching set is at least as large as the group's smallest set.
        """
        members = materialize(_join_texts(groups, texts), "split-groups")
        shingles = self._held(members)
        frequencies = shingles.groupBy("group", "shingle").agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("holders")
        )
        unique_counts = (
            frequencies.filter(F.col("holders") == 1).groupBy("group", "set_id").count()
        )
        min_sizes = members.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
        with_min_sizes = broadcast_or_salted_join(
            members.drop("text"), min_sizes, ["group"], F.lit(24)
        )

        max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
        with_counts = with_min_sizes.join(unique_counts, ["group", "set_id"], "left")
        return with_counts.filter(self._may_link(max_overlap)).select(
            "group", "set_id", "weight"
        )

    def _may_link(self, max_overlap: Column) -> Column:
        """Check whether ``max_overlap`` allows a match with a set of size ``smallest`` or more."""
        union_size = F.col("n_shingles") + F.greatest(
            F.col("smallest") - max_overlap, F.lit(0)
        )
        return _meets_jaccard_threshold(max_overlap, union_size, self.threshold)

    def _links(self, units: DataFrame, texts: DataFrame) -> DataFrame:
        with_texts = _join_texts(units, texts.select("set_id", "text"))
        partitioned = with_texts.repartition("unit").sortWithinPartitions(
            "unit", "set_id"
        )
        compare = partial(_compare_units, width=self.width, threshold=self.threshold)
        return partitioned.mapInArrow(compare, "src bigint, dst bigint")

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self.max_weight)


def _join_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join assignments to texts on ``set_id``, shuffling texts only if assignments are large."""
    assignment = F.struct(*(name for name in assignments.columns if name != "set_id"))
    per_set = assignments.groupBy("set_id").agg(F.collect_set(assignment).alias("uses"))
    joined = broadcast_or_salted_join(
        texts, per_set, ["set_id"], (F.size("uses") + 1) * 32
    )
    return joined.select(*texts.columns, F.inline("uses"))


def _block(count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "set_id"), F.col(count_col))


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _meets_jaccard_threshold(
    intersection_size: Sizes, union_size: Sizes, threshold: Fraction
) -> Sizes:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    sets = shingle_sets(texts, width)
    return pa.array(
        [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
    )


def _compare_units(
    rows: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sets to their component root in each unit. Rows must be sorted by unit."""
    edges = []
    for _, members in groupby(_iter_shingle_sets(rows, width), itemgetter(0)):
        _, ids, sets = zip(*members, strict=True)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _count_intersections(sets)
        roots = _find_component_roots(
            _meets_jaccard_threshold(
                intersections, sizes[:, None] + sizes - intersections, threshold
            )
        )
        edges += [
            (ids[node], ids[root]) for node, root in enumerate(roots) if node != root
        ]
        if len(edges) >= _EDGES_PER_BATCH:
            yield _build_edge_batch(edges)
            edges = []
    yield _build_edge_batch(edges)


def _iter_shingle_sets(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in rows:
        for row_slice, texts in batches.iter_slices(batch["text"]):
            keys = (batch[name][row_slice].to_pylist() for name in ("unit", "set_id"))
            yield from zip(*keys, shingle_sets(texts, width), strict=True)


def _count_intersections(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets using an incidence matrix product."""
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    frequencies = np.diff(
        batches.find_run_starts(shingles[order]), append=len(shingles)
    )
    set_indices = np.arange(len(sets)).repeat(
        [len(shingle_set) for shingle_set in sets]
    )
    set_indices = set_indices[order[(frequencies > 1).repeat(frequencies)]]
    offsets = batches.lengths_to_offsets(frequencies[frequencies > 1])

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
            batches.parent_indices(chunk_offsets),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if np.array_equal(min_roots, roots):
            return roots
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]


def _build_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"src": src, "dst": dst})
