"""Spatial clustering of events: single-linkage clustering, DBSCAN and k-means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.operators.components import connected_components, relabel
from casemill.operators.proximity import EARTH_RADIUS_M, MARGIN, Grid, distance_join
from casemill.operators.skew import lookup_join

PROBES_PER_CELL = 64

_COORDINATE_COLUMNS = ["lat", "lon"]


@dataclass(frozen=True)
class NeighbourCriteria:
    """Criteria for neighbouring events: equal ``keys``, at most ``metres`` and ``days`` apart."""

    metres: float
    days: int | None = None
    keys: Sequence[str] = ()


def cluster_events(
    events: DataFrame,
    criteria: NeighbourCriteria,
    probes_per_cell: int = PROBES_PER_CELL,
) -> DataFrame:
    """Cluster transitively neighbouring events, labelled as in ``connected_components``.

    ``events`` needs ``id``, coordinates, the key columns and, if ``criteria.days`` is set, a
    ``day`` number. Rows with the same ``id`` are treated as one event.

    Events are bucketed into space-time cells small enough that all events in a cell are
    neighbours, so each needs only one edge, to the cell's ``leader`` (its minimum id). A single
    neighbouring pair connects two cells, so only about ``probes_per_cell`` positions per cell are
    sampled as probes. The remaining positions in dense cells are then compared only where a cell
    from another component is in range, which makes the result exact.
    """
    cell_keys = [*criteria.keys, "period", "cell"]
    day = F.lit(0) if criteria.days is None else F.col("day")
    bucketed = events.withColumns(
        {
            "period": F.floor(day / ((criteria.days or 0) + 1)),
            "cell": Grid.with_diameter(criteria.metres).cell(),
            "first_day": day,
            "last_day": day,
        }
    )
    sites = bucketed.groupBy(*cell_keys, *_COORDINATE_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("count"), *_day_range_aggs()
    )
    sites = materialize(sites, "sites")
    cells = sites.groupBy(*cell_keys).agg(
        F.min("id").alias("leader"),
        F.count("*").alias("positions"),
        F.sum("count").alias("count"),
    )
    is_dense = F.col("positions") > probes_per_cell
    cells, dense_cell_count = materialize_counted(cells, "cells", F.count_if(is_dense))
    sites = lookup_join(
        sites.drop("id", "count"), cells.drop("count"), cell_keys, counts=cells
    )
    sites = materialize(sites, "led-sites")

    sampled_sites = sites.filter(
        F.pmod(F.xxhash64(*_COORDINATE_COLUMNS), "positions") < probes_per_cell
    ).drop("positions")
    # Probe only the current and next period. The previous period's probes cover the reverse.
    probes = _explode_periods(sampled_sites, criteria, steps=[0, 1])
    sampled_edges = _build_leader_edges(
        probes, sampled_sites, criteria, [*criteria.keys, "period"]
    )
    members = lookup_join(
        bucketed.select("id", *cell_keys), cells, cell_keys, counts=cells
    )
    labels = connected_components(sampled_edges.union(members.select("id", "leader")))
    if not dense_cell_count:
        return labels

    missed_edges = _find_missed_edges(
        sites.withColumn("is_crowded", is_dense), labels, criteria
    )
    missed_edges, missed_count = materialize_counted(missed_edges, "missed-edges")
    return connected_components(missed_edges.union(labels)) if missed_count else labels


def _explode_periods(
    sites: DataFrame, criteria: NeighbourCriteria, steps: list[int]
) -> DataFrame:
    """Replicate each site once per period offset in ``steps``, if ``criteria.days`` is set."""
    if criteria.days is None:
        return sites
    return sites.withColumn(
        "period", F.explode(F.array(*(F.col("period") + n for n in steps)))
    )


def _is_candidate_pair(criteria: NeighbourCriteria) -> Column:
    days_apart = F.greatest(
        F.col("other_first_day") - F.col("last_day"),
        F.col("first_day") - F.col("other_last_day"),
    )
    return (days_apart <= (criteria.days or 0)) & (
        F.col("leader") != F.col("other_leader")
    )


def _build_leader_edges(
    probes: DataFrame,
    sites: DataFrame,
    criteria: NeighbourCriteria,
    join_keys: Sequence[str],
) -> DataFrame:
    pairs = distance_join(probes, sites, criteria.metres, join_keys).filter(
        _is_candidate_pair(criteria)
    )
    endpoints = ("leader", "other_leader")
    return pairs.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    ).distinct()


def _find_missed_edges(
    sites: DataFrame, labels: DataFrame, criteria: NeighbourCriteria
) -> DataFrame:
    """Find edges between neighbouring components that the sampled probes missed."""
    period_keys = [*criteria.keys, "period"]
    sites = materialize(
        relabel(sites.drop("positions"), "leader", labels), "labelled-sites"
    )
    dense_sites = sites.filter("is_crowded")
    circles = dense_sites.groupBy(*period_keys, "cell", "leader").agg(
        *_enclosing_circle_aggs(), *_day_range_aggs()
    )
    circles = materialize(circles, "circles")
    is_in_range = (
        F.col("chord_m") <= (F.col("other_radius_m") + criteria.metres) * MARGIN
    )
    boundary_sites = (
        distance_join(
            _explode_periods(sites, criteria, [-1, 0, 1]),
            circles,
            _cell_search_radius(criteria.metres),
            period_keys,
        )
        .filter(_is_candidate_pair(criteria) & is_in_range)
        .withColumn("cell", F.col("other_cell"))
        .select(*sites.columns)
    )
    return _build_leader_edges(
        boundary_sites, dense_sites, criteria, [*period_keys, "cell"]
    )


def _day_range_aggs() -> list[Column]:
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]


def _enclosing_circle_aggs() -> list[Column]:
    """Return aggregates for the centre and ``radius_m`` of a circle enclosing a cell's sites."""
    # Normalize longitude 180 to -180: they are the same meridian and share a cell.
    axes = {
        "lat": F.col("lat"),
        "lon": F.when(F.col("lon") < 180, F.col("lon")).otherwise(-180),
    }
    height, width = (F.radians(F.max(axis) - F.min(axis)) for axis in axes.values())
    diagonal = (
        F.hypot(height, width * F.cos(F.radians(F.min(F.abs("lat"))))) * EARTH_RADIUS_M
    )
    centre = (
        ((F.min(axis) + F.max(axis)) / 2).alias(name) for name, axis in axes.items()
    )
    return [*centre, (diagonal / 2).alias("radius_m")]


def _cell_search_radius(radius_m: float) -> float:
    """Return the maximum distance from a cell's circle centre to any neighbour of its sites."""
    return 1.5 * radius_m * MARGIN


def cluster_by_density(sites: DataFrame, radius_m: float, min_weight: int) -> DataFrame:
    """Run DBSCAN on distinct positions, each with its events' minimum ``id`` and ``weight``.

    A position is a ``core`` point if the total weight within ``radius_m``, including its own, is
    at least ``min_weight``. Neighbouring core points form a cluster labelled with their minimum
    id. Other positions in range of a core point are ``border`` points, assigned to the lowest
    such cluster id. Returns the coordinates, ``kind`` and ``cluster_id``; noise is omitted.
    """
    core = materialize(_find_core_sites(sites, radius_m, min_weight), "core-sites")
    labelled = relabel(core, "id", cluster_events(core, NeighbourCriteria(radius_m)))
    clusters = materialize(labelled.withColumnRenamed("id", "cluster_id"), "clusters")
    non_core = sites.select(*_COORDINATE_COLUMNS).join(
        core, _COORDINATE_COLUMNS, "left_anti"
    )
    border = (
        distance_join(non_core, clusters, radius_m)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min("other_cluster_id").alias("cluster_id"))
    )
    return clusters.withColumn("kind", F.lit("core")).unionByName(
        border.withColumn("kind", F.lit("border"))
    )


def _find_core_sites(sites: DataFrame, radius_m: float, min_weight: int) -> DataFrame:
    """Find the DBSCAN core points, using cell totals to skip most distance checks.

    If a cell's weight reaches ``min_weight``, all of its sites are core points. If its whole
    neighbourhood is below ``min_weight``, none are.
    """
    grid = Grid.with_diameter(radius_m)
    bucketed = sites.withColumn("cell", grid.cell())
    cells = bucketed.groupBy("cell").agg(
        *_enclosing_circle_aggs(), F.sum("weight").alias("weight")
    )
    cell_weight = F.max(F.when(F.col("cell") == F.col("reached"), F.col("weight")))
    candidate_cells = (
        grid.cells_within(cells, _cell_search_radius(radius_m), "reached")
        .groupBy("reached")
        .agg(
            (cell_weight >= min_weight).alias("is_heavy"),
            F.sum("weight").alias("in_reach"),
        )
        .filter(F.col("is_heavy").isNotNull() & (F.col("in_reach") >= min_weight))
        .select(F.col("reached").alias("cell"), "is_heavy")
    )
    site_cols = ["id", *_COORDINATE_COLUMNS]
    candidates = materialize(
        bucketed.join(candidate_cells, "cell").select(*site_cols, "is_heavy"),
        "candidates",
    )
    verified = (
        distance_join(candidates.filter(~F.col("is_heavy")), sites, radius_m)
        .groupBy(*site_cols)
        .agg(F.sum("other_weight").alias("around"))
        .filter(F.col("around") >= min_weight)
    )
    return (
        candidates.filter("is_heavy")
        .select(*site_cols)
        .unionByName(verified.select(*site_cols))
    )


class Centroid(NamedTuple):
    """A k-means centroid and the total weight assigned to it in the last iteration."""

    lat: float
    lon: float
    weight: int = 0


def weighted_centroid_aggs() -> list[Column]:
    """Return aggregates for a group's weighted mean position and total weight."""
    total_weight = F.sum("weight")
    means = (
        (F.sum(F.col(axis) * F.col("weight")) / total_weight).alias(axis)
        for axis in _COORDINATE_COLUMNS
    )
    return [*means, total_weight.alias("weight")]


def k_means(
    sites: DataFrame, initial_centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Run Lloyd's algorithm on weighted positions, using Euclidean distance in degrees.

    Ties go to the lowest centroid index, and empty clusters keep their centroid's position. Each
    iteration is one aggregation that returns a row per centroid. MLlib's k-means is not used
    because it does not accept initial centroids.
    """
    centroids = list(initial_centroids)
    centroid_aggs = weighted_centroid_aggs()
    for _ in range(iterations if centroids else 0):
        rows = (
            sites.groupBy(_nearest_centroid_index(centroids))
            .agg(*centroid_aggs)
            .collect()
        )
        updated = {index: Centroid(*values) for index, *values in rows}
        previous = centroids
        centroids = [
            updated.get(i, centroid._replace(weight=0))
            for i, centroid in enumerate(centroids)
        ]
        if centroids == previous:
            break
    return centroids


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    distances = ", ".join(
        f"pow(lat - ({centroid.lat!r}D), 2) + pow(lon - ({centroid.lon!r}D), 2)"
        for centroid in centroids
    )
    return F.expr(
        f"array_position(array({distances}), array_min(array({distances}))) - 1"
    )
