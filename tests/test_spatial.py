"""Tests for distance joins, connected components and clustering against brute-force results."""

from __future__ import annotations

from itertools import combinations, product
from math import asin, cos, radians, sin, sqrt
from random import Random
from typing import NamedTuple

import pytest

from casemill.execution import materialize_counted
from casemill.functions.geo import grid_cell
from casemill.operators import components
from casemill.operators.clustering import (
    Centroid,
    NeighbourCriteria,
    cluster_events,
    cluster_by_density,
    k_means,
)
from casemill.operators.components import connected_components
from casemill.operators.proximity import (
    EARTH_RADIUS_M,
    distance_join,
    with_recent_neighbour_counts,
)
from tests.builders import make_df
from tests.support import assert_same_rows, collect_rows

SCHEMA = "id bigint, lat double, lon double, day int, weight bigint"


class Event(NamedTuple):
    id: int
    lat: float
    lon: float
    day: int
    weight: int


@pytest.fixture(scope="module")
def events():
    """Return events at distinct positions in a city, across the antimeridian and near the North Pole."""
    rng = Random(1)
    positions = [(-16.5, 180.0), (-16.5001, -180.0), (90.0, 0.0)]
    for _ in range(100):
        lon_sign = rng.choice([-1, 1])
        positions += [
            (rng.uniform(34.05, 34.064), rng.uniform(-118.25, -118.234)),
            (rng.uniform(-16.507, -16.493), lon_sign * rng.uniform(179.993, 180)),
            (rng.uniform(89.99, 90), rng.uniform(-180, 180)),
        ]
    return [
        Event(i, *position, rng.randint(-12, 12), rng.choice([1, 1, 1, 4]))
        for i, position in enumerate(positions)
    ]


def haversine_metres(a, b):
    sin_half_dlat = sin(radians(a.lat - b.lat) / 2)
    sin_half_dlon = sin(radians(a.lon - b.lon) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_grid_cell_lower_bound_is_inclusive(spark):
    positions_df = make_df(
        spark, "lat double, lon double", [(37.29, -140.2241), (0.00995, -0.00005)]
    )
    assert collect_rows(positions_df.select(*grid_cell())) == [(1, -1), (3729, -14023)]
    with pytest.raises(ValueError, match="multiple"):
        grid_cell(0.00015)


def test_distance_join_returns_exactly_the_pairs_within_radius(spark, events):
    events_df = make_df(spark, SCHEMA, events)
    expected = (
        (a.id, b.id)
        for a, b in product(events, events)
        if haversine_metres(a, b) <= 200
    )
    assert_same_rows(
        collect_rows(distance_join(events_df, events_df, 200), "id", "other_id"),
        expected,
    )


def test_recent_neighbours_are_counted_per_day(spark, events):
    def count_recent_neighbours(event):
        neighbour_days = [
            other.day for other in events if haversine_metres(event, other) <= 400
        ]
        return [neighbour_days.count(event.day - lag) for lag in range(1, 6)]

    counts_df = with_recent_neighbour_counts(
        make_df(spark, SCHEMA, events), metres=400, days=5
    )
    assert collect_rows(counts_df, "id", "recent") == [
        (event.id, count_recent_neighbours(event)) for event in events
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_match_reference_in_single_or_multiple_passes(
    spark, edges_per_task
):
    path_nodes = Random(1).sample(range(-100, 100), 200)
    star_edges = [(1_000, leaf) for leaf in range(900, 1_000)]
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *star_edges,
        (2_000, 2_001),
        (2_001, 2_000),
    ]
    edges_df = make_df(spark, "src bigint, dst bigint", [*edges, (3_000, 3_000)])
    labels_df = connected_components(edges_df, edges_per_task)
    assert collect_rows(labels_df) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("scouts", [0, 1, 64])
def test_event_clusters_are_exact_for_any_sample_size(spark, events, scouts):
    edges = [
        (a.id, b.id)
        for a, b in combinations(events, 2)
        if abs(a.day - b.day) <= 4
        and a.weight == b.weight
        and haversine_metres(a, b) <= 350
    ]
    criteria = NeighbourCriteria(metres=350, days=4, keys=["weight"])
    labels_df = cluster_events(make_df(spark, SCHEMA, events), criteria, scouts)
    assert collect_rows(labels_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_density_clustering_labels_core_and_border_points(spark, events):
    neighbours = {
        a: [b for b in events if haversine_metres(a, b) <= 150] for a in events
    }
    core_points = {
        event
        for event in events
        if sum(other.weight for other in neighbours[event]) >= 8
    }
    labels = reference_connected_components(
        [(a.id, b.id) for a in core_points for b in neighbours[a] if b in core_points]
    )
    expected = [
        (
            event.lat,
            event.lon,
            "core" if event in core_points else "border",
            min(reachable_clusters),
        )
        for event in events
        if (
            reachable_clusters := [
                labels[other.id] for other in neighbours[event] if other in core_points
            ]
        )
    ]
    assert len(core_points) < len(expected) < len(events)
    clusters_df = cluster_by_density(
        make_df(spark, SCHEMA, events).drop("day"), 150, min_weight=8
    )
    assert_same_rows(
        collect_rows(clusters_df, "lat", "lon", "kind", "cluster_id"), expected
    )


def test_k_means_assigns_ties_to_first_centroid_and_keeps_empty_cluster_centroid(spark):
    points_df = make_df(
        spark, "lat double, lon double, weight bigint", [(1.0, 0.0, 3), (-3.0, 0.0, 1)]
    )
    initial_centroids = [Centroid(0.0, 0.0), Centroid(2.0, 0.0)]
    assert k_means(points_df, initial_centroids, iterations=3) == [
        Centroid(0.0, 0.0, 4),
        Centroid(2.0, 0.0, 0),
    ]


def test_edge_count_stays_bounded_for_interleaved_ascending_paths(spark, monkeypatch):
    """Crime series form interleaved ascending paths because report numbers increase over time."""
    edge_counts = []

    def materialize_spy(edges, purpose):
        materialized_df, count = materialize_counted(edges, purpose)
        edge_counts.append(count)
        return materialized_df, count

    monkeypatch.setattr(components, "materialize_counted", materialize_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    edges_df = session.range(3_200).selectExpr("id AS src", "id + 100 AS dst")
    labels_df = connected_components(edges_df, edges_per_task=200)
    assert collect_rows(labels_df) == [(node, node % 100) for node in range(3_300)]
    assert max(edge_counts) <= 2 * edge_counts[0]
