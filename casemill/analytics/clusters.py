"""Spatial clustering and proximity analysis based on distance rather than grid cells."""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_counted
from casemill.functions.geo import CELL_COLUMNS, has_valid_coordinates, grid_cell
from casemill.operators.clustering import (
    Centroid,
    NeighbourCriteria,
    cluster_events,
    cluster_by_density,
    k_means,
    weighted_centroid_aggs,
)
from casemill.operators.proximity import with_recent_neighbour_counts
from casemill.operators.skew import lookup_join


def _filter_located_and_dated(reports: DataFrame) -> DataFrame:
    """Return reports with valid coordinates and an occurrence date."""
    valid_reports = reports.filter(
        has_valid_coordinates() & F.col("dateocc").isNotNull()
    )
    return valid_reports.select(
        "dr_no", "lat", "lon", F.unix_date("dateocc").alias("day")
    )


def near_repeats(reports: DataFrame, metres: float = 200, days: int = 14) -> DataFrame:
    """Count each report's neighbours in the preceding ``days`` and the days since the latest."""
    daily_counts = F.col("recent")
    days_since_latest = F.array_position(
        F.transform(daily_counts, lambda count: count > 0), True
    )
    return with_recent_neighbour_counts(
        _filter_located_and_dated(reports), metres, days
    ).select(
        "dr_no",
        F.aggregate(
            daily_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("forerunners"),
        F.nullif(days_since_latest, F.lit(0)).cast("int").alias("days_since"),
    )


def crime_series(
    reports: DataFrame, links: DataFrame, metres: float = 300, days: int = 7
) -> DataFrame:
    """Find crime series as connected components of nearby reports that share an offence.

    The series ID is its lowest report number. A report with multiple offences merges their
    components.
    """
    report_offences = (
        _filter_located_and_dated(reports)
        .join(links, "dr_no")
        .withColumnRenamed("dr_no", "id")
    )
    events = materialize(report_offences, "events")
    labels = cluster_events(
        events, NeighbourCriteria(metres, days, keys=["crmcd"])
    ).toDF("dr_no", "series_id")
    series_stats = (
        labels.join(reports, "dr_no")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("series_size"),
            F.min("dateocc").alias("first_date"),
            F.max("dateocc").alias("last_date"),
        )
    )
    return lookup_join(labels, series_stats, ["series_id"]).select(
        "dr_no", *series_stats.columns
    )


def density_clusters(
    reports: DataFrame,
    metres: float = 150,
    min_reports: int = 5,
    min_share: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Label geocoded reports as ``core``, ``border`` or ``noise``, with a DBSCAN ``cluster_id``.

    A core report has at least ``min_reports`` reports, and at least ``min_share`` of all geocoded
    reports, within ``metres``.
    """
    geocoded = reports.filter(has_valid_coordinates()).select("dr_no", "lat", "lon")
    weighted_points = geocoded.groupBy("lat", "lon").agg(
        F.min("dr_no").alias("id"), F.count("*").alias("weight")
    )
    points, total = materialize_counted(weighted_points, "sites", F.sum("weight"))
    clusters = cluster_by_density(
        points, metres, max(min_reports, math.ceil(total * min_share))
    )
    counts = points.withColumnRenamed("weight", "count")
    return (
        lookup_join(geocoded, clusters, ["lat", "lon"], "left", counts=counts)
        .select("dr_no", "kind", "cluster_id")
        .fillna({"kind": "noise"})
    )


def find_hotspot_centres(
    reports: DataFrame, k: int = 12, iterations: int = 10
) -> DataFrame:
    """Find ``k`` patrol centres using k-means, seeded with the densest grid cells' centroids."""
    weighted_points = (
        reports.filter(has_valid_coordinates())
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("weight"))
    )
    points = materialize(weighted_points, "sites")
    densest_cells = (
        points.groupBy(*grid_cell())
        .agg(*weighted_centroid_aggs())
        .orderBy(F.desc("weight"), *CELL_COLUMNS)
    )
    initial_centroids = [Centroid(cell.lat, cell.lon) for cell in densest_cells.take(k)]
    centroids = k_means(points, initial_centroids, iterations)

    rows = [
        {
            "centre_id": centre_id,
            "lat": centroid.lat,
            "lon": centroid.lon,
            "reports": centroid.weight,
        }
        for centre_id, centroid in enumerate(centroids, start=1)
    ]
    schema = pa.schema(
        {"centre_id": "int32", "lat": "double", "lon": "double", "reports": "int64"}
    )
    return reports.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
