"""Spatial queries on the stored reports: addresses, hotspots, clusters and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.analytics import addresses, clusters
from casemill.analytics import hotspots as grid
from casemill.queries.data_folder import DataFolder


def address_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank addresses by report count, with their cumulative share of reports."""
    return addresses.compute_address_concentration(DataFolder(spark, data_dir).reports)


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing report coordinates from the typical coordinates of the same address."""
    return addresses.fill_missing_coordinates(DataFolder(spark, data_dir).reports)


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty densest cells of a 0.01-degree grid."""
    return grid.find_hotspots(DataFolder(spark, data_dir).reports)


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each non-empty cell's neighbourhood is denser than expected by chance."""
    return grid.hotspot_scores(DataFolder(spark, data_dir).reports)


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify persistent, emerging and faded hotspots."""
    return grid.hotspot_persistence(DataFolder(spark, data_dir).reports)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense cells into regions of arbitrary shape."""
    return grid.hotspot_regions(DataFolder(spark, data_dir).reports)


def hotspot_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twelve patrol centres using k-means."""
    return clusters.find_hotspot_centres(DataFolder(spark, data_dir).reports)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as density-connected clusters of reports rather than grid cells."""
    return clusters.density_clusters(DataFolder(spark, data_dir).reports)


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, count other reports within 200 metres in the preceding two weeks."""
    return clusters.near_repeats(DataFolder(spark, data_dir).reports)


def crime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of same-offence reports, each within 300 metres and a week of another."""
    data = DataFolder(spark, data_dir)
    return clusters.crime_series(data.reports, data.links)
