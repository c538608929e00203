"""Compute the six dashboard panels from a warehouse that may be receiving concurrent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.analytics.hotspots import find_hotspots
from casemill.analytics.offences import top_crime_types
from casemill.analytics.overview import area_ranking, time_of_day_profile
from casemill.analytics.trends import category_trend, period_trend
from casemill.execution import materialize
from casemill.functions.geo import CELL_COLUMNS, has_valid_coordinates, grid_cell
from casemill.model.star import AREAS, CRIMES, LINKS, REPORTS
from casemill.operators.merge import union_all
from casemill.sources.table_store import TableStore


def build_dashboard_panels(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Return one row per ``panel`` and ``item``, with its ``label`` and ``reports`` count.

    All panels read the tables in place, as of the latest committed batch. Panels that only count
    reports share a single scan, whose aggregates are materialized to scratch storage.
    """
    snapshot = TableStore(spark, warehouse_path).as_of()
    reports, links, crimes = (
        snapshot.read(table) for table in (REPORTS, LINKS, CRIMES)
    )
    by_time, by_area, by_day, by_cell = _aggregate_report_counts(reports)
    # Panel name -> (DataFrame, item key columns, label column).
    panels = {
        "top_crime_types": (top_crime_types(links, crimes), ["crmcd"], "crmcddesc"),
        "time_of_day_profile": (
            time_of_day_profile(by_time, "count"),
            ["hour"],
            "dayperiod",
        ),
        "area_ranking": (
            area_ranking(by_area, snapshot.read(AREAS), "count"),
            ["areaid"],
            "areaname",
        ),
        "category_trend": (
            category_trend(reports, links, crimes),
            ["crmcd"],
            "direction",
        ),
        "period_trend": (
            period_trend(by_day, "count"),
            ["grain", "period_start"],
            "change",
        ),
        "hotspots": (
            find_hotspots(by_cell, weight="count"),
            ["cell_y", "cell_x"],
            "position",
        ),
    }
    return union_all(
        panel_df.select(
            F.lit(panel_name).alias("panel"),
            F.concat_ws(":", *key_cols).alias("item"),
            F.col(label_col).cast("string").alias("label"),
            "reports",
        )
        for panel_name, (panel_df, key_cols, label_col) in panels.items()
    )


def _aggregate_report_counts(reports: DataFrame) -> tuple[DataFrame, ...]:
    """Compute the report ``count`` by time, area, day and grid cell in a single scan.

    Each cell is represented by a ``lat`` and ``lon`` within its bounds.
    """
    grouping_sets = {
        "time": ["timeocc"],
        "area": ["areaid"],
        "day": ["dateocc"],
        "cell": list(CELL_COLUMNS),
    }
    grouping_labels = (
        F.when(F.grouping(keys[0]) == 0, name) for name, keys in grouping_sets.items()
    )
    coordinates = {
        axis: F.when(has_valid_coordinates(), F.col(axis)) for axis in ("lat", "lon")
    }
    counts = (
        reports.withColumns(coordinates)
        .select("*", *grid_cell())
        .groupingSets(
            list(grouping_sets.values()), "timeocc", "areaid", "dateocc", *CELL_COLUMNS
        )
        .agg(
            F.coalesce(*grouping_labels).alias("grouped_by"),
            F.count("*").alias("count"),
            *(F.min(axis).alias(axis) for axis in coordinates),
        )
    )
    counts = materialize(counts, "report-counts")
    by_time, by_area, by_day, by_cell = (
        counts.filter(F.col("grouped_by") == name) for name in grouping_sets
    )
    # Time, area and day have low cardinality, and their panels' window functions would
    # collapse the partitions anyway.
    return by_time.coalesce(1), by_area.coalesce(1), by_day.coalesce(1), by_cell
