"""Grid-based hotspot analysis. Reports without valid coordinates are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.functions.calendar import quarter_index
from casemill.functions.geo import (
    CELL_COLUMNS,
    CELL_DEGREES,
    has_valid_coordinates,
    grid_cell,
)
from casemill.functions.reports import report_count
from casemill.operators.components import connected_components, relabel
from casemill.operators.ranking import global_aggregates, top_overall
from casemill.operators.skew import lookup_join

REGION_CELL_DEGREES = 0.002

# Critical z-score at the 5% significance level.
HOTSPOT_Z_THRESHOLD = 1.96

# Exceeds the number of cells per row in the finest grid, so cell IDs sort in row-major order.
_ROW_STRIDE = 2**23


def count_reports_by_cell(
    reports: DataFrame,
    degrees: float = CELL_DEGREES,
    *group_cols: Column,
    weight: str | None = None,
) -> DataFrame:
    """Count ``reports`` per non-empty grid cell, additionally grouped by ``group_cols``."""
    geocoded = reports.filter(has_valid_coordinates())
    return geocoded.groupBy(*grid_cell(degrees), *group_cols).agg(
        report_count(weight).alias("reports")
    )


def find_hotspots(
    reports: DataFrame,
    k: int = 20,
    degrees: float = CELL_DEGREES,
    weight: str | None = None,
) -> DataFrame:
    """Return the top ``k`` cells by report count, breaking ties by lowest cell index."""
    return top_overall(
        count_reports_by_cell(reports, degrees, weight=weight),
        [F.desc("reports"), *CELL_COLUMNS],
        k,
    )


def hotspot_scores(reports: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    """Compute each non-empty cell's Getis-Ord Gi* score over itself and its non-empty neighbours.

    Each cell's count is exploded into the nine 3x3 blocks that contain it, avoiding a self-join.
    """
    cells = count_reports_by_cell(reports, degrees)
    offsets = F.lit([-1, 0, 1])
    is_centre = (F.col("dy") == 0) & (F.col("dx") == 0)
    blocks = (
        cells.withColumn("dy", F.explode(offsets))
        .withColumn("dx", F.explode(offsets))
        .groupBy(
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
        )
        .agg(
            F.max(F.when(is_centre, F.col("reports"))).alias("reports"),
            F.count("*").cast("int").alias("block_cells"),
            F.sum("reports").alias("block_reports"),
        )
        .filter(F.col("reports").isNotNull())
    )
    city_stats = global_aggregates(
        cells, cells=F.count("*"), mean=F.avg("reports"), spread=F.stddev_pop("reports")
    )
    n = F.col("city.cells")
    block_size = F.col("block_cells")
    deviation = F.col("block_reports") - F.col("city.mean") * block_size
    standard_error = F.col("city.spread") * F.sqrt(
        F.try_divide(block_size * (n - block_size), n - 1)
    )
    return (
        blocks.withColumn("city", city_stats)
        .withColumn("score", F.try_divide(deviation, standard_error))
        .withColumn(
            "is_hot", F.coalesce(F.col("score") >= HOTSPOT_Z_THRESHOLD, F.lit(False))
        )
        .drop("city")
    )


def hotspot_persistence(
    reports: DataFrame, k: int = 20, degrees: float = CELL_DEGREES
) -> DataFrame:
    """Measure how often and how long cells rank in the quarterly top ``k``, including ties."""
    quarter = F.col("quarter")
    dated_reports = reports.filter(F.col("dateocc").isNotNull())
    counts = count_reports_by_cell(
        dated_reports, degrees, F.trunc("dateocc", "quarter").alias("quarter")
    )
    latest_quarter = global_aggregates(
        counts, quarter=F.max(quarter), reports=F.sum("reports")
    )["quarter"]
    rank = F.rank().over(Window.partitionBy(quarter).orderBy(F.desc("reports")))
    # Gaps and islands: quarter index minus row number is constant across consecutive quarters.
    run_id = quarter_index(quarter) - F.row_number().over(
        Window.partitionBy(*CELL_COLUMNS).orderBy(quarter)
    )
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .withColumn("run", run_id)
        .withColumn(
            "run_length", F.count("*").over(Window.partitionBy(*CELL_COLUMNS, "run"))
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("hot_quarters"),
            F.max("run_length").cast("int").alias("longest_run"),
            F.min(quarter).alias("first_hot"),
            F.max(quarter).alias("last_hot"),
        )
        .withColumn("still_hot", F.col("last_hot") == latest_quarter)
    )


def hotspot_regions(
    reports: DataFrame, degrees: float = REGION_CELL_DEGREES
) -> DataFrame:
    """Assign each cell with at least the mean report count to a connected region of such cells.

    Each region is identified by its lowest-indexed cell.
    """
    cells = count_reports_by_cell(reports, degrees)
    city_stats = global_aggregates(cells, cells=F.count("*"), reports=F.sum("reports"))
    cell_id = F.col("cell_y") * _ROW_STRIDE + F.col("cell_x")
    is_dense = F.col("reports").cast("decimal(19)") * F.col("city.cells") >= F.col(
        "city.reports"
    )
    dense_cells = cells.withColumn("city", city_stats).filter(is_dense).drop("city")
    dense_cells = materialize(dense_cells.withColumn("region", cell_id), "dense-cells")

    # Check only the east and next-row neighbours; the other four are covered by symmetry.
    neighbour_offsets = F.lit([1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1])
    edges = (
        dense_cells.select(
            F.col("region").alias("src"), F.explode(neighbour_offsets).alias("step")
        )
        .select("src", (F.col("src") + F.col("step")).alias("dst"))
        .join(dense_cells.select(F.col("region").alias("dst")), "dst", "left_semi")
    )
    labelled_cells = relabel(dense_cells, "region", connected_components(edges))
    regions = labelled_cells.groupBy("region").agg(
        F.min_by("cell_y", cell_id).alias("region_y"),
        F.min_by("cell_x", cell_id).alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("reports").alias("region_reports"),
    )
    return lookup_join(labelled_cells, regions, ["region"]).drop("region")
