"""Spatial joins on the great-circle distance between ``lat``/``lon`` coordinates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.operators.skew import lookup_join, salted_join

EARTH_RADIUS_M = 6_371_000

# Safety factor that widens or narrows bounds to allow for floating-point error.
MARGIN = 1.0001

_AXES = ("_x", "_y", "_z")
_CELLS_PER_BAND_LIMIT = 2**32


@dataclass(frozen=True)
class Grid:
    """A spatial grid of latitude bands, split into cells at most ``side_m`` high and wide.

    Bands have fewer cells toward the poles and wrap around at the antimeridian.
    """

    side_m: float

    @classmethod
    def with_diameter(cls, metres: float) -> Grid:
        """Create a grid in which any two points in the same cell are at most ``metres`` apart."""
        return cls(metres / math.sqrt(2) / MARGIN)

    def cell(self) -> Column:
        """Return the ID of the cell that contains the row's coordinates."""
        band = self._band(F.col("lat"))
        num_cells = self._cells_in(band)
        return _cell_id(band, _grid_column_index(F.col("lon"), num_cells), num_cells)

    def cells_within(self, df: DataFrame, metres: float, output_col: str) -> DataFrame:
        """Explode each row into one row per cell that may contain a point within ``metres``."""
        angle = metres * MARGIN / EARTH_RADIUS_M
        lat = F.col("lat")
        lon = F.col("lon")
        band = F.col("_band")
        num_cells = F.col("_cells")
        lat_delta = math.degrees(angle)
        cos_lat = F.cos(F.radians(lat))
        lon_delta = F.when(
            cos_lat > math.sin(angle), F.degrees(F.asin(math.sin(angle) / cos_lat))
        ).otherwise(180.0)

        bands = F.sequence(self._band(lat - lat_delta), self._band(lat + lat_delta))
        west = _grid_column_index(lon - F.col("_width"), num_cells)
        east = _grid_column_index(lon + F.col("_width"), num_cells)
        return (
            df.withColumn("_width", lon_delta)
            .withColumn("_band", F.explode(bands))
            .withColumn("_cells", self._cells_in(band))
            .withColumn(
                "_column",
                F.explode(F.sequence(west, F.least(east, west + num_cells - 1))),
            )
            .select(
                *df.columns,
                _cell_id(band, F.col("_column"), num_cells).alias(output_col),
            )
        )

    @property
    def _side_degrees(self) -> float:
        return math.degrees(self.side_m / EARTH_RADIUS_M)

    def _band(self, lat: Column) -> Column:
        return F.floor(lat / self._side_degrees)

    def _cells_in(self, band: Column) -> Column:
        longest_edge_lat = F.least(F.abs(band), F.abs(band + 1)) * self._side_degrees
        num_cells = F.ceil(
            F.cos(F.radians(longest_edge_lat)) * (360 / self._side_degrees)
        )
        return F.greatest(num_cells, F.lit(1))


def _grid_column_index(lon: Column, num_cells: Column) -> Column:
    return F.floor((lon + 180) / 360 * num_cells)


def _cell_id(band: Column, column_index: Column, num_cells: Column) -> Column:
    return band * _CELLS_PER_BAND_LIMIT + F.pmod(column_index, num_cells)


def distance_join(
    left: DataFrame, right: DataFrame, metres: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows that have the same ``keys`` and are at most ``metres`` apart.

    Non-key columns of ``right`` are prefixed with ``other_``, and ``chord_m`` is the straight-line
    distance. Pass distinct points and aggregate the result immediately: the matches per left row
    are then bounded by the number of points in its radius, regardless of the events at each point.
    """
    grid = Grid(side_m=2 * metres)
    left_cells = grid.cells_within(_with_cartesian_coordinates(left), metres, "_cell")
    right_points = _with_cartesian_coordinates(right)
    right_points = right_points.select(
        *keys,
        grid.cell().alias("_cell"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in right_points.columns
            if name not in keys
        ),
    )
    dx, dy, dz = (F.col(axis) - F.col(f"other_{axis}") for axis in _AXES)
    chord_squared = dx * dx + dy * dy + dz * dz
    max_chord = 2 * EARTH_RADIUS_M * math.sin(metres / (2 * EARTH_RADIUS_M))
    return (
        salted_join(left_cells, right_points, [*keys, "_cell"])
        .filter(chord_squared <= max_chord**2)
        .withColumn("chord_m", F.sqrt(chord_squared))
        .drop("_cell", *_AXES, *(f"other_{axis}" for axis in _AXES))
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add 3D Cartesian coordinates in metres, so that distance checks need no trigonometry."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    coordinates = (
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_M,
    )
    return df.withColumns(dict(zip(_AXES, coordinates, strict=True)))


def with_recent_neighbour_counts(
    events: DataFrame, metres: float, days: int
) -> DataFrame:
    """Add ``recent``, the exact daily event counts within ``metres`` for the previous ``days``.

    The array starts with the day before the event's ``day``, an integer day number. To avoid an
    event-level self-join, each location is pre-aggregated to one row of daily counts per period
    of ``days``, and those rows are summed over the radius.
    """
    site_keys = ["lat", "lon", "period"]
    offset = F.pmod("day", F.lit(days))
    bucketed = events.withColumn("period", F.floor(F.col("day") / days))
    daily_counts = (F.count_if(offset == i).alias(f"day_{i}") for i in range(days))
    sites = materialize(
        bucketed.groupBy(*site_keys).agg(F.count("*").alias("count"), *daily_counts),
        "sites",
    )

    query_points = sites.select(
        *site_keys, F.explode(F.lit([0, 1])).alias("back")
    ).withColumn("period", F.col("period") - F.col("back"))
    counts_newest_first = (
        F.expr(f"sum(if(back = {back}, other_day_{i}, 0))")
        for back in (0, 1)
        for i in reversed(range(days))
    )
    neighbour_counts = (
        distance_join(query_points, sites.drop("count"), metres, ["period"])
        .groupBy("lat", "lon", (F.col("period") + F.col("back")).alias("period"))
        .agg(F.array(*counts_newest_first).alias("counts"))
    )
    recent = F.slice("counts", (days - offset + 1).cast("int"), days)
    joined = lookup_join(bucketed, neighbour_counts, site_keys, counts=sites)
    return joined.select(*events.columns, recent.alias("recent"))
