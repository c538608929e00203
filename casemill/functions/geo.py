"""Coordinate validation and grid cells for rows with ``lat`` and ``lon`` columns in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_COLUMNS = ("cell_y", "cell_x")
CELL_DEGREES = 0.01

# Coordinates are recorded to four decimal places.
_STEPS_PER_DEGREE = 10_000


def has_missing_coordinates() -> Column:
    """Return whether either coordinate is 0, the feeds' sentinel for a missing value."""
    return (F.col("lat") == 0) | (F.col("lon") == 0)


def has_coordinates_in_range() -> Column:
    """Return whether both coordinates are in range.

    NaN fails the check because Spark orders it above all numbers. ``abs`` prevents predicate
    pushdown to the Parquet reader, whose statistics may omit NaN.
    """
    return (F.abs("lat") <= 90) & (F.abs("lon") <= 180)


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are present and in range."""
    return has_coordinates_in_range() & ~has_missing_coordinates()


def grid_cell(degrees: float = CELL_DEGREES) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the coordinates on a square grid.

    Coordinates are first converted to fixed point (ten-thousandths of a degree), so floating-point
    error cannot move a point on a cell boundary into the wrong cell.
    """
    steps = round(degrees * _STEPS_PER_DEGREE)
    if steps < 1 or not math.isclose(steps, degrees * _STEPS_PER_DEGREE):
        raise ValueError(f"a cell must be a multiple of 0.0001 degrees, not {degrees}")
    return [
        F.floor(_to_fixed_point(F.col(coord_col)) / steps).alias(cell_col)
        for coord_col, cell_col in zip(("lat", "lon"), CELL_COLUMNS, strict=True)
    ]


def _to_fixed_point(coordinate: Column) -> Column:
    """Convert a coordinate to fixed point, rounding half away from zero.

    ``F.round`` rounds the same way but allocates a BigDecimal for each value.
    """
    return F.signum(coordinate) * F.floor(F.abs(coordinate) * _STEPS_PER_DEGREE + 0.5)
