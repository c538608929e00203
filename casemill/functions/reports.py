"""Derived report columns shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.model.star import UNKNOWN


def or_unknown(text: Column) -> Column:
    """Replace null text with ``'unknown'``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def has_weapon() -> Column:
    """Return whether the report has a non-null, nonzero weapon code."""
    return F.coalesce(F.col("weaponid") != 0, F.lit(False))


def normalized_address() -> Column:
    """Return the trimmed, uppercased location, or null if it is empty or unknown."""
    address = F.upper(F.trim("location"))
    return F.when(~address.isin("", UNKNOWN.upper()), address)


def method_codes() -> Column:
    """Return the report's distinct method codes as a sorted array of strings."""
    codes = F.array_except(F.split("mocodes", " "), F.lit(["", "none"]))
    return F.sort_array(codes)


def delay_days() -> Column:
    """Return the reporting delay in days, negative if the report predates the offence."""
    return F.datediff("daterptd", "dateocc")


def report_count(weight_col: str | None = None) -> Column:
    """Count the reports in a group: one per row, or the sum of ``weight_col`` if given."""
    return F.count("*") if weight_col is None else F.sum(weight_col)
