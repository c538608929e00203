"""Calendar and weapon features used to filter reports in dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.calendar import day_period, is_weekend, weekday_name
from casemill.functions.reports import has_weapon


def add_year_month(reports: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of the offence, null if it has no date."""
    return reports.withColumns({"year": F.year("dateocc"), "month": F.month("dateocc")})


def add_weekday(reports: DataFrame) -> DataFrame:
    """Add the English ``weekday`` name of the offence, null if it has no date."""
    return reports.withColumn("weekday", weekday_name(F.col("dateocc")))


def add_day_period(reports: DataFrame) -> DataFrame:
    """Add ``dayperiod``. Unknown times are stored as 0, so they are classified as night."""
    return reports.withColumn("dayperiod", day_period(F.col("timeocc")))


def add_is_weekend(reports: DataFrame) -> DataFrame:
    """Add the ``isweekend`` flag, false if the offence has no date."""
    return reports.withColumn("isweekend", is_weekend(F.col("dateocc")))


def add_has_weapon(reports: DataFrame) -> DataFrame:
    """Add the ``hasweapon`` flag."""
    return reports.withColumn("hasweapon", has_weapon())


def add_features(reports: DataFrame) -> DataFrame:
    """Add all six features, in the report table's column order."""
    return (
        reports.transform(add_year_month)
        .transform(add_weekday)
        .transform(add_day_period)
        .transform(add_is_weekend)
        .transform(add_has_weapon)
    )
