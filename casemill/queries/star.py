"""Star schema tables derived from a batch of raw reports, before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.model.records import OFFENCE_SLOTS
from casemill.model.star import AREAS, CRIMES, REPORTS, STATUSES, WEAPONS
from casemill.plans import features
from casemill.plans.members import extract_record_members
from casemill.plans.star_split import unpivot_offences, split_star
from casemill.queries.data_folder import DataFolder


def star_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct rows of all four dimensions in a single scan of the raw reports."""
    members = extract_record_members(
        DataFolder(spark, data_dir).cleaned_records()
    ).distinct()
    return members.withColumn("part1_2", F.col("part1_2").cast("bigint"))


def dim_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (area, name) pairs."""
    return _build_star_tables(spark, data_dir)[AREAS.name]


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (status, description) pairs."""
    return _build_star_tables(spark, data_dir)[STATUSES.name]


def dim_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (weapon, description) pairs."""
    return _build_star_tables(spark, data_dir)[WEAPONS.name]


def dim_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct primary offences with their descriptions and classes."""
    return _build_star_tables(spark, data_dir)[CRIMES.name]


def fact_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct version of each report, with the six derived features."""
    return _build_star_tables(spark, data_dir)[REPORTS.name]


def unpivot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's offence codes into one row per offence."""
    return unpivot_offences(
        DataFolder(spark, data_dir).cleaned_records("dr_no", *OFFENCE_SLOTS)
    )


def bridge_report_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct report-offence links with their occurrence counts."""
    links = unpivot_codes(spark, data_dir)
    return links.groupBy("dr_no", "crmcd").agg(F.count("*").alias("mentions"))


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year and month of each stored report."""
    reports = DataFolder(spark, data_dir).reports
    return features.add_year_month(reports).select("dr_no", "year", "month")


def add_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday of each stored report."""
    return features.add_weekday(DataFolder(spark, data_dir).reports).select(
        "dr_no", "weekday"
    )


def add_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time-of-day period of each stored report."""
    return features.add_day_period(DataFolder(spark, data_dir).reports).select(
        "dr_no", "dayperiod"
    )


def add_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored report falls on a weekend."""
    return features.add_is_weekend(DataFolder(spark, data_dir).reports).select(
        "dr_no", "isweekend"
    )


def add_has_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored report lists a weapon."""
    return features.add_has_weapon(DataFolder(spark, data_dir).reports).select(
        "dr_no", "hasweapon"
    )


def _build_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return split_star(DataFolder(spark, data_dir).cleaned_records())
