"""Find and repair the foreign key violations that loading the raw reports would cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.model.records import OFFENCE_SLOTS
from casemill.model.star import (
    AREAS,
    CRIMES,
    DIMENSIONS,
    REPORTS,
    STATUSES,
    WEAPONS,
    Dimension,
)
from casemill.plans import repair
from casemill.plans.audits import find_missing_batch_keys, count_member_usage
from casemill.plans.members import MEMBER_KEY, MemberOrigin, read_stored_members
from casemill.plans.star_split import unpivot_offences
from casemill.queries.data_folder import DataFolder

_CODE_FIELDS = ("area", "status", "weapon_used_cd", *OFFENCE_SLOTS)


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys referenced by the raw reports but missing from the warehouse, by parent table."""
    data = DataFolder(spark, data_dir)
    return find_missing_batch_keys(data.cleaned_records("dr_no", *_CODE_FIELDS), data)


def seed_default_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default members and return all members with their counts of referencing rows."""
    data = DataFolder(spark, data_dir)
    warehouse = data.working_copy(*DIMENSIONS)
    repair.repair_dimensions(warehouse)
    members = read_stored_members(warehouse).join(
        count_member_usage(data), list(MEMBER_KEY), "left"
    )
    return members.fillna({"used_by": 0})


def repair_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add default and placeholder members and return all members with their ``origin``."""
    data = DataFolder(spark, data_dir)
    warehouse = data.working_copy(*DIMENSIONS)
    added_members = repair.repair_dimensions(
        warehouse, data.accepted_records(*_CODE_FIELDS)
    )
    origin = F.coalesce("origin", F.lit(MemberOrigin.STORED.value))
    origin_name = F.element_at(
        F.lit([item.name.lower() for item in MemberOrigin]), origin
    )
    return (
        read_stored_members(warehouse)
        .join(added_members.select(*MEMBER_KEY, "origin"), list(MEMBER_KEY), "left")
        .withColumn("origin", origin_name)
    )


def repair_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area dimension after adding missing members referenced by the raw reports."""
    return _repair_and_read_dimension(spark, data_dir, AREAS)


def repair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status dimension after adding missing members referenced by the raw reports."""
    return _repair_and_read_dimension(spark, data_dir, STATUSES)


def repair_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weapon dimension after adding missing members referenced by the raw reports."""
    return _repair_and_read_dimension(spark, data_dir, WEAPONS)


def repair_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offence dimension after adding missing members referenced by the raw reports."""
    return _repair_and_read_dimension(spark, data_dir, CRIMES)


def repair_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return a stub for each missing report referenced by stored or incoming links."""
    data = DataFolder(spark, data_dir)
    links = data.links.unionByName(
        unpivot_offences(data.accepted_records(*OFFENCE_SLOTS))
    )
    return repair.repair_reports(data.working_copy(REPORTS), links)


def _repair_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    warehouse = data.working_copy(*DIMENSIONS)
    repair.repair_dimensions(warehouse, data.accepted_records(*_CODE_FIELDS))
    return warehouse.read(dimension)
