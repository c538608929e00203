"""A common schema for all four dimensions, so a batch can update them in a single pass.

A dimension *member* has ``table_name``, ``row_key`` (its code as a string), ``label`` and
``part1_2`` (populated only for offences).
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.execution import materialize_with_metrics, run_concurrently
from casemill.model.records import OFFENCE_SLOTS
from casemill.model.star import (
    AREAS,
    CRIMES,
    DIMENSIONS,
    STATUSES,
    UNKNOWN,
    WEAPONS,
    Dimension,
)
from casemill.operators.merge import union_all
from casemill.sources.warehouse import TableSource, TableWriter

MEMBER_KEY = ("table_name", "row_key")
MEMBER_COLUMNS = (*MEMBER_KEY, "label", "part1_2")

_UNKNOWN = f"'{UNKNOWN}'"

# Foreign key expressions for a record's report and links. An empty offence slot is 0, the
# default member's key, so it never gets a placeholder.
_CODES_IN_USE = {
    AREAS: ("area",),
    STATUSES: (f"coalesce(status, {_UNKNOWN})",),
    WEAPONS: ("weapon_used_cd",),
    CRIMES: OFFENCE_SLOTS,
}


class MemberOrigin(IntEnum):
    """The source of a member's labels. Higher values take precedence."""

    PLACEHOLDER = 1
    DEFAULT = 2
    STORED = 3
    RECORD = 4


def read_stored_members(source: TableSource) -> DataFrame:
    """Read all dimension tables into the common member schema."""
    return union_all(
        as_members(source.read(dimension), dimension) for dimension in DIMENSIONS
    )


def as_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a dimension's rows to the common member schema."""
    members = df.withColumnsRenamed(
        {dimension.code: "row_key", dimension.label: "label"}
    )
    return members.selectExpr(
        f"'{dimension.name}' AS table_name",
        "CAST(row_key AS string) AS row_key",
        "label",
        "part1_2" if dimension is CRIMES else "NULL AS part1_2",
    )


def as_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter members to one dimension and restore its column names."""
    column_mapping = {"row_key": dimension.code, "label": dimension.label}
    return members.filter(F.col("table_name") == dimension.name).withColumnsRenamed(
        column_mapping
    )


def extract_record_members(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract one member per cleaned record and dimension, including duplicates and null codes."""
    members = (
        _build_member_struct(dimension, *dimension.fields) for dimension in DIMENSIONS
    )
    return records.select(F.inline(F.array(*members)), *extra_columns)


def get_incoming_members(records: DataFrame, position_column: str) -> DataFrame:
    """Return the distinct members in cleaned records, each with its latest ``position``."""
    return (
        extract_record_members(records, position_column)
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.max(position_column).alias("position"))
        .filter(F.col("row_key").isNotNull())
    )


def build_default_members(spark: SparkSession) -> DataFrame:
    """Build the default members referenced by reports with a missing code. Labels are null."""
    members = (
        _build_member_struct(dimension, f"'{dimension.default_key}'")
        for dimension in DIMENSIONS
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*members)))


def build_placeholder_members(
    records: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build a member labelled ``unknown`` for each code used by the records' reports and links."""
    members = (
        _build_member_struct(
            dimension, code, *(_UNKNOWN for _ in dimension.value_columns)
        )
        for dimension in dimensions
        for code in _CODES_IN_USE[dimension]
    )
    return records.select(F.inline(F.array(*members))).distinct()


def compute_member_changes(
    source: TableSource,
    placeholders: DataFrame | None = None,
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Return new or changed members with their ``origin``.

    Conflicts on a code are resolved by highest origin, then by highest position among incoming
    members. Members whose labels are already stored are skipped, the usual case when streaming.
    """
    members_by_origin = {
        MemberOrigin.PLACEHOLDER: placeholders,
        MemberOrigin.DEFAULT: build_default_members(source.spark),
        MemberOrigin.STORED: read_stored_members(source),
        MemberOrigin.RECORD: incoming,
    }
    candidates = union_all(
        members.withColumn("origin", F.lit(origin.value))
        for origin, members in members_by_origin.items()
        if members is not None
    )
    order = ["origin"] if incoming is None else ["origin", "position"]
    labels = F.struct("label", "part1_2")
    return (
        candidates.groupBy(*MEMBER_KEY)
        .agg(
            F.max_by(labels, F.struct(*order)).alias("prevailing"),
            F.max(F.when(F.col("origin") == MemberOrigin.STORED.value, labels)).alias(
                "stored"
            ),
            F.max("origin").alias("origin"),
        )
        .filter(~F.col("prevailing").eqNullSafe(F.col("stored")))
        .select(*MEMBER_KEY, "prevailing.*", "origin")
    )


def upsert_members(writer: TableWriter, members: DataFrame) -> DataFrame:
    """Upsert and return the members, skipping dimensions with no rows to write."""
    dimension_filters = {
        dimension: F.col("table_name") == dimension.name for dimension in DIMENSIONS
    }
    materialized, counts = materialize_with_metrics(
        members,
        "members",
        **{d.name: F.count_if(condition) for d, condition in dimension_filters.items()},
    )

    def upsert(dimension: Dimension) -> None:
        writer.upsert(dimension, as_dimension(materialized, dimension))

    run_concurrently(
        members.sparkSession, upsert, (d for d in DIMENSIONS if counts[d.name])
    )
    return materialized


def _build_member_struct(
    dimension: Dimension, code: str, label: str = "NULL", part: str = "NULL"
) -> Column:
    """Build a member struct from SQL expressions for its code and labels."""
    values = zip(
        MEMBER_COLUMNS, (f"'{dimension.name}'", code, label, part), strict=True
    )
    fields = ", ".join(f"CAST({value} AS string) AS {name}" for name, value in values)
    return F.expr(f"struct({fields})")
