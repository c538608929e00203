"""Parse, validate and clean the feeds and the typed export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.execution import new_scratch_path
from casemill.model.records import (
    WIRE_FIELDS,
    FieldType,
    get_field_names,
    get_wire_fields,
)
from casemill.operators import cleaning, profiling, validation
from casemill.operators.merge import union_all
from casemill.plans.screening import quarantine_lines, write_validation_results
from casemill.queries.data_folder import DataFolder
from casemill.sources import json_lines
from casemill.streaming.landing import parse_victim_records

REQUIRED_FIELDS = ("dr_no", "date_occ", "area", "crm_cd")


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line's 26 wire fields as raw strings; all are null for a malformed line."""
    parsed = json_lines.parse_json_records(DataFolder(spark, data_dir).report_lines)
    return parsed.select("line_id", *get_field_names(WIRE_FIELDS))


def drop_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, dropping lines that do not contain a complete JSON object."""
    return json_lines.drop_corrupt_records(
        DataFolder(spark, data_dir).report_lines
    ).accepted


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid records and rejected lines to separate tables and return the rejected lines."""
    lines = DataFolder(spark, data_dir).report_lines
    tables = quarantine_lines(lines, output or new_scratch_path(spark, "screened"))
    return tables.rejected.select("line_id", "value", "reason")


def require_columns(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Check required fields, write accepted and rejected tables, and return per-record results."""
    raw = DataFolder(spark, data_dir).raw_reports
    results = validation.require_columns(raw, get_wire_fields(*required))
    tables = write_validation_results(
        results, output or new_scratch_path(spark, "screened")
    )
    is_accepted = F.col("reasons").isNull().alias("accepted")
    return (
        union_all(tables)
        .select("record_id", is_accepted, "reasons")
        .fillna({"reasons": ""})
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast fields, fill defaults and normalize whitespace in every raw report."""
    return (
        DataFolder(spark, data_dir)
        .cleaned_records()
        .select("record_id", *get_field_names(WIRE_FIELDS))
    )


def coerce_longs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the integer fields of every raw report to longs."""
    columns = get_field_names(WIRE_FIELDS, FieldType.INTEGER)
    return cleaning.coerce_longs(_read_raw_columns(spark, data_dir, columns), columns)


def coerce_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the coordinates of every raw report to doubles."""
    columns = get_field_names(WIRE_FIELDS, FieldType.DOUBLE)
    return cleaning.coerce_doubles(_read_raw_columns(spark, data_dir, columns), columns)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two date fields of every raw report."""
    columns = get_field_names(WIRE_FIELDS, FieldType.DATE)
    return cleaning.parse_dates(_read_raw_columns(spark, data_dir, columns), columns)


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in text fields that have a default, without normalizing whitespace."""
    defaults = {f.name: f.default for f in WIRE_FIELDS if isinstance(f.default, str)}
    return cleaning.fill_text_defaults(
        _read_raw_columns(spark, data_dir, list(defaults)), defaults
    )


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the text fields of every raw report, without filling defaults."""
    columns = get_field_names(WIRE_FIELDS, FieldType.TEXT)
    return cleaning.normalize_whitespace(
        _read_raw_columns(spark, data_dir, columns), columns
    )


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning silently replaces or modifies in each wire field."""
    return profiling.profile_cleaning_loss(
        DataFolder(spark, data_dir).raw_reports, WIRE_FIELDS
    )


def clean_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived victim feed into typed, cleaned records in a single batch."""
    return parse_victim_records(DataFolder(spark, data_dir).victim_lines)


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the typed export with zero, except for coordinates."""
    return cleaning.fill_by_type(DataFolder(spark, data_dir).typed_reports)


def floats_to_longs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the typed export's floating-point codes to longs."""
    return cleaning.floats_to_longs(DataFolder(spark, data_dir).typed_reports)


def _read_raw_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return DataFolder(spark, data_dir).raw_reports.select("record_id", *columns)
