"""Validate records before loading. The only requirement is a valid report number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import cached
from casemill.functions.parsing import parse_long
from casemill.functions.text import is_blank
from casemill.model.records import WIRE_FIELDS, Field, get_field_names
from casemill.operators.cleaning import clean_records
from casemill.operators.validation import Screened, check_columns
from casemill.sources.json_lines import parse_json_records
from casemill.sources.parquet_folders import write_table


def validate_records(raw: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column: ``missing_dr_no``, ``bad_dr_no``, or null if valid."""
    check_columns(raw, get_field_names(WIRE_FIELDS))
    return raw.withColumn("reason", _key_rejection_reason())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines and add a rejection ``reason`` for parse errors or invalid report numbers.

    Only rejected lines keep their raw text in ``value``.
    """
    parsed = parse_json_records(lines).withColumn(
        "reason", F.coalesce("defect", _key_rejection_reason())
    )
    return parsed.withColumn("value", F.when(is_rejected(), F.col("value"))).drop(
        "defect"
    )


def quarantine_lines(lines: DataFrame, output: str) -> Screened:
    """Write valid lines as parsed records and quarantine the rest with raw text and ``reason``."""
    with cached(validate_lines(lines)) as validated:
        accepted = validated.filter(~is_rejected()).drop("value", "reason")
        rejected = validated.filter(is_rejected()).select(*lines.columns, "reason")
        return write_validation_results(Screened(accepted, rejected), output)


def write_validation_results(results: Screened, output: str) -> Screened:
    """Write new ``accepted`` and ``rejected`` tables under ``output`` and return them."""
    return Screened(
        write_table(results.accepted, f"{output}/accepted"),
        write_table(results.rejected, f"{output}/rejected"),
    )


def is_rejected() -> Column:
    """Return a predicate matching rows that failed validation."""
    return F.col("reason").isNotNull()


def accepted_records(
    raw: DataFrame, fields: Sequence[Field] = WIRE_FIELDS
) -> DataFrame:
    """Clean ``fields``, which must include ``dr_no``, and return the valid records."""
    return clean_records(raw, fields).filter(F.col("dr_no") != 0)


def _key_rejection_reason() -> Column:
    raw_key = F.col("dr_no")
    is_invalid = F.coalesce(parse_long(raw_key), F.lit(0)) == 0
    return F.when(is_blank(raw_key), "missing_dr_no").when(is_invalid, "bad_dr_no")
