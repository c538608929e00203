"""Maintain referential integrity with default members, placeholders and stub reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casemill.execution import materialize
from casemill.model.star import REPORT_STUB, REPORTS
from casemill.operators.integrity import missing_keys, build_placeholder_rows
from casemill.plans.members import (
    compute_member_changes,
    build_placeholder_members,
    upsert_members,
)
from casemill.sources.warehouse import Warehouse


def repair_dimensions(
    warehouse: Warehouse, records: DataFrame | None = None
) -> DataFrame:
    """Add default members, plus placeholders for missing codes referenced by cleaned records.

    A placeholder remains until a record supplies the actual labels. Returns the added members.
    """
    missing_members = compute_member_changes(
        warehouse, None if records is None else build_placeholder_members(records)
    )
    with warehouse.writer() as writer:
        return upsert_members(writer, missing_members)


def build_stub_reports(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Build a stub for each report number in ``links`` that is missing from ``reports``."""
    return build_placeholder_rows(
        missing_keys(links, reports, "dr_no"), REPORTS, REPORT_STUB
    )


def repair_reports(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Insert stub reports for orphaned links and return the stubs."""
    stubs = materialize(build_stub_reports(links, warehouse.read(REPORTS)), "stubs")
    with warehouse.writer() as writer:
        writer.append(REPORTS, stubs)
    return stubs
