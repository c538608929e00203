"""Data quality audits and change history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.model.records import OFFENCE_SLOTS
from casemill.plans import audits, double_filing, feed_audits, history
from casemill.queries.data_folder import DataFolder


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and reports without an offence."""
    return audits.find_integrity_violations(DataFolder(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting labels, along with the most frequent and latest label."""
    return audits.find_label_conflicts(DataFolder(spark, data_dir).accepted_records())


def implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reports with implausible dates, times, coordinates or districts."""
    return audits.find_implausible_values(DataFolder(spark, data_dir).reports)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the typed export with the warehouse by report number."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile_export(data.typed_reports, data.reports)


def double_filed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that duplicate an incident filed under a lower report number."""
    data = DataFolder(spark, data_dir)
    return double_filing.double_filed_reports(data.reports, data.links)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's JSON keys and flag those that the load ignores."""
    return feed_audits.profile_json_keys(DataFolder(spark, data_dir).report_lines)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in the feed."""
    return feed_audits.find_outages(DataFolder(spark, data_dir).report_lines)


def report_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field that a record changes."""
    data = DataFolder(spark, data_dir)
    return history.field_changes(data.accepted_records(), data.reports)


def report_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's status history with validity intervals."""
    return history.status_history(
        DataFolder(spark, data_dir).accepted_records("status")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and mean days to transition for each pair of statuses."""
    return history.status_transitions(
        DataFolder(spark, data_dir).accepted_records("status")
    )


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in each status at the end of each day."""
    return history.daily_status_backlog(
        DataFolder(spark, data_dir).accepted_records("status")
    )


def stale_offence_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that remain in the warehouse after a correction removed their offence."""
    data = DataFolder(spark, data_dir)
    return history.find_stale_links(data.accepted_records(*OFFENCE_SLOTS), data.links)
