"""Run the streaming jobs over a full archived feed, stopping and restarting partway through."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.analytics.live_dashboard import build_dashboard_panels
from casemill.analytics.overview import report_view
from casemill.execution import new_scratch_path, scratch_scope
from casemill.model.records import WIRE_FIELDS, Field, get_field_names
from casemill.model.star import AREAS, CRIMES, STAR_TABLES
from casemill.operators.skew import lookup_join
from casemill.plans import corrections
from casemill.plans.exports import convert_to_json_lines
from casemill.queries.data_folder import DataFolder, create_scratch_store
from casemill.queries.loads import star_listing
from casemill.sources.line_stream import read_line_stream
from casemill.sources.table_store import TableStore
from casemill.streaming import (
    alerts,
    bursts,
    dashboard,
    enrichment,
    feed_health,
    heavy_addresses,
    hotspots,
    landing,
    versions,
)
from casemill.streaming.replay import Replay, StreamingJob, split_by_quarter, replay
from casemill.streaming.restart_drill import run_restart_drill
from casemill.streaming.runner import AVAILABLE_NOW
from casemill.streaming.star_load import start_star_load

_REPORT_SUMMARY_COLUMNS = ("dateocc", "statusid", "areaname")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream the feed into the warehouse and return its wide report view."""
    return report_view(_build_streamed_warehouse(DataFolder(spark, data_dir)))


def live_warehouse_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the warehouse, refreshing the dashboard after each quarter."""
    data = DataFolder(spark, data_dir)
    warehouse = data.working_copy(*STAR_TABLES)
    output_path = new_scratch_path(spark, "refreshes")
    feed = Replay(data.report_lines, "line_id")
    quarters = split_by_quarter(data.report_lines)
    for quarter, _ in zip(quarters, feed.deliver(list(quarters.values())), strict=True):
        feed.catch_up(partial(start_star_load, target=warehouse, quarantine=warehouse))
        with scratch_scope(spark):
            panels = build_dashboard_panels(spark, warehouse.root)
            panels.withColumn("quarter_start", F.lit(quarter)).write.parquet(
                output_path, "append"
            )
    schema = (
        "quarter_start date, panel string, item string, label string, reports bigint"
    )
    return spark.read.schema(schema).parquet(*([output_path] if quarters else []))


def withdraw_bad_delivery(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 6, 1),
    end: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Load the feed, roll back one month and return the outcome for each affected report."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_streamed_warehouse(data, deliveries=1)
    outcomes = corrections.roll_back_delivery(
        warehouse, data.report_lines, start, end, before_feed=1
    )
    reports = report_view(warehouse.excerpt(outcomes.select("dr_no")))
    return outcomes.join(reports, "dr_no", "left").select(
        "dr_no",
        "withdrawn_lines",
        "action",
        *_REPORT_SUMMARY_COLUMNS,
        "links",
        "links_removed",
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, retry quarantined lines with repaired keys and return each line's outcome."""
    data = DataFolder(spark, data_dir)
    warehouse = _build_streamed_warehouse(data, deliveries=1)
    outcomes = corrections.recover_lines(warehouse, data.report_lines)
    reports = report_view(warehouse.excerpt(outcomes.select("dr_no")))
    enriched = lookup_join(outcomes, reports, ["dr_no"], "left")
    return enriched.select(
        "line_id", "outcome", "dr_no", *_REPORT_SUMMARY_COLUMNS, "crmcds"
    )


def stream_star_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a stop between batches and a mid-batch crash; list the six tables."""
    data = DataFolder(spark, data_dir)
    warehouse = data.working_copy(*STAR_TABLES)
    run_restart_drill(data.report_lines, warehouse, quarantine=warehouse)
    return star_listing(warehouse)


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports via text files into a new warehouse and return its report view."""
    warehouse = create_scratch_store(spark, "warehouse")
    job = partial(start_star_load, target=warehouse, quarantine=warehouse)
    _stream_exports(spark, data_dir, job)
    return report_view(warehouse)


def line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the converted CSV exports from text files and return the received lines."""
    return _read_archived_exports(spark, data_dir).select("value")


def ordered_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the CSV exports via a text feed, then replay the archive in order."""
    records = landing.classify_replay_outcomes(
        landing.renumber_lines(_read_archived_exports(spark, data_dir))
    )
    position = F.col("line_id").alias("position")
    return records.select(position, "dr_no", "date_occ", "crm_cd", "status", "outcome")


def stream_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, partitioned by arrival date, and read the archive back."""
    archive_path = new_scratch_path(spark, "archive")
    lines = DataFolder(spark, data_dir).report_lines
    replay(lines, "line_id", partial(landing.start_line_archive, path=archive_path))
    archived = landing.read_line_archive(spark, archive_path)
    return archived.select("line_id", "received_at", "received_date", "value")


def stream_victim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the victim feed into a table of cleaned records and return that table."""
    table_path = new_scratch_path(spark, "victim-records")
    lines = DataFolder(spark, data_dir).victim_lines
    replay(lines, "line_id", partial(landing.start_victim_records, path=table_path))
    return landing.read_victim_records(spark, table_path)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: volume, corrupt lines, invalid keys and late reports."""
    store = create_scratch_store(spark, "feed-health")
    lines = DataFolder(spark, data_dir).report_lines
    replay(lines, "line_id", partial(feed_health.start_feed_health, store=store))
    return store.read(feed_health.FEED_HEALTH)


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary, seeded from the warehouse and updated from the feed."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, "dashboard")
    dashboard.seed_dashboard(store, data.reports, data.links.distinct())
    replay(
        data.report_lines,
        "line_id",
        partial(dashboard.start_dashboard_refresh, store=store),
    )
    return store.read(dashboard.SUMMARY)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, returning records that change their report, with version numbers."""
    data = DataFolder(spark, data_dir)
    store = _replay_raw_reports(data, WIRE_FIELDS, versions.start_dropping_resends)
    return store.read(versions.DEDUPLICATED_RECORDS).select(
        "record_id", "dr_no", "version_no"
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each streamed record that changes its report's status."""
    data = DataFolder(spark, data_dir)
    job = partial(versions.start_status_changes, reports=data.reports)
    return _replay_raw_reports(data, versions.STATUS_FIELDS, job).read(
        versions.STATUS_CHANGES
    )


def stream_enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed records with canonical names and victim and address occurrence counts."""
    data = DataFolder(spark, data_dir)
    lookups = {
        "reports": data.reports,
        "areas": data.read(AREAS),
        "crimes": data.read(CRIMES),
    }
    job = partial(enrichment.start_enrichment, **lookups)
    store = _replay_raw_reports(data, enrichment.ENRICHMENT_FIELDS, job)
    return store.read(enrichment.ENRICHED_RECORDS)


def stream_sliding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five densest cells per sliding seven-day window, after all corrections."""
    data = DataFolder(spark, data_dir)
    job = hotspots.start_sliding_hotspots
    return hotspots.get_densest_cells(
        _replay_raw_reports(data, hotspots.HOTSPOT_FIELDS, job)
    )


def stream_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of three or more reports per address. Three inactive days end a session."""
    data = DataFolder(spark, data_dir)
    job = bursts.start_address_sessions
    return bursts.find_address_bursts(
        _replay_raw_reports(data, bursts.BURST_FIELDS, job)
    )


def stream_area_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each area and day whose new report count reached twice the baseline."""
    data = DataFolder(spark, data_dir)
    job = partial(alerts.start_area_alerts, reports=data.reports)
    return _replay_raw_reports(data, alerts.ALERT_FIELDS, job).read(alerts.ALERTS)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses with approximately 0.2% or more of the streamed records."""
    data = DataFolder(spark, data_dir)
    job = heavy_addresses.start_address_counters
    store = _replay_raw_reports(data, heavy_addresses.HEAVY_ADDRESS_FIELDS, job)
    return heavy_addresses.find_heavy_addresses(store)


def _replay_raw_reports(
    data: DataFolder, fields: Sequence[Field], job: Callable[..., StreamingQuery]
) -> TableStore:
    """Replay the given fields of the raw reports through a job and return its table store."""
    store = create_scratch_store(data.spark, "stream-tables")
    feed = data.raw_reports.select("record_id", "received_at", *get_field_names(fields))
    replay(feed, "record_id", partial(job, store=store))
    return store


def _build_streamed_warehouse(data: DataFolder, deliveries: int = 2) -> TableStore:
    """Copy the warehouse into a new store as version 1, then stream the entire feed into it."""
    warehouse = data.working_copy(*STAR_TABLES)
    job = partial(start_star_load, target=warehouse, quarantine=warehouse)
    replay(data.report_lines, "line_id", job, deliveries)
    return warehouse


def _read_archived_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_path = new_scratch_path(spark, "archive")
    _stream_exports(
        spark, data_dir, partial(landing.start_line_archive, path=archive_path)
    )
    return landing.read_line_archive(spark, archive_path)


def _stream_exports(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    feed_path = new_scratch_path(spark, "feed")
    checkpoint = new_scratch_path(spark, "progress")
    convert_to_json_lines(DataFolder(spark, data_dir).export_lines, feed_path)
    lines = read_line_stream(spark, "text", path=feed_path)
    job(lines, checkpoint=checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
