"""Dashboard counts maintained incrementally from the feed, including corrections.

Each batch subtracts its reports from their previous items and adds them to their new ones, so the
summary is never recomputed from the whole warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.execution import materialize
from casemill.functions.calendar import day_period, week_start
from casemill.functions.reports import has_weapon, or_unknown
from casemill.model.records import OFFENCE_SLOTS, get_field_names, get_wire_fields
from casemill.model.star import LINKS, REPORT_FIELDS, REPORTS
from casemill.model.table import Table
from casemill.operators.merge import latest_per_key, union_all
from casemill.plans.screening import accepted_records
from casemill.plans.star_load import import_tables
from casemill.plans.star_split import unpivot_offences
from casemill.sources.json_lines import parse_json_records
from casemill.sources.line_stream import line_position
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import (
    DEFAULT_TRIGGER,
    maintain_tables,
    build_signed_deltas,
)

_TRACKED_COLUMNS = ("dr_no", "dateocc", "timeocc", "areaid", "statusid", "weaponid")
_FIELDS = get_wire_fields(
    *(REPORT_FIELDS[name] for name in _TRACKED_COLUMNS), *OFFENCE_SLOTS
)

COUNTED_REPORTS = Table(
    "dashboard_reports",
    REPORTS.key,
    {name: REPORTS.columns[name] for name in _TRACKED_COLUMNS},
)
COUNTED_LINKS = Table("dashboard_links", LINKS.key, LINKS.columns)
SUMMARY = Table(
    "dashboard_summary",
    key=("panel", "item"),
    columns={
        "panel": "string",
        "item": "string",
        "reports": "bigint",
        "with_weapon": "bigint",
    },
)


def seed_dashboard(store: TableStore, reports: DataFrame, links: DataFrame) -> None:
    """Initialize the summary in a new store from existing reports and links."""
    report_deltas = reports.withColumn("sign", F.lit(1))
    summary = _aggregate_summary(
        _compute_panel_deltas(report_deltas, report_deltas.join(links, "dr_no"))
    )
    import_tables(
        store, {COUNTED_REPORTS: reports, COUNTED_LINKS: links, SUMMARY: summary}
    )


def start_dashboard_refresh(
    lines: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain ``dashboard_summary``: report counts by area, status, time, day, week and offence."""
    records = accepted_records(parse_json_records(lines, _FIELDS), _FIELDS)
    stream = records.select(
        line_position(lines).alias("position"), *get_field_names(_FIELDS)
    )
    return maintain_tables(stream, store, _apply_batch, checkpoint, trigger)


def _apply_batch(records: DataFrame, writer: StoreWriter) -> None:
    store = writer.store
    batch_keys = records.select("dr_no")
    columns = {name: F.col(REPORT_FIELDS[name]) for name in _TRACKED_COLUMNS}
    versions = records.withColumns(
        columns | {"statusid": or_unknown(columns["statusid"])}
    )
    latest = COUNTED_REPORTS.conform(
        latest_per_key(versions, REPORTS.key, ["position"])
    )
    stored_links = store.lookup(COUNTED_LINKS, batch_keys).withColumn(
        "stored", F.lit(True)
    )
    all_links = (
        union_all([stored_links, unpivot_offences(records)])
        .groupBy(*LINKS.key)
        .agg((F.count("stored") == 0).alias("is_new"))
    )
    report_deltas = materialize(
        build_signed_deltas(store.lookup(COUNTED_REPORTS, batch_keys), latest),
        "reports",
    )
    links = materialize(all_links, "links")

    is_incoming = F.col("sign") > 0
    offence_deltas = report_deltas.join(links, "dr_no").filter(
        is_incoming | ~F.col("is_new")
    )
    writer.replace(
        SUMMARY,
        _aggregate_summary(
            store.read(SUMMARY).unionByName(
                _compute_panel_deltas(report_deltas, offence_deltas)
            )
        ),
    )
    writer.upsert(COUNTED_REPORTS, report_deltas.filter(is_incoming))
    writer.append(COUNTED_LINKS, links.filter("is_new"))


def _compute_panel_deltas(reports: DataFrame, offences: DataFrame) -> DataFrame:
    """Convert signed reports and report-offence pairs into count deltas for each panel's items."""
    panels = {
        "area": F.col("areaid"),
        "status": F.col("statusid"),
        "dayperiod": day_period(F.col("timeocc")),
        "day": F.col("dateocc"),
        "week": week_start(F.col("dateocc")),
    }
    by_report = reports.withColumns(
        {panel: item.cast("string") for panel, item in panels.items()}
    ).unpivot(["sign", "weaponid"], list(panels), "panel", "item")
    by_offence = offences.select(
        "sign",
        "weaponid",
        F.lit("offence").alias("panel"),
        F.col("crmcd").cast("string").alias("item"),
    )
    return (
        by_report.unionByName(by_offence)
        .filter(F.col("item").isNotNull())
        .select(
            *SUMMARY.key,
            F.col("sign").alias("reports"),
            F.when(has_weapon(), F.col("sign")).otherwise(0).alias("with_weapon"),
        )
    )


def _aggregate_summary(items: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in SUMMARY.value_columns)
    return items.groupBy(*SUMMARY.key).agg(*sums).filter(F.col("reports") > 0)
