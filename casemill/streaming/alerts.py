"""Alerts for spikes in an area's daily count of new reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.execution import materialize
from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.ranking import first_per_group
from casemill.operators.sequences import with_predecessor
from casemill.plans.screening import accepted_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, maintain_tables, seed_once

_AREA_DAY_COLUMNS = {"areaid": "bigint", "dateocc": "date"}

ALERTS = Table(
    "area_alerts",
    key=tuple(_AREA_DAY_COLUMNS),
    columns={
        **_AREA_DAY_COLUMNS,
        "threshold": "bigint",
        "record_id": "bigint",
        "alerted_at": "timestamp_ntz",
    },
)
DAILY_COUNTS = Table(
    "area_day_counts",
    tuple(_AREA_DAY_COLUMNS),
    {**_AREA_DAY_COLUMNS, "reports": "bigint"},
)
SEEN_REPORTS = Table("seen_reports", key=("dr_no",), columns={"dr_no": "bigint"})

ALERT_FIELDS = get_wire_fields("dr_no", "area", "date_occ")

HISTORY_DAYS = 365
THRESHOLD_MULTIPLIER = 2
MIN_THRESHOLD = 3


def compute_alert_thresholds(reports: DataFrame) -> DataFrame:
    """Return twice each area's mean daily count over the last year of reports, rounded up."""
    max_date = reports.agg(F.max("dateocc")).scalar()
    history = reports.filter(F.datediff(max_date, "dateocc") < HISTORY_DAYS)
    threshold = F.ceil(F.count("*") * THRESHOLD_MULTIPLIER / HISTORY_DAYS)
    return history.groupBy("areaid").agg(threshold.alias("threshold"))


def start_area_alerts(
    raw: DataFrame,
    reports: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append to ``area_alerts`` as soon as an area's new reports for a day reach its threshold.

    Each report is counted once, using its first record, and only if it was not in ``reports`` on
    the job's first run. Corrections therefore neither trigger nor retract an alert.
    """
    seed_once(store, "area-alerts", {SEEN_REPORTS: reports})
    thresholds = materialize(compute_alert_thresholds(reports), "thresholds")

    def raise_alerts(records: DataFrame, writer: StoreWriter) -> None:
        seen = store.lookup(SEEN_REPORTS, records.select("dr_no"))
        unseen = first_per_group(records, ["dr_no"], ["record_id"]).join(
            seen, "dr_no", "left_anti"
        )
        new_reports = materialize(unseen, "new-reports")
        daily_counts = materialize(
            _compute_daily_counts(new_reports, thresholds, store), "tallies"
        )
        writer.append(ALERTS, _find_threshold_crossings(new_reports, daily_counts))
        writer.upsert(DAILY_COUNTS, daily_counts)
        writer.append(SEEN_REPORTS, new_reports)

    stream = accepted_records(raw, ALERT_FIELDS).select(
        "record_id",
        "dr_no",
        F.col("received_at").alias("alerted_at"),
        F.col("area").alias("areaid"),
        F.col("date_occ").alias("dateocc"),
    )
    return maintain_tables(stream, store, raise_alerts, checkpoint, trigger)


def _compute_daily_counts(
    new_reports: DataFrame, thresholds: DataFrame, store: TableStore
) -> DataFrame:
    """Return the threshold and the pre- and post-batch counts of each area and day in the batch."""
    area_days = new_reports.filter(F.col("dateocc").isNotNull()).select(
        *_AREA_DAY_COLUMNS
    )
    previous_counts = store.lookup(DAILY_COUNTS, area_days).withColumn(
        "before", F.col("reports")
    )
    return (
        area_days.withColumns({"reports": F.lit(1), "before": F.lit(0)})
        .unionByName(previous_counts)
        .groupBy(*_AREA_DAY_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum("reports").alias("reports"))
        .join(thresholds, "areaid", "left")
        .withColumn("threshold", F.greatest("threshold", F.lit(MIN_THRESHOLD)))
    )


def _find_threshold_crossings(
    new_reports: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return the record that brings each daily count up to its threshold."""
    threshold = F.col("threshold")
    crossings = daily_counts.filter(
        (F.col("before") < threshold) & (threshold <= F.col("reports"))
    )
    candidates = new_reports.join(crossings, list(_AREA_DAY_COLUMNS))
    numbered = with_predecessor(candidates, list(_AREA_DAY_COLUMNS), ["record_id"])
    return numbered.filter(F.col("before") + F.col("nth") == threshold)
