"""Detect bursts of reports at an address by sessionizing records on an inactivity gap.

Spark's session windows need a watermark, which would drop late records, and cannot count
distinct values. This job stores each address's sessions in a table instead. Time is bucketed into
*slots* as long as the session gap, so records in the same slot always share a session, and an
address has at most one row per slot to sort, regardless of its record volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.execution import materialize
from casemill.functions.calendar import time_bucket
from casemill.functions.evaluation import pushdown_barrier
from casemill.functions.reports import normalized_address
from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.merge import union_all
from casemill.operators.skew import lookup_join
from casemill.plans.screening import accepted_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, maintain_tables

_SESSION_SCHEMA = (
    "first_at timestamp_ntz, last_at timestamp_ntz, records bigint, reports bigint"
)

SESSIONS = Table(
    "address_sessions",
    key=("address",),
    columns={"address": "string", "sessions": f"array<struct<{_SESSION_SCHEMA}>>"},
)
VISITS = Table(
    "address_visits",
    key=("dr_no", "address", "slot"),
    columns={"address": "string", "dr_no": "bigint", "slot": "bigint"},
)

BURST_FIELDS = get_wire_fields("dr_no", "location")
SESSION_GAP = timedelta(hours=72)


def start_address_sessions(
    raw: DataFrame,
    store: TableStore,
    quiet: timedelta = SESSION_GAP,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain ``address_sessions`` with session gap ``quiet``. Records may arrive out of order."""

    def update_sessions(records: DataFrame, writer: StoreWriter) -> None:
        existing_sessions = store.lookup(SESSIONS, records.select("address"))
        visits = records.select(*VISITS.key).distinct()
        sessions = materialize(
            _merge_sessions(records, existing_sessions, quiet), "sessions"
        )
        sessions_with_counts = _with_report_counts(sessions, visits, store, quiet)
        session_struct = F.struct("first_at", "last_at", "records", "reports")
        per_address = sessions_with_counts.groupBy("address").agg(
            F.collect_list(session_struct).alias("sessions")
        )
        writer.upsert(SESSIONS, per_address)
        writer.upsert(VISITS, visits)

    stream = accepted_records(raw, BURST_FIELDS).select(
        pushdown_barrier(normalized_address()).alias("address"),
        "dr_no",
        "received_at",
        time_bucket(F.col("received_at"), quiet).alias("slot"),
    )
    records_with_address = stream.filter(F.col("address").isNotNull())
    return maintain_tables(
        records_with_address, store, update_sessions, checkpoint, trigger
    )


def find_address_bursts(store: TableStore, min_reports: int = 3) -> DataFrame:
    """Return sessions, including open ones, with at least ``min_reports`` distinct reports."""
    sessions = store.read(SESSIONS).select("address", F.inline("sessions"))
    return sessions.filter(F.col("reports") >= min_reports)


def _merge_sessions(
    records: DataFrame, existing_sessions: DataFrame, quiet: timedelta
) -> DataFrame:
    """Sessionize the batch by address. ``absorbs`` counts the existing sessions merged into each."""
    slots = records.groupBy("address", "slot").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("records"),
    )
    address_window = Window.partitionBy("address").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([slots, existing_sessions.select("address", F.inline("sessions"))])
        .withColumn("follows_gap", F.col("first_at") > previous_end + F.lit(quiet))
        .withColumn("session_no", F.count_if("follows_gap").over(address_window))
        .groupBy("address", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
            F.count("reports").alias("absorbs"),
            F.max("reports").alias("earlier_reports"),
        )
    )


def _with_report_counts(
    sessions: DataFrame, visits: DataFrame, store: TableStore, quiet: timedelta
) -> DataFrame:
    """Add each session's distinct report count as ``reports``.

    A session that extends one existing session is counted incrementally: its new reports are found
    by report number, regardless of the address's volume. Past visits are scanned and recounted
    only when a late record has merged several existing sessions.
    """
    session_key = ["address", "session_no"]
    extends_one_session = F.col("absorbs") == 1
    addresses_to_recount = sessions.filter(F.col("absorbs") > 1).select("address")
    past_visits = store.lookup(VISITS, visits.drop("slot"))
    if not addresses_to_recount.isEmpty():
        past_visits = past_visits.unionByName(
            store.lookup(VISITS, addresses_to_recount)
        )
    slots = F.sequence(
        time_bucket(F.col("first_at"), quiet), time_bucket(F.col("last_at"), quiet)
    )
    combined_visits = materialize(
        union_all([visits, past_visits.withColumn("is_past", F.lit(True))]), "visits"
    )
    count_increments = (
        lookup_join(
            combined_visits,
            sessions.withColumn("slot", F.explode(slots)),
            ["address", "slot"],
        )
        .groupBy(*session_key, "dr_no")
        .agg(F.count_if(F.col("is_past") & extends_one_session).alias("times_counted"))
        .groupBy(*session_key)
        .agg(F.count_if(F.col("times_counted") == 0).alias("uncounted"))
    )
    base_count = F.when(extends_one_session, F.col("earlier_reports")).otherwise(0)
    report_count = base_count + F.coalesce("uncounted", F.lit(0))
    return sessions.join(count_increments, session_key, "left").withColumn(
        "reports", report_count
    )
