"""Change detection jobs that compare each streamed record with its report's previous record.

Both jobs expect raw records to arrive in ``record_id`` order. A report's stored state is added to
the batch as a row that sorts before its records, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.execution import materialize
from casemill.functions.reports import or_unknown
from casemill.model.records import (
    WIRE_FIELDS,
    FieldType,
    get_sql_types,
    get_wire_fields,
)
from casemill.model.table import Table
from casemill.operators.merge import union_all
from casemill.operators.sequences import collapse_runs
from casemill.plans.screening import accepted_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, maintain_tables, seed_once

DEDUPLICATED_RECORDS = Table(
    "kept_records",
    key=("dr_no", "version_no"),
    columns={
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        **get_sql_types(WIRE_FIELDS),
        "version_no": "int",
    },
)
LAST_VERSIONS = Table(
    "last_versions",
    key=("dr_no",),
    columns={"dr_no": "bigint", "fingerprint": "binary", "version_no": "int"},
)
STATUS_CHANGES = Table(
    "status_changes",
    key=("record_id",),
    columns={
        "record_id": "bigint",
        "dr_no": "bigint",
        "old_status": "string",
        "new_status": "string",
        "changed_at": "timestamp_ntz",
        "change_no": "int",
    },
)
LAST_STATUSES = Table(
    "last_statuses",
    key=("dr_no",),
    columns={"dr_no": "bigint", "status": "string", "change_no": "int"},
)

STATUS_FIELDS = get_wire_fields("dr_no", "status")


def start_dropping_resends(
    raw: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append cleaned records to ``kept_records``, dropping consecutive duplicates per report.

    Reverting to an older version counts as a change. Deduplication has no time limit.
    """
    records = accepted_records(raw).withColumn("fingerprint", _fingerprint())
    return maintain_tables(records, store, _append_new_versions, checkpoint, trigger)


def _fingerprint() -> Column:
    """Hash all fields with SHA-256, so the state holds one digest per report, not 26 values."""
    columns = (
        # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.kind is FieldType.DOUBLE
            else field.name
        )
        for field in WIRE_FIELDS
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _append_new_versions(records: DataFrame, writer: StoreWriter) -> None:
    state = materialize(
        writer.store.lookup(LAST_VERSIONS, records.select("dr_no")), "last-versions"
    )
    versions = collapse_runs(
        union_all([records.select("record_id", "dr_no", "fingerprint"), state]),
        ["dr_no"],
        ["record_id"],
        "fingerprint",
        counts_as=F.coalesce("version_no", F.lit(1)),
    )
    new_versions = versions.filter(_is_streamed()).withColumn(
        "version_no", F.col("run_no")
    )
    new_versions = materialize(new_versions.drop("previous_value"), "versions")
    writer.upsert(LAST_VERSIONS, new_versions.filter(F.col("next_run").isNull()))
    writer.append(
        DEDUPLICATED_RECORDS,
        records.join(new_versions.select("record_id", "version_no"), "record_id"),
    )


def start_status_changes(
    raw: DataFrame,
    reports: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append to ``status_changes`` whenever a record changes its report's status.

    A report's initial status comes from ``reports`` as of the job's first run, falling back to
    the status of its first record.
    """
    initial_state = reports.withColumns(
        {"status": or_unknown(F.col("statusid")), "change_no": F.lit(0)}
    )
    seed_once(store, "status-changes", {LAST_STATUSES: initial_state})

    def append_status_changes(records: DataFrame, writer: StoreWriter) -> None:
        state = materialize(
            store.lookup(LAST_STATUSES, records.select("dr_no")), "last-statuses"
        )
        statuses = collapse_runs(
            union_all([records, state]),
            ["dr_no"],
            ["record_id"],
            "status",
            counts_as=F.coalesce("change_no", F.lit(0)) + 1,
        )
        new_statuses = statuses.filter(_is_streamed()).withColumn(
            "change_no", F.col("run_no") - 1
        )
        new_statuses = materialize(new_statuses, "statuses")
        writer.upsert(LAST_STATUSES, new_statuses.filter(F.col("next_run").isNull()))
        writer.append(
            STATUS_CHANGES,
            _to_status_events(new_statuses.filter(F.col("change_no") > 0)),
        )

    stream = accepted_records(raw, STATUS_FIELDS).select(
        "record_id", "received_at", "dr_no", or_unknown(F.col("status")).alias("status")
    )
    return maintain_tables(stream, store, append_status_changes, checkpoint, trigger)


def _to_status_events(changes: DataFrame) -> DataFrame:
    return changes.withColumnsRenamed(
        {
            "previous_value": "old_status",
            "status": "new_status",
            "received_at": "changed_at",
        }
    )


def _is_streamed() -> Column:
    return F.col("record_id").isNotNull()
