"""Retroactive warehouse corrections: rolling back a delivery and recovering rejected lines.

Both leave the six tables as if the feed had been correct from the start. They read the archive of
loaded lines and record their changes in the store, so they are idempotent and can run in any
order. Stop all loads into the warehouse first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize, materialize_with_cleanup
from casemill.model.records import WIRE_FIELDS, get_field_names
from casemill.model.star import DIMENSIONS, LINKS, REPORTS
from casemill.model.table import Table
from casemill.operators.merge import (
    latest_per_key,
    filter_by_batch_keys,
    union_all,
    upsert,
)
from casemill.plans import members
from casemill.plans.screening import accepted_records
from casemill.plans.star_load import REJECTED_LINES, get_latest_reports
from casemill.plans.star_split import unpivot_offences
from casemill.sources.json_lines import parse_json_records, with_normalised_keys
from casemill.sources.line_stream import (
    LINE_COLUMNS,
    ORIGIN_TYPE,
    line_position,
    with_origin,
)
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.sources.warehouse import TableSource

RECOVERED_LINES = Table(
    "recovered_lines", REJECTED_LINES.key, {**LINE_COLUMNS, "origin": ORIGIN_TYPE}
)
WITHDRAWN_PERIODS = Table(
    "withdrawn_periods",
    ("start", "end"),
    {"start": "timestamp_ntz", "end": "timestamp_ntz"},
)

_MEMBER_FIELDS = tuple(field for dimension in DIMENSIONS for field in dimension.fields)


def roll_back_delivery(
    warehouse: TableStore,
    archive: DataFrame,
    start: datetime,
    end: datetime,
    before_feed: int,
) -> DataFrame:
    """Roll back the lines received in ``[start, end)``, preserving changes from later lines.

    ``before_feed`` is the last store version before the archive's first line was loaded.
    Returns one row per affected report with its ``withdrawn_lines``, the ``action`` (removed,
    reverted or kept), its remaining ``links`` and its ``links_removed``.
    """
    spark = warehouse.spark
    baseline = warehouse.as_of(before_feed)
    period = spark.range(1).select(
        _timestamp_ntz_literal(start).alias("start"),
        _timestamp_ntz_literal(end).alias("end"),
    )

    def apply_rollback() -> DataFrame:
        is_withdrawn = _is_received_between(start, end)
        is_active = ~is_withdrawn & _is_not_withdrawn(warehouse)
        records = materialize(_read_loaded_records(warehouse, archive), "records")
        affected_keys = materialize(
            records.filter(is_withdrawn).select("dr_no").distinct(), "reports"
        )
        affected_records = materialize(
            filter_by_batch_keys(records, affected_keys, ["dr_no"]), "own-records"
        )
        withdrawn = affected_records.filter(is_withdrawn)
        remaining = affected_records.filter(is_active)

        with warehouse.writer() as writer:
            _rebuild_dimensions(writer, baseline, records.filter(is_active))
            for table in (REPORTS, LINKS):
                writer.revert(table, affected_keys, baseline)
            writer.upsert(REPORTS, get_latest_reports(remaining))
            writer.insert_new(LINKS, unpivot_offences(remaining).distinct())
            writer.insert_new(WITHDRAWN_PERIODS, period)
        return _summarize_rollback(warehouse, withdrawn, remaining, affected_keys)

    return materialize_with_cleanup(spark, apply_rollback, "withdrawal")


def recover_lines(warehouse: TableStore, archive: DataFrame) -> DataFrame:
    """Reprocess lines quarantined only for misspelled keys, at their original feed positions.

    Returns each previously quarantined line with its ``dr_no`` and its ``outcome``: applied,
    superseded by a later line, or still rejected.
    """
    # Take line positions from the archive, since a replay may have renumbered the lines.
    archive, line_key = with_origin(archive), F.struct("received_at", "value").alias(
        "line"
    )
    quarantine = warehouse.read(REJECTED_LINES).select("*", line_key)
    archived_lines = archive.select(
        "*", line_key, line_position(archive).alias("position")
    )

    def apply_recovery() -> DataFrame:
        is_active = _is_not_withdrawn(warehouse)
        quarantined_lines = materialize(
            filter_by_batch_keys(archived_lines, quarantine, ["line"]), "held"
        )
        normalised = materialize(
            with_normalised_keys(quarantined_lines.filter(is_active)), "mended"
        )
        recovered = materialize(_parse_accepted_records(normalised), "recovered")
        loaded = _read_loaded_records(warehouse, archive).filter(is_active)
        # Loaded records are already stored and only determine which reports and labels are latest.
        existing = loaded.select("position", "dr_no", *_MEMBER_FIELDS)
        records = union_all(
            [existing, recovered.withColumn("is_recovered", F.lit(True))]
        )
        records = materialize(records, "records")
        affected_records = filter_by_batch_keys(records, recovered, ["dr_no"])
        latest = materialize(
            latest_per_key(affected_records, ["dr_no"], ["position"]), "last-records"
        )

        placeholders = members.build_placeholder_members(recovered)
        incoming = members.get_incoming_members(records, "position")
        with warehouse.writer() as writer:
            members.upsert_members(
                writer,
                members.compute_member_changes(warehouse, placeholders, incoming),
            )
            writer.upsert(REPORTS, get_latest_reports(latest.filter("is_recovered")))
            writer.insert_new(LINKS, unpivot_offences(recovered).distinct())
            recovered_lines = filter_by_batch_keys(normalised, recovered, ["position"])
            writer.append(RECOVERED_LINES, recovered_lines)
            writer.replace(
                REJECTED_LINES, quarantine.join(recovered_lines, "line", "left_anti")
            )

        outcome = F.when(F.col("dr_no").isNull(), "rejected").otherwise("superseded")
        return (
            quarantined_lines.join(
                recovered.select("position", "dr_no"), "position", "left"
            )
            .join(
                latest.select("position", F.lit("applied").alias("outcome")),
                "position",
                "left",
            )
            .select(
                *REJECTED_LINES.key,
                "dr_no",
                F.coalesce("outcome", outcome).alias("outcome"),
            )
        )

    return materialize_with_cleanup(warehouse.spark, apply_recovery, "recovery")


def _parse_accepted_records(lines: DataFrame) -> DataFrame:
    position = line_position(lines).alias("position")
    accepted = accepted_records(parse_json_records(lines))
    return accepted.select(position, "received_at", *get_field_names(WIRE_FIELDS))


def _read_loaded_records(warehouse: TableStore, archive: DataFrame) -> DataFrame:
    """Return all accepted and recovered records, including withdrawn ones."""
    return _parse_accepted_records(
        union_all([with_origin(archive), warehouse.read(RECOVERED_LINES)])
    )


def _is_not_withdrawn(warehouse: TableStore) -> Column:
    """Build a predicate that excludes withdrawn lines. Collects only one period per rollback."""
    is_active = F.lit(True)
    for start, end in warehouse.read(WITHDRAWN_PERIODS).collect():
        is_active &= ~_is_received_between(start, end)
    return is_active


def _is_received_between(start: datetime, end: datetime) -> Column:
    received = F.col("received_at")
    return (
        received.isNotNull()
        & (_timestamp_ntz_literal(start) <= received)
        & (received < _timestamp_ntz_literal(end))
    )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _rebuild_dimensions(
    writer: StoreWriter, baseline: TableSource, records: DataFrame
) -> None:
    placeholders = members.build_placeholder_members(records)
    incoming = members.get_incoming_members(records, "position")
    # Upserting directly into the four stored tables would recompute the changes for each one.
    changes = materialize(
        members.compute_member_changes(baseline, placeholders, incoming), "changes"
    )
    stored = materialize(members.read_stored_members(baseline), "stored-members")
    rebuilt = materialize(upsert(stored, changes, members.MEMBER_KEY), "members")
    for dimension in DIMENSIONS:
        writer.replace(dimension, members.as_dimension(rebuilt, dimension))


def _summarize_rollback(
    warehouse: TableStore,
    withdrawn: DataFrame,
    remaining: DataFrame,
    affected_keys: DataFrame,
) -> DataFrame:
    links = warehouse.lookup(LINKS, affected_keys).withColumn("link", F.lit(1))
    link_counts = (
        union_all([links, unpivot_offences(withdrawn)])
        .groupBy(*LINKS.key)
        .agg(F.count("link").alias("stored"))
    )
    summary_inputs = [
        withdrawn.select("dr_no", F.col("position").alias("withdrawn")),
        remaining.select("dr_no", F.col("position").alias("remaining")),
        warehouse.lookup(REPORTS, affected_keys).select(
            "dr_no", F.lit(1).alias("report")
        ),
        link_counts.select("dr_no", "stored"),
    ]
    action = (
        F.when(F.count("report") == 0, "removed")
        .when(F.max("remaining") > F.max("withdrawn"), "kept")
        .otherwise("reverted")
    )
    return (
        union_all(summary_inputs)
        .groupBy("dr_no")
        .agg(
            F.count("withdrawn").alias("withdrawn_lines"),
            action.alias("action"),
            F.coalesce(F.sum("stored"), F.lit(0)).alias("links"),
            F.count_if(F.col("stored") == 0).alias("links_removed"),
        )
    )
