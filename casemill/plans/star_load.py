"""Load a batch of records into the star schema, in Parquet or in a database.

For each report and dimension code, the order of precedence is: the batch's latest record, the
stored row, the default member, a placeholder. Links are insert-only. Loading a batch is
therefore idempotent, and the resulting tables do not depend on how the feed is split into
batches.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize_with_metrics, scratch_scope, run_concurrently
from casemill.model.records import OFFENCE_SLOTS, WIRE_FIELDS, get_field_names
from casemill.model.star import CRIMES, LINKS, REPORTS
from casemill.model.table import Table
from casemill.operators.cleaning import clean_records
from casemill.operators.merge import latest_per_key
from casemill.operators.validation import check_columns
from casemill.plans.features import add_features
from casemill.plans.members import (
    compute_member_changes,
    build_placeholder_members,
    get_incoming_members,
    upsert_members,
)
from casemill.plans.screening import is_rejected, validate_records
from casemill.plans.star_split import unpivot_offences, to_report_versions
from casemill.sources.line_stream import LINE_COLUMNS, ORIGIN_TYPE
from casemill.sources.table_store import TableStore
from casemill.sources.warehouse import StreamBatch, TableWrite, TableWriter, Warehouse

log = logging.getLogger(__name__)

REJECTED_RECORDS = Table(
    "rejected_records",
    key=("record_id", "received_at"),
    columns={
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(get_field_names(WIRE_FIELDS), "string"),
        "reason": "string",
    },
)
REJECTED_LINES = Table(
    "rejected_lines",
    key=("line_id", "origin"),
    columns={**LINE_COLUMNS, "origin": ORIGIN_TYPE, "reason": "string"},
)


@dataclass(frozen=True)
class LoadResult:
    """Counts of loaded and quarantined records for a batch."""

    accepted: int
    rejected: int


@dataclass(frozen=True)
class StarLoader:
    """Loads batches of one feed into ``target``, and its ``rejects`` table into ``quarantine``."""

    target: Warehouse
    quarantine: TableStore
    rejects: Table

    def prepare(self, validated: DataFrame) -> DataFrame:
        """Clean validated records, preserving raw values for rejected rows. Supports streaming."""
        check_columns(validated, self.rejects.columns)
        rejected = F.when(is_rejected(), F.struct(*self.rejects.columns))
        return clean_records(validated.withColumn("rejected", rejected))

    def load(
        self, prepared: DataFrame, position: Column, batch: StreamBatch | None = None
    ) -> LoadResult:
        """Load a prepared batch, where a higher ``position`` means a more recent record.

        The batch is parsed and cleaned once, and each write then reads only the columns it needs.
        """
        is_accepted = F.col("dr_no") != 0
        has_offence = F.greatest(*(F.col(slot) != 0 for slot in OFFENCE_SLOTS))
        with scratch_scope(prepared.sparkSession):
            batch_df, counts = materialize_with_metrics(
                prepared.select(
                    position.alias("position"),
                    *get_field_names(WIRE_FIELDS),
                    "rejected",
                ),
                "batch",
                accepted=F.count_if(is_accepted),
                linked=F.count_if(is_accepted & has_offence),
                rejected=F.count_if(~is_accepted),
            )
            records = batch_df.filter(is_accepted)
            # Write parent tables first so foreign key constraints hold after every write.
            writes = [
                lambda writer: upsert_members(writer, self._member_changes(records))
            ]
            if counts["accepted"]:
                writes.append(
                    lambda writer: writer.upsert(REPORTS, get_latest_reports(records))
                )
            if counts["linked"]:
                links = unpivot_offences(records).distinct()
                writes.append(lambda writer: writer.insert_new(LINKS, links))
            if counts["rejected"]:
                writes += self._set_aside(
                    batch_df.filter(~is_accepted).select("rejected.*"), batch
                )
            with self.target.writer(batch) as writer:
                writer.write_all(writes)
        log.info("loaded %(accepted)d records and rejected %(rejected)d", counts)
        return LoadResult(counts["accepted"], counts["rejected"])

    def _member_changes(self, records: DataFrame) -> DataFrame:
        """Compute member changes. Only secondary offences lack labels and need placeholders."""
        placeholders = build_placeholder_members(records, [CRIMES])
        return compute_member_changes(
            self.target, placeholders, get_incoming_members(records, "position")
        )

    def _set_aside(
        self, rejected: DataFrame, batch: StreamBatch | None
    ) -> list[TableWrite]:
        """Quarantine rejected rows, or return a deferred write if it can share the target's commit.

        Replays are deduplicated by batch ID for micro-batches, and by row key otherwise.
        """
        rejects_batch = batch and batch.part(self.rejects.name)
        if rejects_batch and self.quarantine.holds(rejects_batch):
            return []

        def write_rejects(writer: TableWriter) -> None:
            insert = writer.append if batch else writer.insert_new
            insert(self.rejects, rejected.hint("rebalance"))

        if self.quarantine is self.target:
            return [write_rejects]
        with self.quarantine.writer(rejects_batch) as writer:
            write_rejects(writer)
        return []


def get_latest_reports(records: DataFrame) -> DataFrame:
    """Return the latest version of each report by ``position``, with derived features."""
    versions = to_report_versions(records, "position")
    return add_features(latest_per_key(versions, REPORTS.key, ["position"]))


def load_batch(raw: DataFrame, target: Warehouse, quarantine: TableStore) -> LoadResult:
    """Load parsed records containing ``record_id``, ``received_at`` and the raw wire fields.

    Fails before writing anything if any of these columns is missing.
    """
    loader = StarLoader(target, quarantine, REJECTED_RECORDS)
    return loader.load(loader.prepare(validate_records(raw)), F.col("record_id"))


def import_tables(target: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Bulk load existing rows, unmodified, into the empty tables of a new warehouse."""
    with target.writer() as writer:
        run_concurrently(
            target.spark, lambda table: writer.append(table, tables[table]), tables
        )
