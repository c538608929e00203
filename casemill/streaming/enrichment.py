"""Enrich streaming records with warehouse data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.functions.reports import normalized_address
from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.skew import lookup_join
from casemill.plans.screening import accepted_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, maintain_tables, seed_once

ENRICHED_RECORDS = Table(
    "enriched_records",
    key=("record_id",),
    columns={
        "record_id": "bigint",
        "dr_no": "bigint",
        "areaname": "string",
        "crmcddesc": "string",
        "victim_reports": "bigint",
        "address_reports": "bigint",
    },
)

REPORT_CONTEXT = Table(
    "report_context",
    key=("dr_no",),
    columns={"dr_no": "bigint", "own_victim": "bigint", "own_address": "string"},
)
VICTIM_COUNTS = Table(
    "victim_counts", ("victim",), {"victim": "bigint", "at_victim": "bigint"}
)
ADDRESS_COUNTS = Table(
    "address_counts", ("address",), {"address": "string", "at_address": "bigint"}
)

ENRICHMENT_FIELDS = get_wire_fields("dr_no", "area", "crm_cd", "victid", "location")


def start_enrichment(
    raw: DataFrame,
    reports: DataFrame,
    areas: DataFrame,
    crimes: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append each record to ``enriched_records`` with its area and offence names and two counts.

    The counts cover other stored reports with the same victim, and with the same address. They are
    computed once, on the job's first run. A stream-static join would scan these large tables for
    every batch, so they are persisted in the store and looked up by the batch's keys.
    """
    report_keys = reports.select(
        "dr_no", _victim_key(), normalized_address().alias("address")
    )
    lookup_tables = {
        REPORT_CONTEXT: report_keys.withColumnsRenamed(
            {"victim": "own_victim", "address": "own_address"}
        ),
        VICTIM_COUNTS: _count_reports_by(report_keys, "victim"),
        ADDRESS_COUNTS: _count_reports_by(report_keys, "address"),
    }
    seed_once(store, "enrichment", lookup_tables)

    def enrich_batch(records: DataFrame, writer: StoreWriter) -> None:
        enriched = records
        for table in lookup_tables:
            [join_key] = table.key
            key_counts = records.groupBy(join_key).count()
            lookup_rows = store.lookup(table, records.select(join_key))
            enriched = lookup_join(
                enriched, lookup_rows, [join_key], "left", counts=key_counts
            )
        with_dimensions = enriched.join(areas, "areaid", "left").join(
            crimes, "crmcd", "left"
        )
        count_columns = {
            f"{key}_reports": _other_report_count(key) for key in ("victim", "address")
        }
        writer.append(ENRICHED_RECORDS, with_dimensions.withColumns(count_columns))

    stream = accepted_records(raw, ENRICHMENT_FIELDS).select(
        "record_id",
        "dr_no",
        F.col("area").alias("areaid"),
        F.col("crm_cd").alias("crmcd"),
        _victim_key(),
        normalized_address().alias("address"),
    )
    return maintain_tables(stream, store, enrich_batch, checkpoint, trigger)


def _victim_key() -> Column:
    return F.nullif("victid", F.lit(0)).alias("victim")


def _count_reports_by(report_keys: DataFrame, key: str) -> DataFrame:
    return (
        report_keys.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(f"at_{key}"))
    )


def _other_report_count(key: str) -> Column:
    self_count = F.when(F.col(f"own_{key}") == F.col(key), 1).otherwise(0)
    return F.coalesce(f"at_{key}", F.lit(0)) - self_count
