"""Track the live feed's most frequent addresses (heavy hitters) with a fixed number of counters.

This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). With k
counters and N records, it never overestimates a count and underestimates by at most N / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.functions.evaluation import pushdown_barrier
from casemill.functions.reports import normalized_address
from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.cleaning import clean_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, maintain_tables

COUNTERS = Table(
    "address_counters",
    key=("address",),
    columns={"address": "string", "records": "bigint"},
)
TOTAL = Table("address_total", key=(), columns={"records": "bigint"})

HEAVY_ADDRESS_FIELDS = get_wire_fields("location")
DEFAULT_COUNTERS = 2_000


def start_address_counters(
    raw: DataFrame,
    store: TableStore,
    counters: int = DEFAULT_COUNTERS,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Count records per non-null address, including duplicates, in at most ``counters`` rows."""

    def update_counters(records: DataFrame, writer: StoreWriter) -> None:
        record_sum = F.sum("records").alias("records")
        merged = (
            store.read(COUNTERS).unionByName(records).groupBy("address").agg(record_sum)
        )
        writer.replace(COUNTERS, _prune_counters(merged, counters))
        total = store.read(TOTAL).unionByName(records.select("records")).agg(record_sum)
        writer.replace(TOTAL, total)

    stream = clean_records(raw, HEAVY_ADDRESS_FIELDS).select(
        pushdown_barrier(normalized_address()).alias("address"),
        F.lit(1).alias("records"),
    )
    records_with_address = stream.filter(F.col("address").isNotNull())
    return maintain_tables(
        records_with_address, store, update_counters, checkpoint, trigger
    )


def find_heavy_addresses(
    store: TableStore, min_share: float = 0.002, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return addresses that may reach ``min_share`` of all records, with counts and ``total``."""
    error_bound = 1 / (counters + 1)
    if min_share <= error_bound:
        raise ValueError(
            f"{counters} counters cannot find addresses with a share of {min_share}"
        )
    counts = store.read(COUNTERS).withColumn("total", store.read(TOTAL).scalar())
    return counts.filter(F.col("records") >= F.col("total") * (min_share - error_bound))


def _prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Subtract the count ranked ``counters + 1``, if any, from all counts and keep positive ones."""
    top_counts = counts.orderBy(F.desc("records"), "address").limit(counters + 1)
    global_window = Window.partitionBy()
    exceeds_capacity = F.count("*").over(global_window) > counters
    decrement = F.when(
        exceeds_capacity, F.min("records").over(global_window)
    ).otherwise(0)
    return top_counts.withColumn("records", F.col("records") - decrement).filter(
        F.col("records") > 0
    )
