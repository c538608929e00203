"""Shared streaming utilities: triggers, checkpoints and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casemill.execution import materialize, scratch_scope, run_concurrently
from casemill.model.table import Table
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.sources.warehouse import StreamBatch, Warehouse

DEFAULT_TRIGGER = "10 seconds"
AVAILABLE_NOW = "available-now"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    """Create a stream writer with the given checkpoint location and trigger.

    ``trigger`` is a processing-time interval, or ``AVAILABLE_NOW`` to process all available
    input and then stop.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def for_each_new_batch(
    stream: DataFrame,
    target: Warehouse,
    process_batch: Callable[[DataFrame, StreamBatch], object],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch not yet committed to ``target``.

    Spark replays a batch if the query stopped after writing output but before checkpointing it.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = StreamBatch(query_id or checkpoint, batch_id)
        if not target.holds(batch):
            process_batch(batch_df, batch)

    return (
        create_stream_writer(stream, checkpoint, trigger)
        .foreachBatch(process_if_new)
        .start()
    )


def maintain_tables(
    stream: DataFrame,
    store: TableStore,
    update_tables: Callable[[DataFrame, StoreWriter], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Apply each micro-batch to the store exactly once, with all its writes in one commit.

    Job state is kept in the store's tables rather than in Spark's state store. Corrections
    arrive years late, so no watermark could ever expire the state. Tables also allow a hot key
    to be split across tasks, which per-key state does not.
    """

    def apply_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with scratch_scope(batch_df.sparkSession), store.writer(batch) as writer:
            update_tables(materialize(batch_df, "batch"), writer)

    return for_each_new_batch(stream, store, apply_batch, checkpoint, trigger)


def seed_once(
    store: TableStore, job_name: str, tables: Mapping[Table, DataFrame]
) -> None:
    """Seed a job's state tables on its first run, so that no batch has to scan the source."""
    seed_batch = StreamBatch(f"seed/{job_name}", 0)
    if not store.holds(seed_batch):
        with store.writer(seed_batch) as writer:
            run_concurrently(
                store.spark,
                lambda table: writer.insert_new(table, tables[table]),
                tables,
            )


def add_to_counts(writer: StoreWriter, table: Table, deltas: DataFrame) -> None:
    """Add signed ``deltas`` to a table's counters, upserting only the affected rows."""
    sums = [F.sum(name).alias(name) for name in table.value_columns]
    net_deltas = materialize(deltas.groupBy(*table.key).agg(*sums), "net-changes")
    current_counts = writer.store.lookup(table, net_deltas.select(*table.key))
    writer.upsert(
        table, current_counts.unionByName(net_deltas).groupBy(*table.key).agg(*sums)
    )


def build_signed_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union old rows (``sign`` -1) with their replacements (+1) for incremental aggregation."""
    return old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
