"""Hourly metrics on the live feed for detecting outages, corruption and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.cleaning import clean_records
from casemill.sources.json_lines import parse_json_records
from casemill.sources.table_store import TableStore
from casemill.streaming.runner import DEFAULT_TRIGGER, create_stream_writer

FEED_HEALTH = Table(
    "feed_health",
    key=("hour_start",),
    columns={
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("line_count", "corrupt", "no_key", "accepted", "late"), "bigint"
        ),
    },
)

LATE_AFTER_DAYS = 30

_FIELDS = get_wire_fields("dr_no", "date_occ")


def compute_hourly_health(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count the lines per arrival hour that were corrupt, had no valid key, or were accepted.

    ``late`` counts accepted lines that arrived more than ``late_after_days`` after the offence.
    """
    records = clean_records(parse_json_records(lines, _FIELDS), _FIELDS)
    is_corrupt = F.col("defect").isNotNull()
    is_accepted = F.col("dr_no") != 0
    delay_days = F.datediff(F.col("received_at").cast("date"), "date_occ")
    hourly_counts = records.groupBy(F.window("received_at", "1 hour")).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_corrupt).alias("corrupt"),
        F.count_if(~is_corrupt & ~is_accepted).alias("no_key"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(is_accepted & (delay_days > late_after_days)).alias("late"),
    )
    return hourly_counts.select(
        F.col("window.start").alias("hour_start"), *FEED_HEALTH.value_columns
    )


def start_feed_health(
    lines: DataFrame,
    store: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``feed_health`` table.

    There is no watermark, so out-of-order lines are never dropped; the state is one small row per
    hour. Each batch writes totals, not increments, so retries are idempotent.
    """

    def upsert_batch(changed_hours: DataFrame, _batch_id: int) -> None:
        with store.writer() as writer:
            writer.upsert(FEED_HEALTH, changed_hours)

    stream_writer = create_stream_writer(
        compute_hourly_health(lines), checkpoint, trigger
    ).outputMode("update")
    return stream_writer.foreachBatch(upsert_batch).start()
