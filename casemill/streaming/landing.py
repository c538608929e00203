"""Jobs that append a line stream to plain Parquet using Spark's exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.model.records import VICTIM_FIELDS, get_sql_types
from casemill.model.table import Table
from casemill.operators.cleaning import clean_records
from casemill.operators.ranking import with_row_numbers
from casemill.sources.json_lines import parse_json_records
from casemill.sources.line_stream import LINE_COLUMNS, LINE_SCHEMA, ORIGIN_TYPE
from casemill.streaming.runner import DEFAULT_TRIGGER, create_stream_writer

VICTIM_RECORDS = Table(
    "victim_records",
    key=("line_id",),
    columns={"line_id": "bigint", **get_sql_types(VICTIM_FIELDS)},
)


def start_line_archive(
    lines: DataFrame, path: str, *, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Archive every raw line, partitioned by arrival date, so that loads can be replayed.

    Lines arrive roughly in order, so each task covers few dates and no shuffle is needed.
    """
    lines_with_date = lines.withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    writer = create_stream_writer(lines_with_date, checkpoint, trigger)
    return writer.format("parquet").partitionBy("received_date").start(path)


def read_line_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived lines. Filtering on ``received_date`` enables partition pruning."""
    schema = f"{LINE_SCHEMA}, origin {ORIGIN_TYPE}, received_date date"
    return spark.read.schema(schema).parquet(path)


def renumber_lines(archive: DataFrame) -> DataFrame:
    """Reassign ``line_id`` from 1 in feed order so that archived lines can be replayed."""
    numbered = with_row_numbers(archive, ["line_id", "origin"])
    return numbered.withColumn("line_id", F.col("position")).select(*LINE_COLUMNS)


def classify_replay_outcomes(lines: DataFrame) -> DataFrame:
    """Return each line's cleaned record with its ``outcome``: rejected, current or superseded."""
    records = clean_records(parse_json_records(lines))
    latest_lines = records.groupBy("dr_no").agg(F.max("line_id").alias("line_id"))
    current = latest_lines.select("line_id", F.lit("current").alias("outcome"))
    outcome = F.coalesce(
        F.when(F.col("dr_no") == 0, "rejected"), "outcome", F.lit("superseded")
    )
    return records.join(current, "line_id", "left").withColumn("outcome", outcome)


def parse_victim_records(lines: DataFrame) -> DataFrame:
    """Parse each victim feed line, including malformed ones, into a typed, cleaned record."""
    raw = parse_json_records(lines, VICTIM_FIELDS)
    return clean_records(raw, VICTIM_FIELDS).select(*VICTIM_RECORDS.columns)


def start_victim_records(
    lines: DataFrame, path: str, *, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append the cleaned records of the victim feed to the Parquet table at ``path``."""
    return (
        create_stream_writer(parse_victim_records(lines), checkpoint, trigger)
        .format("parquet")
        .start(path)
    )


def read_victim_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records that the victim job has appended so far."""
    return spark.read.schema(VICTIM_RECORDS.schema).parquet(path)
