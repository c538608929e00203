"""Stream text lines from files, a socket or any other source that Spark supports."""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.sources.files import HadoopPath, TemporaryDirectory

LINE_COLUMNS = {"line_id": "bigint", "received_at": "timestamp_ntz", "value": "string"}
LINE_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in LINE_COLUMNS.items())

ORIGIN_TYPE = "struct<arrival: timestamp, file_name: string, line_no: bigint>"


def read_line_stream(
    spark: SparkSession, source: str = "text", **options: str
) -> DataFrame:
    """Read a stream with columns ``line_id``, ``received_at``, ``value`` and ``origin``.

    ``options`` are passed to the Spark reader for ``source``:

    ``text``
        Files that arrive under ``path``. ``received_at`` is the file's modification time.
    ``socket``
        Lines from ``host`` and ``port``. A socket cannot replay lines after a failure and is
        read by a single process, so prefer files when data loss is unacceptable.
    any other file format, such as ``parquet``
        Files under ``path`` that already have these columns, such as the line archive.

    Plain text has no ``line_id``. Instead, ``origin`` provides a stable position in the feed. It
    sorts by arrival time, then file name, then a number that increases within the file.
    """
    reader = spark.readStream.format(source).options(**options)
    if source == "text":
        lines = reader.load()
        metadata = F.col("_metadata")
        arrival = metadata["file_modification_time"]
        name = metadata["file_path"]
        offset = metadata["file_block_start"]
    elif source == "socket":
        lines = reader.options(includeTimestamp=True, numPartitions=1).load()
        arrival = F.col("timestamp")
        name = F.lit(source)
        offset = F.lit(0).cast("bigint")
    else:
        stored_lines = reader.schema(f"{LINE_SCHEMA}, origin {ORIGIN_TYPE}").load()
        return stored_lines.select(*LINE_COLUMNS, "origin")
    return lines.select(
        F.lit(None).cast("bigint").alias("line_id"),
        arrival.cast("timestamp_ntz").alias("received_at"),
        "value",
        F.struct(arrival, name, _line_number(name, offset))
        .cast(ORIGIN_TYPE)
        .alias("origin"),
    )


def write_text_feed(lines: DataFrame, path: str, num_files: int) -> None:
    """Write the ``value`` column to text files under ``path``, ordered by ``line_id``.

    Tasks write consecutive ranges to a hidden staging directory. The files are then moved into
    place one at a time, with increasing names and modification times, so a stream reads them in
    order regardless of micro-batch boundaries.
    """
    spark = lines.sparkSession
    staging = TemporaryDirectory(spark, path, "_staging")
    ordered = lines.repartitionByRange(num_files, "line_id").sortWithinPartitions(
        "line_id"
    )
    ordered.select("value").write.option("maxRecordsPerFile", 0).text(
        f"{staging.location}/parts"
    )
    part_files = HadoopPath(spark, f"{staging.location}/parts/part-*").matching_names()
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    for mtime_ms, part_file in enumerate(
        part_files, time.time_ns() // 10**6 - len(part_files)
    ):
        target = HadoopPath(spark, f"{path}/lines-{mtime_ms}.jsonl")
        HadoopPath(spark, f"{staging.location}/parts/{part_file}").move_to(
            target, mtime_ms
        )
    staging.remove()


def line_position(lines: DataFrame) -> Column:
    """Return the sort key for feed order: ``line_id``, or ``origin`` for plain text."""
    return (
        F.struct("line_id", "origin") if "origin" in lines.columns else F.col("line_id")
    )


def with_origin(lines: DataFrame) -> DataFrame:
    """Add a null ``origin`` column to lines that are ordered by ``line_id`` alone."""
    if "origin" in lines.columns:
        return lines
    return lines.withColumn("origin", F.lit(None).cast(ORIGIN_TYPE))


def _line_number(file_name: Column, offset: Column) -> Column:
    """Number the lines of each file split from 1, which no built-in function can do on a stream.

    Numbers are shifted by twice the split's byte offset, so they cannot overlap earlier splits.
    """

    # Nested functions are serialised by value, so executors do not need this package installed.
    @F.arrow_udf("bigint")
    def number_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, last_line_number = None, 0
        for batch in filter(len, batches):
            split_ids = batch.to_numpy()
            row_indices = np.arange(len(batch))
            starts = np.where(
                split_ids != np.roll(split_ids, 1), row_indices, -last_line_number
            )
            starts[0] = -last_line_number if split_ids[0] == last_split_id else 0
            line_numbers = row_indices - np.maximum.accumulate(starts) + 1
            last_split_id = split_ids[-1]
            last_line_number = line_numbers[-1]
            yield pa.array(line_numbers)

    return 2 * offset + number_lines.asNondeterministic()(F.xxhash64(file_name, offset))
