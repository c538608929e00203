"""Replay an archived feed through a streaming job, for backfills or test runs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.execution import new_scratch_path, scratch_scope
from casemill.streaming.runner import AVAILABLE_NOW

_MIN_ROWS_PER_FILE = 2_000


class StreamingJob(Protocol):
    """A callable that starts a streaming query, with job-specific arguments already bound."""

    def __call__(
        self, stream: DataFrame, /, *, checkpoint: str, trigger: str
    ) -> StreamingQuery:
        """Start the job."""


def split_by_position(
    feed: DataFrame, position_col: str, num_splits: int
) -> list[DataFrame]:
    """Split the feed into ``num_splits`` equal ranges of ``position_col``, in ascending order."""
    first, last = (
        bound or 0
        for bound in feed.agg(F.min(position_col), F.max(position_col)).first()
    )
    bounds = (
        first + (last + 1 - first) * i // num_splits for i in range(num_splits + 1)
    )
    return [
        feed.filter(F.col(position_col).between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def split_by_quarter(lines: DataFrame) -> dict[date, DataFrame]:
    """Split the feed into consecutive ranges ending at each arrival quarter's last ``line_id``."""
    timestamped = lines.filter(F.col("received_at").isNotNull())
    quarter_ends = timestamped.groupBy(F.trunc("received_at", "quarter")).agg(
        F.max("line_id")
    )
    splits, after_previous_split = {}, F.lit(True)
    for quarter, max_line_id in sorted(quarter_ends.collect(), key=lambda row: row[1]):
        splits[quarter] = lines.filter(
            after_previous_split & (F.col("line_id") <= max_line_id)
        )
        after_previous_split = F.col("line_id") > max_line_id
    return splits


class Replay:
    """Replays an archived feed through a scratch input directory, in ranges of ``position_col``."""

    def __init__(self, feed: DataFrame, position_col: str) -> None:
        spark = feed.sparkSession
        self._feed = feed
        self._position = position_col
        self._inbox = new_scratch_path(spark, "inbox")
        self._checkpoint = new_scratch_path(spark, "progress")

    def deliveries(self, num_splits: int) -> Iterator[int]:
        """Write the feed to the input directory in splits, yielding each index once written."""
        return self.deliver(split_by_position(self._feed, self._position, num_splits))

    def deliver(self, splits: Sequence[DataFrame]) -> Iterator[int]:
        """Like ``deliveries``, but with consecutive splits supplied by the caller."""
        # Write enough files for even a small split to be read in parallel by all cores.
        num_files = (
            max(len(splits), 1)
            * self._feed.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, math.ceil(self._feed.count() / num_files)
        )
        for index, split_df in enumerate(splits):
            split_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                self._inbox, "append"
            )
            yield index

    def catch_up(self, job: StreamingJob) -> None:
        """Resume the job from its checkpoint and block until all available input is processed."""
        query = job(
            self._open_inbox(), checkpoint=self._checkpoint, trigger=AVAILABLE_NOW
        )
        query.awaitTermination()

    def _open_inbox(self) -> DataFrame:
        return self._feed.sparkSession.readStream.schema(self._feed.schema).parquet(
            self._inbox
        )


def replay(
    feed: DataFrame, position_col: str, job: StreamingJob, deliveries: int = 2
) -> None:
    """Stream the entire feed through the job, restarting from the checkpoint for each split."""
    with scratch_scope(feed.sparkSession):
        replayer = Replay(feed, position_col)
        for _ in replayer.deliveries(deliveries):
            replayer.catch_up(job)
