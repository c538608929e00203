"""Protocols for the storage backends that loads read from and write to."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from casemill.model.table import Table


class StreamBatch(NamedTuple):
    """The identifier of a streaming query's micro-batch, stable across retries."""

    query_id: str
    batch_id: int

    def part(self, name: str) -> StreamBatch:
        """Return the identifier of a separately committed part of the batch."""
        return StreamBatch(f"{self.query_id}/{name}", self.batch_id)


class TableWriter(Protocol):
    """A writer for keyed tables. The rows passed to each call must have unique keys."""

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert new keys and update existing ones."""

    def insert_new(self, table: Table, rows: DataFrame) -> None:
        """Insert new keys and skip existing ones."""

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new."""

    def write_all(self, writes: Sequence[TableWrite]) -> None:
        """Run writes to different tables. No write becomes visible before those preceding it."""


TableWrite = Callable[[TableWriter], object]


class TableSource(Protocol):
    """Read access to keyed tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""


class Warehouse(TableSource, Protocol):
    """Read and write access to keyed tables, implemented by ``TableStore`` and ``Database``."""

    def holds(self, batch: StreamBatch) -> bool:
        """Return whether the micro-batch is known to be fully loaded."""

    def writer(
        self, batch: StreamBatch | None = None
    ) -> AbstractContextManager[TableWriter]:
        """Open a writer whose changes are all durable once its block exits without an error."""
