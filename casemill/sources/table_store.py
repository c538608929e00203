"""Keyed Parquet tables with atomic multi-table commits, for deployments without a database.

Parquet files are immutable, so each write adds a new directory, a *segment*, that holds only the
changed rows, and readers take each key from its newest segment (merge-on-read). Write cost
therefore scales with batch size, not table size. A numbered JSON manifest lists the segments of
all tables, and publishing the next manifest commits a transaction::

    <root>/crimereports/00000007-<random>/part-*.parquet
    <root>/_versions/00000007.json

Lookup cost scales with the number of keys requested; see ``segment_layout``. Committed data is
never overwritten or deleted: a failed transaction leaves only unreferenced directories, and a
DataFrame stays pinned to the version it was read from. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from casemill.execution import run_concurrently
from casemill.model.table import Table
from casemill.operators.merge import (
    filter_new_rows,
    latest_per_key,
    filter_by_batch_keys,
    union_all,
)
from casemill.sources.files import UniqueDirectory, HadoopPath
from casemill.sources.segment_layout import (
    ROWS_PER_BUCKET,
    KeyFilter,
    compute_bucket_count,
    write_sorted,
)
from casemill.sources.warehouse import StreamBatch, TableWrite

_SEGMENT_NAME = re.compile(r"\d{8,}-[0-9a-f]{32}")


@dataclass(frozen=True)
class Segment:
    """A directory of rows with unique keys. With ``overwrites``, they may supersede older rows."""

    folder: str
    rows: int
    overwrites: bool
    subfolders: int = 1


@dataclass
class Version:
    """A manifest of each table's segments, oldest first, and each stream's last committed batch."""

    number: int = 0
    segments: dict[str, list[Segment]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Parse a JSON manifest."""
        manifest = json.loads(text)
        segments = {
            table: [Segment(**segment) for segment in entries]
            for table, entries in manifest["segments"].items()
        }
        return cls(manifest["number"], segments, manifest["batches"])


class TableStore:
    """Versioned tables stored under one root directory.

    When a table exceeds ``max_segments``, its smaller segments are compacted. A table with at most
    ``small_table_rows``, such as a lookup table, is rewritten on every upsert because it is read
    far more often than it changes. Segments larger than ``rows_per_folder`` are split into buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_segments: int = 16,
        small_table_rows: int = 1_000,
        rows_per_folder: int = ROWS_PER_BUCKET,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_segments = max_segments
        self.small_table_rows = small_table_rows
        self.rows_per_folder = rows_per_folder
        self._known = Version()

    @property
    def version(self) -> Version:
        """The latest committed version. Its number is 0 if nothing was ever written."""
        number = self._known.number
        if not number:
            number = HadoopPath(
                self.spark, f"{self.root}/_versions/*.json"
            ).count_matches()
        while self._version_file(number + 1).exists():
            number += 1
        if number != self._known.number:
            self._known = self._read_version(number)
        return self._known

    def as_of(self, number: int | None = None) -> StoreSnapshot:
        """Return an immutable snapshot of all tables at a version, by default the latest."""
        return StoreSnapshot(
            self, self.version if number is None else self._read_version(number)
        )

    def excerpt(self, keys: DataFrame) -> FilteredSnapshot:
        """Return the current snapshot, filtered to ``keys`` in tables keyed by those columns."""
        return FilteredSnapshot(self, self.version, keys)

    def unused_folders(self) -> list[str]:
        """List segment directories that the latest version does not reference, for manual cleanup.

        Delete them only when no writer is active, no reader uses them and no older version is needed.
        """
        referenced = {
            segment.folder
            for segments in self.version.segments.values()
            for segment in segments
        }
        folders = (
            f"{table}/{segment}"
            for table in HadoopPath(self.spark, f"{self.root}/[!_]*").matching_names()
            for segment in HadoopPath(
                self.spark, f"{self.root}/{table}/*"
            ).matching_names()
            if _SEGMENT_NAME.fullmatch(segment)
        )
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in referenced
        ]

    def segments(self, table: Table) -> list[Segment]:
        """Return the table's active segments. Its other directories are no longer needed."""
        return self.version.segments.get(table.name, [])

    def holds(self, batch: StreamBatch) -> bool:
        """Return whether the micro-batch has been committed."""
        return self.version.batches.get(batch.query_id, -1) >= batch.batch_id

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""
        return self.read_segments(table, self.segments(table))

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return current rows matching ``keys``, whose columns are all or part of the table key."""
        segments = self.segments(table)
        key_filter = _build_key_filter(keys, table, segments)
        if not _may_have_duplicate_keys(segments):
            return filter_by_batch_keys(
                self.scan(table, segments, key_filter), keys, keys.columns
            )
        row_versions = filter_by_batch_keys(
            self._scan_numbered(table, segments, key_filter), keys, keys.columns
        )
        return latest_per_key(row_versions, table.key, ["_segment"]).drop("_segment")

    def scan(
        self,
        table: Table,
        segments: Sequence[Segment],
        key_filter: KeyFilter = KeyFilter(),
    ) -> DataFrame:
        """Scan the segments, pruned by ``key_filter``. Superseded rows are included."""
        paths = [
            path for segment in segments for path in self._paths(segment, key_filter)
        ]
        if not paths:
            return table.empty(self.spark)
        rows = self.spark.read.schema(table.schema).parquet(*paths)
        return (
            rows if key_filter.condition is None else rows.filter(key_filter.condition)
        )

    def read_segments(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        """Return the latest row per key. Base segments only need an anti-join on the delta keys."""
        delta_start = next(
            (i for i, segment in enumerate(segments) if i and segment.overwrites),
            len(segments),
        )
        base_rows = self.scan(table, segments[:delta_start])
        delta_segments = segments[delta_start:]
        if not delta_segments:
            return base_rows
        delta_rows = self._scan_numbered(table, delta_segments)
        unchanged_rows = base_rows.join(
            delta_rows.select(*table.key), list(table.key), "left_anti"
        )
        if len(delta_segments) > 1:
            delta_rows = latest_per_key(delta_rows, table.key, ["_segment"])
        return delta_rows.drop("_segment").unionByName(unchanged_rows)

    @contextmanager
    def writer(self, batch: StreamBatch | None = None) -> Iterator[StoreWriter]:
        """Open a multi-table transaction. All writes in the block are committed atomically."""
        current = self.version
        pending_version = Version(
            current.number + 1, dict(current.segments), dict(current.batches)
        )
        if batch is not None:
            pending_version.batches[batch.query_id] = batch.batch_id
        yield StoreWriter(self, pending_version)
        self._version_file(pending_version.number).publish_text(
            json.dumps(asdict(pending_version), indent=1)
        )
        self._known = pending_version

    def compact(self, *tables: Table) -> None:
        """Rewrite each table as a single segment so that reads need no merge."""
        with self.writer() as writer:
            for table in tables:
                if len(self.segments(table)) > 1:
                    writer.replace(table, self.read(table))

    def _version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{number:08d}.json")

    def _read_version(self, number: int) -> Version:
        return (
            Version.from_json(self._version_file(number).read_text())
            if number
            else Version()
        )

    def _paths(self, segment: Segment, key_filter: KeyFilter) -> list[str]:
        folder = f"{self.root}/{segment.folder}"
        if segment.subfolders == 1:
            return [folder]
        pattern = key_filter.pattern(folder, segment.subfolders)
        return [pattern] if HadoopPath(self.spark, pattern).count_matches() else []

    def _scan_numbered(
        self,
        table: Table,
        segments: Sequence[Segment],
        key_filter: KeyFilter = KeyFilter(),
    ) -> DataFrame:
        return union_all(
            self.scan(table, [segment], key_filter).withColumn("_segment", F.lit(index))
            for index, segment in enumerate(segments)
        )


class StoreSnapshot:
    """A read-only view of a store's tables at one committed version."""

    def __init__(self, store: TableStore, version: Version) -> None:
        self.spark = store.spark
        self.number = version.number
        self._store = store
        self._segments = version.segments

    def segments(self, table: Table) -> list[Segment]:
        """Return the table's segments at this version."""
        return self._segments.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the table's rows at this version."""
        return self._store.read_segments(table, self._segments.get(table.name, []))


class FilteredSnapshot(StoreSnapshot):
    """A snapshot filtered to a set of keys. The filter is applied before segments are merged."""

    def __init__(self, store: TableStore, version: Version, keys: DataFrame) -> None:
        super().__init__(store, version)
        self._keys = keys

    def read(self, table: Table) -> DataFrame:
        """Read the rows matching the keys, or all rows if the table is keyed by other columns."""
        keys, segments = self._keys, self.segments(table)
        if not set(keys.columns) <= set(table.key):
            return super().read(table)
        if not _may_have_duplicate_keys(segments):
            return filter_by_batch_keys(super().read(table), keys, keys.columns)
        row_versions = filter_by_batch_keys(
            self._store._scan_numbered(table, segments), keys, keys.columns
        )
        # Keep ties, since a key that was imported twice also appears twice in an unfiltered read.
        recency_rank = F.rank().over(
            Window.partitionBy(*table.key).orderBy(F.desc("_segment"))
        )
        return (
            row_versions.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "_segment")
        )


class StoreWriter:
    """An open transaction. Different tables may be written from different threads."""

    def __init__(self, store: TableStore, pending_version: Version) -> None:
        self.store = store
        self._draft = pending_version

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert new keys and update existing ones, without reading the table if it is large."""
        self._add(table, self._write(table, rows, overwrites=True))

    def insert_new(self, table: Table, rows: DataFrame) -> None:
        """Insert new keys and skip existing ones, using a pruned scan of the stored keys."""
        segments = self._segments(table)
        existing_rows = self.store.scan(
            table, segments, _build_key_filter(rows, table, segments)
        )
        self.append(table, filter_new_rows(rows, existing_rows, table.key))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._add(table, self._write(table, rows, overwrites=False))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._draft.segments[table.name] = self._write(table, rows, overwrites=False)

    def revert(self, table: Table, keys: DataFrame, snapshot: StoreSnapshot) -> None:
        """Roll back the rows matching ``keys`` to an earlier snapshot, deleting any added since.

        Segments that the table still shares with the snapshot are neither read nor rewritten.
        """
        current_segments = self._segments(table)
        snapshot_segments = snapshot.segments(table)
        shared = list(
            takewhile(lambda segment: segment in snapshot_segments, current_segments)
        )
        added = current_segments[len(shared) :]
        dropped = snapshot_segments[len(shared) :]
        unaffected_rows = self.store.read_segments(table, added).join(
            keys, keys.columns, "left_anti"
        )
        restored_rows = filter_by_batch_keys(
            self.store.read_segments(table, dropped), keys, keys.columns
        )
        overwrites = any(segment.overwrites for segment in added + dropped)
        rewritten = self._write(
            table, unaffected_rows.unionByName(restored_rows), overwrites
        )
        self._draft.segments[table.name] = shared + rewritten

    def write_all(self, writes: Sequence[TableWrite]) -> None:
        """Run writes to different tables concurrently, since they are committed atomically."""
        run_concurrently(self.store.spark, lambda write: write(self), writes)

    def _segments(self, table: Table) -> list[Segment]:
        return self._draft.segments.get(table.name, [])

    def _write(self, table: Table, rows: DataFrame, overwrites: bool) -> list[Segment]:
        """Write a segment, discarding it if empty and splitting it into buckets if large."""
        folder = self._new_folder(table)
        observation = Observation()
        observed_rows = table.conform(rows).observe(
            observation, F.count("*").alias("rows")
        )
        write_sorted(observed_rows, table, folder.location)
        row_count = observation.get["rows"]
        if not row_count:
            folder.remove()
            return []
        bucket_count = compute_bucket_count(row_count, self.store.rows_per_folder)
        if bucket_count > 1:
            staging_folder = folder
            folder = self._new_folder(table)
            staged_rows = self.store.spark.read.schema(table.schema).parquet(
                staging_folder.location
            )
            write_sorted(staged_rows, table, folder.location, bucket_count)
            staging_folder.remove()
        return [
            Segment(f"{table.name}/{folder.name}", row_count, overwrites, bucket_count)
        ]

    def _new_folder(self, table: Table) -> UniqueDirectory:
        parent = f"{self.store.root}/{table.name}"
        return UniqueDirectory(self.store.spark, parent, f"{self._draft.number:08d}")

    def _add(self, table: Table, new_segments: list[Segment]) -> None:
        segments = self._segments(table) + new_segments
        is_small = (
            sum(segment.rows for segment in segments) <= self.store.small_table_rows
        )
        if is_small and _may_have_duplicate_keys(segments):
            segments = self._merged(table, segments)
        elif len(segments) > self.store.max_segments:
            start = _find_compaction_start(segments)
            segments = segments[:start] + self._merged(table, segments[start:])
        self._draft.segments[table.name] = segments

    def _merged(self, table: Table, segments: Sequence[Segment]) -> list[Segment]:
        rows = self.store.read_segments(table, segments).hint("rebalance")
        return self._write(
            table, rows, overwrites=any(segment.overwrites for segment in segments)
        )


def _build_key_filter(
    keys: DataFrame, table: Table, segments: Sequence[Segment]
) -> KeyFilter:
    max_buckets = max((segment.subfolders for segment in segments), default=1)
    return KeyFilter.of(
        keys, table, sum(segment.rows for segment in segments), max_buckets
    )


def _may_have_duplicate_keys(segments: Sequence[Segment]) -> bool:
    return any(segment.overwrites for segment in segments[1:])


def _find_compaction_start(segments: Sequence[Segment]) -> int:
    """Return the index of the oldest segment that is no larger than all newer segments combined.

    Compacting from there at least doubles it, so a row is rewritten a logarithmic number of times.
    """
    for start, segment in enumerate(segments):
        if segment.rows <= sum(newer.rows for newer in segments[start + 1 :]):
            return start
    return len(segments) - 2
