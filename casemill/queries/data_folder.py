"""Access to a directory of archived feeds, exports and a warehouse snapshot.

Each dataset is stored as ``<name>.parquet``. The directory of a live Parquet warehouse can be used
in place of a snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casemill.execution import new_scratch_path
from casemill.model.records import WIRE_FIELDS, get_wire_fields
from casemill.model.star import (
    AREAS,
    BASE_REPORTS,
    CRIMES,
    LINKS,
    REPORTS,
    STATUSES,
    WEAPONS,
)
from casemill.model.table import Table
from casemill.operators.cleaning import clean_records
from casemill.plans.features import add_features
from casemill.plans.screening import accepted_records
from casemill.plans.star_load import import_tables
from casemill.sources.table_store import StoreSnapshot, TableStore
from casemill.sources.warehouse import TableSource, Warehouse

_SNAPSHOT_NAMES = {
    BASE_REPORTS: "stored_reports",
    LINKS: "stored_report_crimes",
    AREAS: "stored_areas",
    STATUSES: "stored_statuses",
    WEAPONS: "stored_weapons",
    CRIMES: "stored_crimes",
}


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty table store in scratch space."""
    return TableStore(spark, new_scratch_path(spark, purpose))


def write_snapshot(source: TableSource, path: str) -> None:
    """Write a warehouse's current tables to a data folder that has no snapshot yet."""
    for table, name in _SNAPSHOT_NAMES.items():
        df = source.read(REPORTS if table is BASE_REPORTS else table)
        table.conform(df).write.parquet(f"{path}/{name}.parquet")


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to the tables under ``path``."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        """Read a warehouse table. All reads from a live warehouse use the same version."""
        if self._live.number:
            return table.conform(
                self._live.read(REPORTS if table is BASE_REPORTS else table)
            )
        if table is REPORTS:
            return add_features(self.reports)
        return self.spark.read.schema(table.schema).parquet(
            self._file(_SNAPSHOT_NAMES[table])
        )

    def copy_into(self, target: Warehouse, *tables: Table) -> None:
        """Copy the given tables into a new warehouse, deduplicating the links."""
        table_dfs = {table: self.read(table) for table in tables}
        if LINKS in table_dfs:
            table_dfs[LINKS] = table_dfs[LINKS].distinct()
        import_tables(target, table_dfs)

    def working_copy(self, *tables: Table) -> TableStore:
        """Copy the given tables into a scratch store that a job can modify."""
        store = create_scratch_store(self.spark, "warehouse")
        self.copy_into(store, *tables)
        return store

    def cleaned_records(self, *fields: str) -> DataFrame:
        """Return all raw reports with the given fields cleaned (all fields by default)."""
        return clean_records(self.raw_reports, get_wire_fields(*fields) or WIRE_FIELDS)

    def accepted_records(self, *fields: str) -> DataFrame:
        """Like ``cleaned_records``, but return only records with a valid report number."""
        selected_fields = get_wire_fields("dr_no", *fields) if fields else WIRE_FIELDS
        return accepted_records(self.raw_reports, selected_fields)

    @property
    def reports(self) -> DataFrame:
        """The stored reports, without their derived features."""
        return self.read(BASE_REPORTS)

    @property
    def links(self) -> DataFrame:
        """The stored links between reports and offences."""
        return self.read(LINKS)

    @property
    def report_lines(self) -> DataFrame:
        """The main feed: ``line_id``, ``received_at`` and a JSON line in ``value``."""
        return self._delivered("report_lines")

    @property
    def victim_lines(self) -> DataFrame:
        """The victim details feed, with the same schema as the main feed."""
        return self._delivered("victim_lines")

    @property
    def raw_reports(self) -> DataFrame:
        """Parsed records: ``record_id``, ``received_at`` and the wire fields as raw strings."""
        return self._delivered("raw_reports")

    @property
    def export_lines(self) -> DataFrame:
        """Archived CSV exports: ``line_id``, ``file_name``, ``line_no`` and ``value``."""
        return self._delivered("export_lines")

    @property
    def typed_reports(self) -> DataFrame:
        """An uncleaned bulk export with typed numeric columns."""
        return self._delivered("typed_reports")

    @cached_property
    def _live(self) -> StoreSnapshot:
        return TableStore(self.spark, self.path).as_of()

    def _delivered(self, name: str) -> DataFrame:
        """Read an input dataset with its own schema, so that missing columns are not masked."""
        return self.spark.read.parquet(self._file(name))

    def _file(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
