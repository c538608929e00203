"""Storage-independent definition of a table with a primary key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, its primary key, and its columns with their Spark SQL types."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def value_columns(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [name for name in self.columns if name not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match this table's schema."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty table that the optimizer can prune from joins and unions."""
        null_exprs = (f"NULL `{name}`" for name in self.columns)
        return self.conform(spark.range(0).selectExpr(*null_exprs)).limit(0)
