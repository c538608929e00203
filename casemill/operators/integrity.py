"""Referential integrity checks and repairs between child and parent tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.model.table import Table


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each foreign key missing from the parent, with its ``affected`` row count.

    The child is aggregated by key before the join, so hot keys do not cause skew. A null key
    never matches a parent row and is also reported.
    """
    key_counts = child.groupBy(key).agg(F.count("*").alias("affected"))
    return key_counts.join(parent.select(key), key, "left_anti")


def missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct foreign keys missing from the parent, including null."""
    return find_orphan_keys(child, parent, key).select(key)


def build_placeholder_rows(
    keys: DataFrame, table: Table, defaults: Mapping[str, object]
) -> DataFrame:
    """Build a ``table`` row per key, filling non-key columns from ``defaults`` or with null."""
    default_exprs = {name: F.lit(defaults.get(name)) for name in table.value_columns}
    return table.conform(keys.withColumns(default_exprs))
