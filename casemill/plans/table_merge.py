"""Merge a batch into stored tables and report the merge action for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.model.table import Table
from casemill.operators.merge import (
    classify_changes,
    latest_per_key,
    deduplicate_by_key,
)
from casemill.plans.members import (
    MEMBER_KEY,
    get_incoming_members,
    read_stored_members,
    upsert_members,
)
from casemill.sources.table_store import StoreWriter
from casemill.sources.warehouse import Warehouse


def upsert_batch(
    writer: StoreWriter, table: Table, batch: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Upsert the latest batch row for each key, writing only new or changed rows.

    Returns the latest rows with their ``action``: inserted, updated or unchanged.
    """
    changes = _compute_changes(writer, table, batch, order)
    writer.upsert(table, changes.filter(F.col("action") != "unchanged"))
    return changes


def insert_batch(
    writer: StoreWriter, table: Table, batch: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Insert rows with new keys. Returns each batch key marked ``inserted`` or ``ignored``."""
    changes = _compute_changes(writer, table, batch, order)
    is_new = F.col("action") == "inserted"
    writer.append(table, changes.filter(is_new))
    action = F.when(is_new, "inserted").otherwise("ignored")
    return changes.select(*table.key, action.alias("action"))


def upsert_labels(
    warehouse: Warehouse, records: DataFrame, position_column: str
) -> DataFrame:
    """Upsert the latest labels from cleaned records into all four dimensions.

    Returns each incoming member's key with its ``action``, as ``upsert_batch`` does.
    """
    latest = latest_per_key(
        get_incoming_members(records, position_column), MEMBER_KEY, ["position"]
    )
    stored = read_stored_members(warehouse)
    changes = materialize(classify_changes(latest, stored, MEMBER_KEY), "changes")
    with warehouse.writer() as writer:
        upsert_members(writer, changes.filter(F.col("action") != "unchanged"))
    return changes.select(*MEMBER_KEY, "action")


def with_actions(
    merged: DataFrame, actions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the merge ``action`` to each row. Rows not in the batch are marked ``kept``."""
    return merged.join(actions, list(key), "left").fillna({"action": "kept"})


def with_upsert_actions(
    existing: DataFrame, upserted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute ``with_actions`` for ``upsert_batch`` using one join with the pre-upsert table."""
    unmatched = existing.join(upserted, list(key), "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unmatched.unionByName(upserted)


def _compute_changes(
    writer: StoreWriter, table: Table, batch: DataFrame, order: Sequence[str]
) -> DataFrame:
    deduplicated = table.conform(
        deduplicate_by_key(batch, list(table.columns), table.key, order)
    )
    stored = writer.store.lookup(table, batch.select(*table.key))
    return materialize(classify_changes(deduplicated, stored, table.key), "changes")
