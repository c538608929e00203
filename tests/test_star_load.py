"""Tests for batch loads into the star schema, backed by Parquet or an embedded database."""

from __future__ import annotations
from unittest.mock import patch

import pytest

from casemill.model.star import (
    AREAS,
    LINKS,
    REPORTS,
    STAR_TABLES,
)
from casemill.plans.audits import find_integrity_violations
from casemill.plans.repair import repair_dimensions, repair_reports
from casemill.plans.screening import accepted_records
from casemill.plans.star_load import REJECTED_RECORDS, load_batch
from casemill.sources.table_store import StoreWriter
from tests.builders import links, make_raw_records
from tests.support import collect_rows


def collect_star_tables(store):
    return {table.name: collect_rows(store.read(table)) for table in STAR_TABLES}


def test_batch_and_rejected_records_are_committed_atomically(spark, store):
    batch_df = make_raw_records(spark, {}, {"dr_no": "junk"})
    disk_full_patch = patch.object(
        StoreWriter, "upsert", side_effect=OSError("no space")
    )
    with disk_full_patch, pytest.raises(OSError, match="no space"):
        load_batch(batch_df, store, store)
    assert store.version.number == 0

    load_batch(batch_df, store, store)
    assert store.version.number == 1
    assert [
        store.read(table).count() for table in (REPORTS, LINKS, REJECTED_RECORDS)
    ] == [1, 1, 1]


def test_repair_is_idempotent(spark, store):
    records_df = accepted_records(
        make_raw_records(spark, {"area": "5", "status": None})
    )
    repair_dimensions(store, records_df)
    stubs_df = repair_reports(store, links(spark, (7, 510), (7, 620)))
    assert collect_rows(store.read(AREAS)) == [(0, None), (5, "unknown")]
    assert collect_rows(stubs_df, "dr_no", "statusid", "hasweapon") == [
        (7, "unknown", None)
    ]
    assert repair_dimensions(store, records_df).isEmpty()
    assert repair_reports(store, links(spark, (7, 510))).isEmpty()
