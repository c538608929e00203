"""Tests that compare rollback and recovery results with a load of the correct feed.

The misspelled and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from casemill.model.star import AREAS, LINKS, REPORTS, STAR_TABLES
from casemill.plans.corrections import recover_lines, roll_back_delivery
from casemill.plans.features import add_features
from casemill.plans.star_load import REJECTED_LINES, import_tables, load_batch
from casemill.sources.line_stream import LINE_SCHEMA
from casemill.sources.table_store import TableStore
from casemill.streaming.replay import replay
from casemill.streaming.star_load import start_star_load
from tests.builders import (
    FEED_START,
    make_feed_lines,
    make_df,
    make_json_line,
    links,
    make_raw_records,
    reports,
)
from tests.support import collect_rows, count_action_input_rows

# Line n arrives n minutes after FEED_START. Lines 3 to 6 are the faulty delivery.
FEED = [
    make_json_line(dr_no=2, status="OP"),
    make_json_line(dr_no=5, status="early", crm_cd_2=700, area_name="Old name"),
    make_json_line(dr_no=1, status="bad", status_desc="Bad", crm_cd_2=999),
    make_json_line(dr_no=2, crm_cd_desc="WRONG", area=9, area_name="Nowhere"),
    make_json_line(dr_no=3),
    make_json_line(dr_no=4, crm_cd_2=998),
    make_json_line(dr_no=4, status="AR", crm_cd=600),
    make_json_line(dr_no=5, status="late", crm_cd=600),
    make_json_line(dr_no=6, area=2, area_name="Hills", crm_cd=600),
    "{cut",
]
MISSPELLED_KEY_FEED = [
    line.replace("dr_no", "DR No") if n in (2, 5, 9) else line
    for n, line in enumerate(FEED, 1)
]
FAULTY_TIME_RANGE = (
    FEED_START + timedelta(minutes=3),
    FEED_START + timedelta(minutes=7),
)


@pytest.fixture
def loaded(spark, tmp_path_factory):
    """Return a factory that streams lines into a warehouse seeded with report 1 at version 1."""

    def build_warehouse(json_lines):
        store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
        load_batch(make_raw_records(spark, {}), store, quarantine=store)
        job = partial(start_star_load, target=store, quarantine=store)
        replay(make_feed_lines(spark, *json_lines), "line_id", job, deliveries=1)
        return store

    return build_warehouse


@pytest.fixture
def imported(spark, tmp_path):
    """Return a factory that streams lines into a warehouse seeded with the given rows.

    Tables are stored in segments, as they would be in a large warehouse.
    """

    def build_warehouse(reports_df, links_df, lines_df):
        store = TableStore(spark, str(tmp_path / "warehouse"), small_table_rows=0)
        import_tables(store, {REPORTS: add_features(reports_df), LINKS: links_df})
        replay(
            lines_df,
            "line_id",
            partial(start_star_load, target=store, quarantine=store),
            1,
        )
        return store

    return build_warehouse


def collect_star_tables(store):
    return [collect_rows(store.read(table)) for table in STAR_TABLES]


def test_rollback_matches_load_without_faulty_lines(spark, loaded):
    store = loaded(FEED)
    expected = collect_star_tables(loaded(FEED[:2] + FEED[6:]))
    for _ in range(2):
        audit_df = roll_back_delivery(
            store, make_feed_lines(spark, *FEED), *FAULTY_TIME_RANGE, before_feed=1
        )
        assert collect_star_tables(store) == expected
    assert collect_rows(audit_df) == [
        (1, 1, "reverted", 1, 1),
        (2, 1, "reverted", 1, 0),
        (3, 1, "removed", 0, 1),
        (4, 1, "kept", 1, 1),
    ]


def test_recovered_lines_keep_feed_order_and_can_be_rolled_back(spark, loaded):
    store = loaded(MISSPELLED_KEY_FEED)
    archive_df = make_feed_lines(spark, *MISSPELLED_KEY_FEED)
    outcomes = collect_rows(recover_lines(store, archive_df), "line_id", "outcome")
    assert outcomes == [
        (2, "superseded"),
        (5, "applied"),
        (9, "applied"),
        (10, "rejected"),
    ]
    assert collect_rows(recover_lines(store, archive_df), "line_id", "outcome") == [
        (10, "rejected")
    ]
    assert collect_star_tables(store) == collect_star_tables(loaded(FEED))
    assert collect_rows(store.read(REJECTED_LINES), "value", "reason") == [
        ("{cut", "corrupt")
    ]

    roll_back_delivery(store, archive_df, *FAULTY_TIME_RANGE, before_feed=1)
    assert collect_star_tables(store) == collect_star_tables(
        loaded(FEED[:2] + FEED[6:])
    )


def test_rollback_preserves_older_segments_and_limits_feed_scans(spark, imported):
    lines_df = make_feed_lines(spark, *FEED, *[make_json_line(dr_no=7)] * 2_000)
    store = imported(reports(spark, {}), links(spark, (1, 510)), lines_df)
    base_segments = [store.segments(table)[0] for table in (REPORTS, LINKS)]
    rows_read = count_action_input_rows(
        spark,
        lambda: roll_back_delivery(store, lines_df, *FAULTY_TIME_RANGE, before_feed=1),
    )
    assert 2_000 < rows_read < 6 * 2_000
    assert [store.segments(table)[0] for table in (REPORTS, LINKS)] == base_segments


@pytest.mark.parametrize("compacted", [False, True])
def test_rollback_handles_duplicates_and_nulls(spark, imported, compacted):
    reports_df = reports(
        spark, {"dr_no": 1}, {"dr_no": 1}, {"dr_no": None}, {"dr_no": 2}
    )
    rows = [
        *[
            (
                1,
                FAULTY_TIME_RANGE[0],
                make_json_line(dr_no=1, status="bad", crm_cd_2=999),
            )
        ]
        * 2,
        (2, FAULTY_TIME_RANGE[0], make_json_line(dr_no=2, status="bad")),
        (3, None, make_json_line(dr_no=2, status="AR")),
        (4, FAULTY_TIME_RANGE[0], make_json_line(dr_no=3, crm_cd_1=None)),
        (5, FAULTY_TIME_RANGE[0], None),
        (6, FAULTY_TIME_RANGE[1], make_json_line(dr_no=4)),
    ]
    lines_df = make_df(spark, LINE_SCHEMA, rows)
    store = imported(
        reports_df, links(spark, (1, 510), (1, None), (None, 510)), lines_df
    )
    if compacted:
        store.compact(REPORTS, LINKS)

    audit_df = roll_back_delivery(store, lines_df, *FAULTY_TIME_RANGE, before_feed=1)
    assert collect_rows(audit_df) == [
        (1, 2, "reverted", 2, 1),
        (2, 1, "kept", 1, 0),
        (3, 1, "removed", 0, 0),
    ]
    affected_rows = [(1, "OP"), (1, "OP"), (2, "AR")]
    assert collect_rows(store.read(REPORTS), "dr_no", "statusid") == [
        (None, "OP"),
        *affected_rows,
        (4, "OP"),
    ]
    assert collect_rows(store.read(LINKS)) == [
        (None, 510),
        (1, None),
        (1, 510),
        (2, 510),
        (4, 510),
    ]
    filtered_store = store.excerpt(audit_df.select("dr_no"))
    assert (
        collect_rows(filtered_store.read(REPORTS), "dr_no", "statusid") == affected_rows
    )


def test_recovery_writes_only_reports_whose_latest_line_was_recovered(spark, imported):
    lines_df = make_feed_lines(spark, *MISSPELLED_KEY_FEED)
    store = imported(reports(spark, {}), links(spark, (1, 510)), lines_df)
    recover_lines(store, lines_df)
    assert collect_rows(store.scan(REPORTS, store.segments(REPORTS)[-1:]), "dr_no") == [
        (3,),
        (6,),
    ]


def test_recovery_handles_duplicates_and_nulls(spark, imported):
    def make_misspelled_line(**overrides):
        return make_json_line(**overrides).replace("dr_no", "DR No")

    rows = [
        *[
            (
                1,
                FEED_START,
                make_misspelled_line(dr_no=1, status=None, location="2 PIER ROAD"),
            )
        ]
        * 2,
        (
            2,
            None,
            make_misspelled_line(
                dr_no=2, status="early", crm_cd_2=700, area_name="Old name"
            ),
        ),
        (3, None, make_json_line(dr_no=2, status="AR", area_name="New name")),
        (4, FEED_START, make_misspelled_line(dr_no=None)),
        (5, FEED_START, None),
    ]
    lines_df = make_df(spark, LINE_SCHEMA, rows)
    reports_df = reports(spark, {"dr_no": 1}, {"dr_no": 1}, {"dr_no": None})
    store = imported(reports_df, links(spark, (1, None)), lines_df)

    assert set(
        collect_rows(recover_lines(store, lines_df), "line_id", "dr_no", "outcome")
    ) == {
        (1, 1, "applied"),
        (2, 2, "superseded"),
        (4, None, "rejected"),
        (5, None, "rejected"),
    }
    assert collect_rows(store.read(REPORTS), "dr_no", "statusid", "location") == [
        (None, "OP", "1 MILL LANE"),
        (1, "unknown", "2 PIER ROAD"),
        (2, "AR", "1 MILL LANE"),
    ]
    assert collect_rows(store.read(LINKS)) == [(1, None), (1, 510), (2, 510), (2, 700)]
    assert collect_rows(store.read(AREAS)) == [(0, None), (1, "New name")]
