"""Tests for streaming job behaviour across micro-batches and on batch replay.

The corrupt lines in these tests are synthetic.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import partial

import pytest

from casemill.model.star import AREAS, CRIMES, LINKS, REPORTS
from casemill.plans.star_load import REJECTED_LINES
from casemill.sources.line_stream import read_line_stream
from casemill.streaming import (
    alerts,
    bursts,
    dashboard,
    enrichment,
    feed_health,
    heavy_addresses,
    hotspots,
    landing,
    versions,
)
from casemill.streaming.restart_drill import run_restart_drill
from casemill.streaming.star_load import start_star_load
from tests.builders import (
    FEED_START,
    StreamHarness,
    make_feed_lines,
    make_json_line,
    links,
    make_raw_records,
    reports,
)
from tests.support import collect_rows


@pytest.fixture
def inbox_of(tmp_path):
    return lambda job, **kwargs: StreamHarness(tmp_path, partial(job, **kwargs))


def test_text_stream_keeps_latest_record_by_file_mtime_and_line_order(
    spark, store, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    earlier_lines = [
        make_json_line(dr_no=report_id, status="old") for report_id in (1, 2, 2, 2, 3)
    ]
    later_lines = [
        make_json_line(dr_no=1, status="newer"),
        "{cut",
        make_json_line(dr_no=1, status="last"),
    ]
    for name, lines, mtime in (("z", earlier_lines, 1_000), ("a", later_lines, 2_000)):
        (feed_dir / name).write_text("\n".join(lines))
        os.utime(feed_dir / name, (mtime, mtime))

    stream_df = read_line_stream(spark, "text", path=str(feed_dir))
    query = start_star_load(
        stream_df, store, store, checkpoint=str(tmp_path / "progress")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    statuses = collect_rows(store.read(REPORTS), "dr_no", "statusid")
    assert statuses == [(1, "last"), (2, "old"), (3, "old")]
    assert collect_rows(store.read(REJECTED_LINES), "value", "reason") == [
        ("{cut", "corrupt")
    ]


def test_mid_batch_crash_causes_no_data_loss_or_duplicates(spark, store):
    lines = [
        line
        for n in (1, 2, 3)
        for line in (make_json_line(status=str(n), crm_cd_2=n), "")
    ]
    run_restart_drill(make_feed_lines(spark, *lines), store, quarantine=store)
    assert collect_rows(store.read(REPORTS), "dr_no", "statusid") == [(1, "3")]
    assert collect_rows(store.read(LINKS)) == [(1, 1), (1, 2), (1, 3), (1, 510)]
    assert collect_rows(store.read(REJECTED_LINES), "line_id") == [(2,), (4,), (6,)]


def test_archive_stores_each_line_once_and_supports_replay(spark, inbox_of, tmp_path):
    archive_path = str(tmp_path / "archive")
    records_path = str(tmp_path / "records")
    lines_df = make_feed_lines(spark, "", '{"dr_no": 5,\n"vict_age": "30"}')
    inbox_of(landing.start_line_archive, path=archive_path).deliver_twice(lines_df)
    assert collect_rows(
        landing.read_line_archive(spark, archive_path), *lines_df.columns
    ) == collect_rows(lines_df)

    replay_df = read_line_stream(spark, "parquet", path=archive_path)
    stream_options = {"checkpoint": str(tmp_path / "again"), "trigger": "available-now"}
    landing.start_victim_records(
        replay_df, records_path, **stream_options
    ).awaitTermination()
    assert collect_rows(
        landing.read_victim_records(spark, records_path), "vict_age", "vict_sex", "lat"
    ) == [
        (0, "unknown", None),
        (30, "unknown", None),
    ]


def test_out_of_order_line_is_counted_in_its_hourly_window(spark, store, inbox_of):
    harness = inbox_of(feed_health.start_feed_health, store=store)
    harness.deliver(make_feed_lines(spark, make_json_line(), "{cut"))
    harness.deliver(make_feed_lines(spark, "", first_id=60_000))
    harness.deliver_twice(make_feed_lines(spark, "{}", first_id=3))
    assert collect_rows(store.read(feed_health.FEED_HEALTH)) == [
        (FEED_START, 3, 1, 1, 1, 1),
        (FEED_START + timedelta(hours=1_000), 1, 1, 0, 0, 0),
    ]


def test_report_correction_updates_dashboard_aggregates(spark, store, inbox_of):
    dashboard.seed_dashboard(
        store, reports(spark, {}), links(spark, (1, 620), (2, 998))
    )
    correction = make_json_line(area="2", weapon_used_cd="400", date_occ=None)
    harness = inbox_of(dashboard.start_dashboard_refresh, store=store)
    harness.deliver_twice(make_feed_lines(spark, correction))
    assert collect_rows(store.read(dashboard.SUMMARY)) == [
        ("area", "2", 1, 1),
        ("dayperiod", "afternoon", 1, 1),
        ("offence", "510", 1, 1),
        ("offence", "620", 1, 1),
        ("status", "OP", 1, 1),
    ]


def test_deduplication_drops_only_consecutive_duplicates(spark, store, inbox_of):
    harness = inbox_of(versions.start_dropping_resends, store=store)
    harness.deliver(make_raw_records(spark, {"lat": "0"}))
    duplicate_after_cleaning = {"lat": "-0.0", "area": "01"}
    second_batch_df = make_raw_records(
        spark, duplicate_after_cleaning, {"lat": "NaN"}, {"lat": "0"}, first_id=2
    )
    harness.deliver_twice(second_batch_df)
    deduplicated_df = store.read(versions.DEDUPLICATED_RECORDS)
    assert collect_rows(deduplicated_df, "record_id", "version_no") == [
        (1, 1),
        (3, 2),
        (4, 3),
    ]


def test_status_changes_start_from_stored_status(spark, store, inbox_of):
    reports_df = reports(spark, {"statusid": None})
    harness = inbox_of(versions.start_status_changes, reports=reports_df, store=store)
    harness.deliver(make_raw_records(spark, {"status": "OP"}, {"dr_no": "2"}))
    harness.deliver_twice(
        make_raw_records(spark, {"status": "OP"}, {"status": "AR"}, first_id=3)
    )
    changes_df = store.read(versions.STATUS_CHANGES).drop("changed_at")
    assert collect_rows(changes_df) == [
        (1, 1, "unknown", "OP", 1),
        (4, 1, "OP", "AR", 2),
    ]


def test_enrichment_excludes_current_report_from_prior_counts(spark, store, inbox_of):
    reports_df = reports(spark, {}, {"location": " 1 mill lane"}, {"victid": 0})
    dimensions = {"areas": AREAS.empty(spark), "crimes": CRIMES.empty(spark)}
    harness = inbox_of(
        enrichment.start_enrichment, reports=reports_df, store=store, **dimensions
    )
    harness.deliver_twice(
        make_raw_records(spark, {}, {"dr_no": "9"}, {"victid": "0", "location": ""})
    )
    enriched_df = store.read(enrichment.ENRICHED_RECORDS)
    assert collect_rows(
        enriched_df, "record_id", "victim_reports", "address_reports"
    ) == [
        (1, 1, 2),
        (2, 2, 3),
        (3, 0, 0),
    ]


def test_corrected_report_is_retracted_from_previous_cell_and_windows(
    spark, store, inbox_of
):
    harness = inbox_of(hotspots.start_sliding_hotspots, store=store, window_days=2)
    harness.deliver(make_raw_records(spark, {}))
    correction = {"lat": "35", "date_occ": "03/02/2020 12:00:00 AM"}
    harness.deliver_twice(make_raw_records(spark, correction, first_id=2))
    assert collect_rows(hotspots.get_densest_cells(store)) == [
        (date(2020, 3, 1), 1, 3500, -11825, 1),
        (date(2020, 3, 2), 1, 3500, -11825, 1),
    ]


def test_late_record_merges_two_sessions_and_their_reports(spark, store, inbox_of):
    def make_record(hours, dr_no):
        return {"received_at": FEED_START + timedelta(hours=hours), "dr_no": str(dr_no)}

    harness = inbox_of(bursts.start_address_sessions, store=store)
    harness.deliver(
        make_raw_records(
            spark,
            make_record(0, 1),
            make_record(1, 2),
            make_record(145, 2),
            make_record(146, 3),
        )
    )
    assert collect_rows(bursts.find_address_bursts(store)) == []
    harness.deliver_twice(make_raw_records(spark, make_record(73, 1)))
    assert collect_rows(bursts.find_address_bursts(store)) == [
        ("1 MILL LANE", FEED_START, FEED_START + timedelta(hours=146), 5, 3)
    ]


def test_alert_fires_once_in_batch_that_reaches_threshold(spark, store, inbox_of):
    def make_batch(*report_ids, first_id):
        return make_raw_records(
            spark, *({"dr_no": str(n)} for n in report_ids), first_id=first_id
        )

    harness = inbox_of(
        alerts.start_area_alerts, reports=reports(spark, {}), store=store
    )
    harness.deliver(make_batch(1, 2, 3, 3, first_id=1))
    assert collect_rows(store.read(alerts.ALERTS)) == []
    harness.deliver_twice(make_batch(2, 4, 5, first_id=10))
    assert collect_rows(store.read(alerts.ALERTS), "threshold", "record_id") == [
        (3, 11)
    ]
    harness.deliver(make_batch(6, 7, 8, first_id=20))
    assert store.read(alerts.ALERTS).count() == 1


def test_heavy_hitter_address_is_detected_with_limited_counters(spark, store, inbox_of):
    harness = inbox_of(heavy_addresses.start_address_counters, store=store, counters=9)
    for batch in range(3):
        rare_address_rows = ({"location": f"{batch} QUAY {n % 35}"} for n in range(70))
        harness.deliver(make_raw_records(spark, *[{}] * 30, *rare_address_rows))
        assert store.read(heavy_addresses.COUNTERS).count() <= 9
    [(address, estimated_count, total)] = collect_rows(
        heavy_addresses.find_heavy_addresses(store, 0.3, counters=9)
    )
    assert (address, total) == ("1 MILL LANE", 300)
    assert 90 - total / 10 <= estimated_count <= 90
