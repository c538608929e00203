"""Tests that corrections stay ordered after their originals in text files, archives and replays."""

from __future__ import annotations

import os
from functools import partial

import pytest

from casemill.model.star import REPORTS
from casemill.plans.star_load import REJECTED_LINES
from casemill.queries.streams import stream_etl
from casemill.sources.line_stream import read_line_stream
from casemill.sources.table_store import TableStore
from casemill.streaming import landing
from casemill.streaming.replay import replay
from casemill.streaming.runner import AVAILABLE_NOW
from casemill.streaming.star_load import start_star_load
from tests.builders import export_lines, make_json_line
from tests.support import collect_rows


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that reads files in many splits, each in several Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture
def feed(tmp_path):
    """Write files of increasing size with the same mtime and return their lines in order."""
    (tmp_path / "feed").mkdir()
    # The malformed line is synthetic.
    lines = [make_json_line(dr_no=n % 5 + 1, status=str(n)) for n in range(200)] + [
        "{cut"
    ]
    for name, file_lines in (("a", lines[:10]), ("b", lines[10:25]), ("c", lines[25:])):
        (tmp_path / "feed" / name).write_text("\n".join(file_lines))
        os.utime(tmp_path / "feed" / name, (1_000, 1_000))
    return lines


@pytest.fixture
def corrections(session):
    """Return shuffled lines from four CSV files that repeatedly update the same few reports."""
    files = {
        f"f{file_no}": [
            "DR_NO,Status",
            *(f"{n % 7 + 1},{file_no}-{n}" for n in range(40 * file_no)),
        ]
        for file_no in range(1, 5)
    }
    return export_lines(session, **files).repartition(4)


def run_stream(session, tmp_path, job, **options):
    lines_df = read_line_stream(session, "text", path=str(tmp_path / "feed"), **options)
    checkpoint_dir = str(tmp_path / job.func.__name__)
    job(lines_df, checkpoint=checkpoint_dir, trigger=AVAILABLE_NOW).awaitTermination()


def make_star_load_job(store):
    return partial(start_star_load, target=store, quarantine=store)


def test_file_name_breaks_mtime_ties_and_rejected_lines_keep_origin(
    session, feed, store, tmp_path
):
    run_stream(session, tmp_path, make_star_load_job(store))
    assert collect_rows(store.read(REPORTS), "statusid") == [
        (str(n),) for n in range(195, 200)
    ]
    [(origin,)] = collect_rows(store.read(REJECTED_LINES), "origin")
    assert origin.file_name.endswith("/feed/c") and origin.line_no >= 176


def test_text_archive_replay_matches_direct_load(session, feed, store, tmp_path):
    archive_path = str(tmp_path / "archive")
    replay_store = TableStore(session, str(tmp_path / "replayed"))
    run_stream(session, tmp_path, make_star_load_job(store))
    archive_job = partial(landing.start_line_archive, path=archive_path)
    run_stream(session, tmp_path, archive_job, maxFilesPerTrigger="1")
    lines_df = landing.renumber_lines(landing.read_line_archive(session, archive_path))
    assert collect_rows(lines_df, "line_id", "value") == list(enumerate(feed, 1))
    replay(lines_df, "line_id", make_star_load_job(replay_store))
    assert collect_rows(replay_store.read(REPORTS)) == collect_rows(store.read(REPORTS))
