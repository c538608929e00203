"""Tests that retrying a task that failed after emitting its rows does not write duplicates."""

from __future__ import annotations

from pyspark import TaskContext

from casemill.model.star import REPORTS
from casemill.plans.star_load import REJECTED_RECORDS, LoadResult, load_batch
from tests.builders import make_raw_records
from tests.support import collect_rows


def inject_task_failure_once(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of the task")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_load_counts_and_writes_records_exactly_once_on_task_retry(spark, store):
    batch = inject_task_failure_once(
        make_raw_records(spark, {}, {"dr_no": "2"}, {"dr_no": "junk"})
    )
    assert load_batch(batch, store, quarantine=store) == LoadResult(
        accepted=2, rejected=1
    )
    assert collect_rows(store.read(REPORTS), "dr_no") == [(1,), (2,)]
    assert store.read(REJECTED_RECORDS).count() == 1
