"""Fault injection drill that verifies the streaming load's recovery on real data and storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from casemill.execution import scratch_scope
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.sources.warehouse import StreamBatch
from casemill.streaming.replay import Replay
from casemill.streaming.star_load import start_star_load

_DELIVERIES = 3
_INTERRUPTED_DELIVERY = 1


class PlannedStop(Exception):
    """Raised by the drill to simulate a crash."""


class CrashingStore(TableStore):
    """A store that simulates a crash between writing a batch's files and committing them."""

    @contextmanager
    def writer(self, batch: StreamBatch | None = None) -> Iterator[StoreWriter]:
        with super().writer(batch) as writer:
            yield writer
            raise PlannedStop("stopped in mid-batch by the restart drill")


def run_restart_drill(
    lines: DataFrame, target: TableStore, quarantine: TableStore
) -> None:
    """Load archived lines in three batches, restarting between them and crashing in the second.

    The crash occurs after that batch's rejected lines are committed, while its target writes are
    still uncommitted. After recovery, both stores exactly match those of an uninterrupted load.
    """
    load_job = partial(start_star_load, target=target, quarantine=quarantine)
    failing_job = partial(load_job, target=CrashingStore(target.spark, target.root))
    with scratch_scope(target.spark):
        replayer = Replay(lines, "line_id")
        for split_index in replayer.deliveries(_DELIVERIES):
            if split_index == _INTERRUPTED_DELIVERY:
                with expecting_planned_stop():
                    replayer.catch_up(failing_job)
            replayer.catch_up(load_job)


@contextmanager
def expecting_planned_stop() -> Iterator[None]:
    """Raise unless a streaming query in the block fails with ``PlannedStop``."""
    try:
        yield
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    else:
        raise RuntimeError("the stream ended without the planned stop")
