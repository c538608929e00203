"""The main streaming job, which loads JSON lines into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemill.plans.screening import validate_lines
from casemill.plans.star_load import REJECTED_LINES, StarLoader
from casemill.sources.line_stream import line_position, with_origin
from casemill.sources.table_store import TableStore
from casemill.sources.warehouse import StreamBatch, Warehouse
from casemill.streaming.runner import DEFAULT_TRIGGER, for_each_new_batch


def start_star_load(
    lines: DataFrame,
    target: Warehouse,
    quarantine: TableStore,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Parse, validate and clean a line stream, and load each micro-batch into ``target``.

    Rejected lines are written to the ``rejected_lines`` table in ``quarantine``. Conflicts are
    resolved by last-write-wins, ordered by batch and then by line position.
    """
    loader = StarLoader(target, quarantine, REJECTED_LINES)

    def load_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        loader.load(batch_df, line_position(lines), batch)

    records = loader.prepare(validate_lines(with_origin(lines)))
    return for_each_new_batch(records, target, load_batch, checkpoint, trigger)
