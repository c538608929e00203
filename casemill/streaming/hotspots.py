"""A live hotspot map over sliding windows of the offence date.

Spark's windowed aggregation cannot retract a corrected report from its previous grid cell, so the
job stores each report's last date and location and applies signed deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.functions.geo import CELL_COLUMNS, has_valid_coordinates, grid_cell
from casemill.model.records import get_wire_fields
from casemill.model.table import Table
from casemill.operators.merge import latest_per_key
from casemill.operators.ranking import top_per_group
from casemill.plans.screening import accepted_records
from casemill.sources.table_store import StoreWriter, TableStore
from casemill.streaming.runner import (
    DEFAULT_TRIGGER,
    add_to_counts,
    maintain_tables,
    build_signed_deltas,
)

REPORT_LOCATIONS = Table(
    "hotspot_placements",
    key=("dr_no",),
    columns={"dr_no": "bigint", "date_occ": "date", "lat": "double", "lon": "double"},
)
WINDOW_COUNTS = Table(
    "hotspot_window_counts",
    key=("window_start", *CELL_COLUMNS),
    columns={
        "window_start": "date",
        "cell_y": "bigint",
        "cell_x": "bigint",
        "reports": "bigint",
    },
)

HOTSPOT_FIELDS = get_wire_fields(*REPORT_LOCATIONS.columns)


def start_sliding_hotspots(
    raw: DataFrame,
    store: TableStore,
    window_days: int = 7,
    *,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain report counts per grid cell over windows that slide by one day."""

    def update_counts(records: DataFrame, writer: StoreWriter) -> None:
        latest = REPORT_LOCATIONS.conform(
            latest_per_key(records, REPORT_LOCATIONS.key, ["record_id"])
        )
        deltas = build_signed_deltas(
            store.lookup(REPORT_LOCATIONS, records.select("dr_no")), latest
        )
        daily_deltas = (
            deltas.filter(has_valid_coordinates() & F.col("date_occ").isNotNull())
            .groupBy("date_occ", *grid_cell())
            .agg(F.sum("sign").alias("reports"))
            .filter(F.col("reports") != 0)
        )
        window_starts = F.sequence(F.date_sub("date_occ", window_days - 1), "date_occ")
        add_to_counts(
            writer,
            WINDOW_COUNTS,
            daily_deltas.withColumn("window_start", F.explode(window_starts)),
        )
        writer.upsert(REPORT_LOCATIONS, latest)

    stream = accepted_records(raw, HOTSPOT_FIELDS).select(
        "record_id", *REPORT_LOCATIONS.columns
    )
    return maintain_tables(stream, store, update_counts, checkpoint, trigger)


def get_densest_cells(store: TableStore, k: int = 5) -> DataFrame:
    """Return the top ``k`` cells by report count in each window, as of the last batch."""
    nonempty_cells = store.read(WINDOW_COUNTS).filter(F.col("reports") > 0)
    top_cells = top_per_group(
        nonempty_cells, ["window_start"], [F.desc("reports"), *CELL_COLUMNS], k
    )
    return top_cells.select("window_start", "position", *CELL_COLUMNS, "reports")
