"""Reconstruct change history from the feed. Inputs are validated, cleaned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.execution import materialize
from casemill.functions.reports import or_unknown
from casemill.operators.merge import latest_per_key, filter_by_batch_keys, union_all
from casemill.operators.sequences import collapse_runs, with_predecessor
from casemill.plans.star_split import unpivot_offences, to_report_versions

AUDITED_COLUMNS = (
    "dateocc",
    "timeocc",
    "victid",
    "areaid",
    "location",
    "statusid",
    "mocodes",
    "weaponid",
)


def field_changes(
    records: DataFrame, reports: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Return one row per record and column that changed from the previous version.

    The previous version is the report's preceding record, falling back to its row in ``reports``.
    """
    versions = to_report_versions(records, "record_id").select(
        "record_id", "dr_no", *columns
    )
    versions = materialize(versions, "versions")
    stored = filter_by_batch_keys(
        reports.select("dr_no", *columns), versions, ["dr_no"]
    )
    # Stored rows have a null record_id, so they sort first.
    history = with_predecessor(
        union_all([versions, stored]), ["dr_no"], ["record_id"], columns
    )
    comparisons = (
        F.when(
            ~F.col("previous")[name].eqNullSafe(F.col(name)),
            F.struct(
                F.lit(name).alias("field"),
                F.col("previous")[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            ),
        )
        for name in columns
    )
    return (
        history.filter(F.col("previous").isNotNull())
        .select("record_id", "dr_no", F.inline(F.array(*comparisons)))
        .filter(F.col("field").isNotNull())
        .select("record_id", "field", "dr_no", "old_value", "new_value")
    )


def status_history(records: DataFrame) -> DataFrame:
    """Build each report's SCD Type 2 status history. A re-entered status starts a new version."""
    periods = collapse_runs(
        _select_statuses(records),
        ["dr_no"],
        ["record_id"],
        "statusid",
        carry=["received_at"],
    )
    return periods.select(
        "dr_no",
        F.col("run_no").cast("int").alias("version_no"),
        "statusid",
        F.col("run_length").alias("records"),
        F.col("received_at").alias("valid_from"),
        F.col("next_run.received_at").alias("valid_to"),
        F.col("next_run").isNull().alias("is_current"),
    )


def status_transitions(records: DataFrame) -> DataFrame:
    """Return the transition count and mean days to transition for each pair of statuses.

    ``share`` is the fraction of transitions from ``old_status`` that go to ``new_status``.
    """
    carry_columns = ["statusid", "received_at"]
    periods = collapse_runs(
        _select_statuses(records),
        ["dr_no"],
        ["record_id"],
        "statusid",
        carry=carry_columns,
    )
    days_in_status = F.datediff("next_run.received_at", "received_at")
    total_outgoing = F.sum("moves").over(Window.partitionBy("old_status"))
    return (
        periods.filter(F.col("next_run").isNotNull())
        .withColumns(
            {"old_status": F.col("statusid"), "new_status": F.col("next_run.statusid")}
        )
        .groupBy("old_status", "new_status")
        .agg(F.count("*").alias("moves"), F.avg(days_in_status).alias("mean_days"))
        .withColumn("share", F.col("moves") / total_outgoing)
    )


def daily_status_backlog(records: DataFrame) -> DataFrame:
    """Count reports per status at the end of each day, using only records received by then.

    Uses a running sum of daily status deltas to avoid exploding each report into one row
    per day.
    """
    deltas = materialize(_daily_status_deltas(records), "status-moves")
    status_window = Window.partitionBy("statusid").orderBy("day")
    running_totals = deltas.select(
        "statusid",
        "day",
        F.sum("change").over(status_window).alias("reports"),
        F.date_sub(F.lead("day").over(status_window), 1).alias("until"),
    )
    end_date = F.coalesce("until", deltas.agg(F.max("day")).scalar())
    return (
        running_totals.filter(F.col("reports") > 0)
        .withColumn("until", end_date)
        .select(
            F.explode(F.sequence("day", "until")).alias("as_of"), "statusid", "reports"
        )
    )


def _daily_status_deltas(records: DataFrame) -> DataFrame:
    """Return net ``change`` per status and day. Each report's window has at most one row a day."""
    statuses = _select_statuses(records).withColumn(
        "day", F.col("received_at").cast("date")
    )
    report_window = Window.partitionBy("dr_no").orderBy("day")
    # A late-arriving record must not override a newer version received on an earlier day.
    daily_statuses = latest_per_key(statuses, ["dr_no", "day"], ["record_id"]).select(
        "dr_no",
        "day",
        F.max_by("statusid", "record_id").over(report_window).alias("enters"),
    )
    return (
        daily_statuses.withColumn("leaves", F.lag("enters").over(report_window))
        .unpivot("day", ["enters", "leaves"], "move", "statusid")
        .filter(F.col("statusid").isNotNull())
        .groupBy("day", "statusid")
        .agg(F.sum(F.when(F.col("move") == "enters", 1).otherwise(-1)).alias("change"))
    )


def _select_statuses(records: DataFrame) -> DataFrame:
    status = or_unknown(F.col("status")).alias("statusid")
    return records.select("dr_no", "record_id", "received_at", status)


def find_stale_links(records: DataFrame, links: DataFrame) -> DataFrame:
    """Find offence links that remain after a load but are not in the report's latest record."""
    loaded_links = (
        union_all([unpivot_offences(records, "record_id"), links])
        .groupBy("dr_no", "crmcd")
        .agg(
            F.some(F.col("record_id").isNull()).alias("was_stored"),
            F.max("record_id").alias("last_record_id"),
        )
    )
    latest_ids = records.groupBy("dr_no").agg(F.max("record_id").alias("latest"))
    is_current = F.col("last_record_id").eqNullSafe(F.col("latest"))
    return loaded_links.join(latest_ids, "dr_no").filter(~is_current).drop("latest")
