"""Read-only data quality checks for the warehouse and for batches before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.calendar import is_valid_time
from casemill.functions.geo import has_missing_coordinates, has_coordinates_in_range
from casemill.functions.parsing import parse_date
from casemill.functions.reports import or_unknown
from casemill.functions.text import tidy
from casemill.model.records import OFFENCE_SLOTS
from casemill.model.star import (
    CRIMES,
    DIMENSIONS,
    LINKS,
    REPORT_DIMENSIONS,
    REPORTS,
    Dimension,
)
from casemill.operators.integrity import find_orphan_keys
from casemill.operators.merge import union_all
from casemill.sources.warehouse import TableSource

_PROBLEM_NAMES = {
    "areas": "area",
    "status": "status",
    "crimes": "crime",
    "weapons": "weapon",
}


def find_missing_batch_keys(records: DataFrame, warehouse: TableSource) -> DataFrame:
    """Return the foreign keys in cleaned records that have no parent row, including a null status.

    One scan extracts the keys for all five parent tables, and one aggregation compares them with
    the stored keys.
    """
    has_offence = F.greatest(*(F.col(slot) != 0 for slot in OFFENCE_SLOTS))
    foreign_keys = [
        *(
            (dimension, dimension.fields[0], F.lit(True))
            for dimension in REPORT_DIMENSIONS
        ),
        *((CRIMES, slot, F.col(slot) != 0) for slot in OFFENCE_SLOTS),
        (REPORTS, "dr_no", has_offence),
    ]
    key_structs = (
        F.struct(
            F.lit(parent.name).alias("table_name"),
            _row_key(field),
            is_used.alias("is_used"),
        )
        for parent, field, is_used in foreign_keys
    )
    batch_keys = records.select(F.inline(F.array(*key_structs))).filter("is_used")
    stored_keys = (
        warehouse.read(parent).select(
            F.lit(parent.name).alias("table_name"), _row_key(parent.key[0])
        )
        for parent in (*DIMENSIONS, REPORTS)
    )
    is_missing = (F.count("is_used") == F.count("*")).alias("is_missing")
    checked_keys = (
        union_all([batch_keys, *stored_keys])
        .groupBy("table_name", "row_key")
        .agg(is_missing)
    )
    return checked_keys.filter("is_missing").drop("is_missing")


def find_integrity_violations(warehouse: TableSource) -> DataFrame:
    """Return orphan foreign keys and reports without an offence. Empty for a valid warehouse."""
    reports = warehouse.read(REPORTS)
    links = warehouse.read(LINKS)
    orphan_codes = (
        find_orphan_keys(
            _read_child_table(warehouse, dimension),
            warehouse.read(dimension),
            dimension.code,
        ).select(
            F.lit(_PROBLEM_NAMES[dimension.name]).alias("problem"),
            _row_key(dimension.code),
            "affected",
        )
        for dimension in DIMENSIONS
    )
    # A single shuffle on the report number finds the orphans on both sides.
    has_links = F.col("links") > 0
    unmatched = (
        union_all([reports.select("dr_no"), links])
        .groupBy("dr_no")
        .agg(
            F.count("crmcd").alias("links"),
            F.some(F.col("crmcd").isNull()).alias("has_report"),
        )
        .filter(has_links != F.col("has_report"))
        .select(
            F.when(has_links, "report").otherwise("no_offence").alias("problem"),
            _row_key("dr_no"),
            F.greatest("links", F.lit(1)).alias("affected"),
        )
    )
    return union_all([*orphan_codes, unmatched]).filter(F.col("row_key").isNotNull())


def count_member_usage(warehouse: TableSource) -> DataFrame:
    """Count the reports or links that reference each dimension code in use, as ``used_by``."""
    return union_all(
        _read_child_table(warehouse, dimension)
        .groupBy(dimension.code)
        .agg(F.count("*").alias("used_by"))
        .select(
            F.lit(dimension.name).alias("table_name"),
            _row_key(dimension.code),
            "used_by",
        )
        for dimension in DIMENSIONS
    )


def find_label_conflicts(records: DataFrame) -> DataFrame:
    """Return the codes with multiple labels in cleaned records. Null counts as a distinct label."""
    code_labels = (
        F.struct(
            F.lit(dimension.name).alias("table_name"),
            _row_key(dimension.fields[0]),
            F.col(dimension.fields[1]).alias("label"),
        )
        for dimension in DIMENSIONS
    )
    group_keys = ["table_name", "row_key"]
    return (
        records.select("record_id", F.inline(F.array(*code_labels)))
        .filter(F.col("row_key").isNotNull())
        .groupBy(*group_keys, "label")
        .agg(F.count("*").alias("uses"), F.max("record_id").alias("last_use"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.sum("uses").alias("records"),
            F.max_by("label", F.struct("uses", "last_use")).alias("commonest_label"),
            F.max_by("label", "last_use").alias("latest_label"),
        )
        .filter(F.col("variants") > 1)
    )


def find_implausible_values(reports: DataFrame) -> DataFrame:
    """Return one row per cleaned report and plausibility ``rule`` that it violates."""
    area = F.col("areaid")
    district = F.col("rptdistno")
    expected_area = F.call_function("div", district, F.lit(100))
    rules = {
        "no_date": F.col("dateocc").isNull() | F.col("daterptd").isNull(),
        "reported_early": F.col("daterptd") < F.col("dateocc"),
        "bad_time": ~is_valid_time(F.col("timeocc")),
        "no_position": has_missing_coordinates(),
        "bad_position": ~has_coordinates_in_range(),
        "wrong_district": (area > 0) & (district > 0) & (expected_area != area),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return reports.select("dr_no", F.explode(violations).alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def reconcile_export(export: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile a typed export with the stored reports, returning a ``verdict`` per report number.

    ``differing`` lists the columns in which any of a report's export rows differs. All rows match
    the stored value exactly when their min and max do, so only those two values are joined.
    """
    export_columns = {
        "areaid": F.coalesce("area", F.lit(0)),
        "dateocc": parse_date(F.col("date_occ")),
        "location": tidy(F.col("location")),
        "statusid": or_unknown(tidy(F.col("status"))),
        "timeocc": F.coalesce("time_occ", F.lit(0)),
    }
    # Wrap values in a struct so that min and max do not ignore nulls.
    min_max_aggs = (
        F.array(F.min(F.struct(name)), F.max(F.struct(name))).alias(f"{name}_range")
        for name in export_columns
    )
    summaries = (
        export.filter(F.col("dr_no").isNotNull())
        .withColumns(export_columns)
        .groupBy("dr_no")
        .agg(F.count("*").alias("export_rows"), *min_max_aggs)
    )
    stored = reports.select("dr_no", *export_columns, F.lit(True).alias("is_stored"))

    def flag_mismatch(name: str) -> Column:
        differs = F.col(f"{name}_range") != F.array_repeat(F.struct(name), 2)
        return F.when(F.col("is_stored") & differs, name)

    match_status = (
        F.when(F.col("is_stored").isNull(), "export_only")
        .when(F.col("export_rows").isNull(), "stored_only")
        .when(F.col("differing") == "", "same")
        .otherwise("differs")
    )
    return (
        summaries.join(stored, "dr_no", "full")
        .withColumn(
            "differing", F.concat_ws(",", *map(flag_mismatch, sorted(export_columns)))
        )
        .select("dr_no", match_status.alias("verdict"), "export_rows", "differing")
        .fillna({"export_rows": 0})
    )


def _read_child_table(warehouse: TableSource, dimension: Dimension) -> DataFrame:
    return warehouse.read(LINKS if dimension is CRIMES else REPORTS)


def _row_key(column: str) -> Column:
    return F.col(column).cast("string").alias("row_key")
