"""Split cleaned records into star schema tables.

``extra_columns`` lists columns to pass through to the output, such as the feed position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.reports import or_unknown
from casemill.model.records import OFFENCE_SLOTS
from casemill.model.star import DIMENSIONS, LINKS, REPORT_FIELDS, REPORTS, Dimension
from casemill.plans.features import add_features


def to_dimension_rows(
    records: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select each record's code and labels for one dimension. Offences use the primary code."""
    columns = zip(dimension.fields, dimension.columns, strict=True)
    return records.select(
        *(F.col(field).alias(name) for field, name in columns), *extra_columns
    )


def to_report_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Map record fields to the report table's columns."""
    columns = (F.col(field).alias(name) for name, field in REPORT_FIELDS.items())
    return records.select(*columns, *extra_columns)


def to_report_versions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Build report rows for storage, replacing a missing status with the default."""
    return to_report_rows(records, *extra_columns).withColumn(
        "statusid", or_unknown(F.col("statusid"))
    )


def unpivot_offences(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot non-empty offence slots into (``dr_no``, ``crmcd``) rows, keeping duplicates."""
    offences = records.select(
        "dr_no", F.explode(F.array(*OFFENCE_SLOTS)).alias("crmcd"), *extra_columns
    )
    return offences.filter(F.col("crmcd") != 0)


def split_star(records: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct rows of all six tables, keyed by table name.

    Deduplication compares all columns, so a key with two different versions appears twice.
    """
    tables = {
        dimension.name: to_dimension_rows(records, dimension).distinct()
        for dimension in DIMENSIONS
    }
    tables[REPORTS.name] = add_features(to_report_rows(records).distinct())
    tables[LINKS.name] = unpivot_offences(records).distinct()
    return tables
