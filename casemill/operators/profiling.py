"""Column profiling for raw string data. Each profile is computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.parsing import is_plain_long, is_plain_number
from casemill.functions.text import is_blank
from casemill.model.records import Field, FieldType, get_field_names
from casemill.operators.cleaning import parse_as


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count each string column's non-null and distinct values, and infer its type.

    Values are pre-aggregated before the shuffle, and each distinct value is type-checked once.
    """
    value = F.col("value")
    value_counts = (
        _unpivot_columns(raw_df, raw_df.columns)
        .groupBy("index", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    inferred_type = (
        F.when(F.count(value) == 0, "string")
        .when(F.every(value.isNull() | is_plain_long(value)), "bigint")
        .when(F.every(is_plain_number(value)), "double")
        .otherwise("string")
    )
    profile = value_counts.groupBy("index").agg(
        F.sum("rows").alias("records"),
        _count_rows_where(value.isNotNull()).alias("non_null"),
        F.count(value).alias("distinct_values"),
        inferred_type.alias("inferred_type"),
    )
    return profile.select(
        F.lit(raw_df.columns)[F.col("index")].alias("column_name"),
        (F.col("index") + 1).alias("position"),
        *profile.columns[1:],
    )


def profile_cleaning_loss(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count, per field, the values that cleaning would normalize or replace with a default."""
    value = F.col("value")

    def has_type(field_type: FieldType) -> Column:
        return F.col("index").isin(
            [i for i, field in enumerate(fields) if field.kind is field_type]
        )

    is_unparseable = F.lit(False)
    for field_type in (FieldType.INTEGER, FieldType.DOUBLE, FieldType.DATE):
        is_unparseable |= has_type(field_type) & parse_as(field_type, value).isNull()

    names = get_field_names(fields)
    profile = (
        _unpivot_columns(raw_df, names)
        .groupBy("index")
        .agg(
            F.sum("rows").alias("records"),
            _count_rows_where(value.isNull()).alias("nulls"),
            _count_rows_where(value.isNotNull() & is_blank(value)).alias("blanks"),
            _count_rows_where(is_unparseable & ~is_blank(value)).alias("unreadable"),
            _count_rows_where(
                has_type(FieldType.TEXT) & (parse_as(FieldType.TEXT, value) != value)
            ).alias("tidied"),
        )
    )
    return profile.select(
        F.lit(names)[F.col("index")].alias("field"), *profile.columns[1:]
    )


def _unpivot_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count row per column to profile empty tables."""
    unpivoted = raw_df.select(
        F.posexplode(F.array(*columns)).alias("index", "value"), F.lit(1).alias("rows")
    )
    placeholders = raw_df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("index"), F.lit(0).alias("rows")
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))
