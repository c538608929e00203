"""Column casting, null filling and normalization. Each operator is one row-preserving projection."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from casemill.functions.evaluation import isolate_codegen
from casemill.functions.parsing import (
    parse_date,
    parse_double,
    parse_long,
    truncate_to_long,
)
from casemill.functions.text import NON_ALPHANUMERIC_PATTERN, tidy
from casemill.model.records import WIRE_FIELDS, Field, FieldType

COORDINATES = ("lat", "lon")

_PARSERS = {
    FieldType.INTEGER: parse_long,
    FieldType.DOUBLE: parse_double,
    FieldType.DATE: parse_date,
    FieldType.TEXT: tidy,
}


def parse_as(field_type: FieldType, text: Column) -> Column:
    """Parse a string column as ``field_type``, returning null for missing or invalid values."""
    return _PARSERS[field_type](text)


def clean_records(
    raw_df: DataFrame, fields: Iterable[Field] = WIRE_FIELDS
) -> DataFrame:
    """Parse each field's raw string, falling back to its default. Other columns are unchanged."""
    return raw_df.withColumns(
        {field.name: _build_cleaning_expr(field) for field in fields}
    )


def coerce_longs(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as longs, truncating decimals. Unparseable values become 0."""
    return clean_records(
        raw_df, (Field(name, FieldType.INTEGER, 0) for name in columns)
    )


def coerce_doubles(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles. Unparseable values become 0.0."""
    return clean_records(
        raw_df, (Field(name, FieldType.DOUBLE, 0.0) for name in columns)
    )


def parse_dates(
    raw_df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Parse string columns as dates, using the wire format or a Spark datetime pattern."""
    if pattern is None:
        return clean_records(raw_df, (Field(name, FieldType.DATE) for name in columns))
    return raw_df.withColumns(
        {name: F.try_to_date(_quoted_col(name), pattern) for name in columns}
    )


def fill_text_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls in string columns with per-column defaults. Empty strings are preserved."""
    return df.withColumns(
        {
            name: F.coalesce(_quoted_col(name), F.lit(default))
            for name, default in defaults.items()
        }
    )


def normalize_whitespace(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalize whitespace in string columns."""
    return clean_records(df, (Field(name, FieldType.TEXT) for name in columns))


def fill_by_type(df: DataFrame, exclude: Collection[str] = COORDINATES) -> DataFrame:
    """Replace null and NaN with zero in every numeric column not in ``exclude``."""
    numeric_cols = _columns_of_type(df, (NumericType,), exclude)
    return df.fillna(0, subset=[_quote_identifier(name) for name in numeric_cols])


def floats_to_longs(df: DataFrame, exclude: Collection[str] = COORDINATES) -> DataFrame:
    """Truncate floating-point columns not in ``exclude`` to longs, using 0 if null or invalid."""
    float_cols = _columns_of_type(df, (FloatType, DoubleType), exclude)
    return df.withColumns(
        {
            name: F.coalesce(truncate_to_long(_quoted_col(name)), F.lit(0))
            for name in float_cols
        }
    )


def underscore_columns(df: DataFrame) -> DataFrame:
    """Rename the columns to the feed's snake_case style: ``Part 1-2`` becomes ``part_1_2``."""
    names = (
        re.sub(NON_ALPHANUMERIC_PATTERN, "_", name).strip("_").lower()
        for name in df.columns
    )
    return df.toDF(*names)


def hyphenate_columns(df: DataFrame) -> DataFrame:
    """Rename the columns to the Parquet export's style: ``Part 1-2`` becomes ``Part-1-2``."""
    return df.toDF(*(name.replace(" ", "-") for name in df.columns))


@cache
def _build_cleaning_expr(field: Field) -> Column:
    """Build a field's cleaning expression. Cached, as a record takes thousands of JVM calls."""
    value = parse_as(field.kind, _quoted_col(field.name))
    if field.default is not None:
        value = F.coalesce(value, F.lit(field.default))
    return isolate_codegen(value) if field.kind is FieldType.TEXT else value


def _columns_of_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Collection[str]
) -> list[str]:
    return [
        column.name
        for column in df.schema
        if isinstance(column.dataType, types) and column.name not in exclude
    ]


def _quoted_col(name: str) -> Column:
    return F.col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    """Quote a column name so that Spark does not treat dots in headers as struct field access."""
    return "`" + name.replace("`", "``") + "`"
