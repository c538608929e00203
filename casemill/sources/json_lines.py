"""Parse JSON lines into flat records with string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casemill.functions.evaluation import pushdown_barrier
from casemill.functions.text import is_blank, underscored
from casemill.model.records import WIRE_FIELDS, Field, get_field_names
from casemill.operators.validation import Screened

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_VALUE_PREFIX = rf'(?:{_JSON_STRING}|[^":]++|:(?!\s*+-?\d))*+:\s*+'


def parse_json_records(
    lines: DataFrame, fields: Sequence[Field] = WIRE_FIELDS
) -> DataFrame:
    """Parse the JSON object in ``value`` into string columns and add a ``defect`` column.

    ``defect`` is null for a well-formed object. Otherwise it is ``blank`` or ``corrupt`` and all
    fields are null: malformed lines yield no partial results and never fail the job.
    """
    column_names = (*get_field_names(fields), _CORRUPT_RECORD_COLUMN)
    schema = StructType([StructField(name, StringType()) for name in column_names])
    line, parsed = F.col("value"), F.col("_parsed")
    quoted = _quote_numbers_if_fractional(line)
    is_object = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    defect = F.when(is_object, None).when(is_blank(line), "blank").otherwise("corrupt")
    return (
        lines.withColumn(
            "_parsed",
            pushdown_barrier(F.from_json(quoted, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumns({"_record": F.when(is_object, parsed), "defect": defect})
        .select(*lines.columns, "_record.*", "defect")
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def drop_corrupt_records(
    lines: DataFrame, fields: Sequence[Field] = WIRE_FIELDS
) -> Screened:
    """Split the input into parsed records and rejected lines, which retain their raw text."""
    parsed = parse_json_records(lines, fields)
    is_valid = F.col("defect").isNull()
    return Screened(
        accepted=parsed.filter(is_valid).drop("value", "defect"),
        rejected=parsed.filter(~is_valid).select(
            *lines.columns, F.col("defect").alias("reason")
        ),
    )


def with_normalised_keys(
    lines: DataFrame, fields: Sequence[Field] = WIRE_FIELDS
) -> DataFrame:
    """Return lines containing a valid JSON object, with keys normalised (``DR NO`` to ``dr_no``).

    If several keys normalise to the same name, the last value is used.
    """
    valid_lines = drop_corrupt_records(
        lines.withColumn("_line", F.col("value")), ()
    ).accepted
    entries = F.from_json(
        _quote_numbers_if_fractional(F.col("_line")), "map<string, string>"
    )
    reversed_keys = F.reverse(F.transform(F.map_keys("_entries"), underscored))

    def get_field_value(name: str) -> Column:
        position = F.array_position("_names", name).cast("int")
        return F.get(F.map_values("_entries"), F.size("_names") - position).alias(name)

    return (
        valid_lines.withColumn("_entries", pushdown_barrier(entries))
        .withColumn("_names", pushdown_barrier(reversed_keys))
        .withColumn(
            "value", F.to_json(F.struct(*map(get_field_value, get_field_names(fields))))
        )
        .select(*lines.columns)
    )


def _quote_numbers_if_fractional(line: Column) -> Column:
    """Quote a line's numeric values if any of them has a fractional part or an exponent.

    Spark parses such values as doubles, which would turn ``5005000002.0`` into ``5.005000002E9``.
    It would also drop the sign of ``-0``.
    """
    quoted = F.regexp_replace(
        line, rf"\G({_NUMBER_VALUE_PREFIX})({_JSON_NUMBER})", '$1"$2"'
    )
    return F.when(line.rlike(r":\s*+(?:-?\d++[.eE]|-0)"), quoted).otherwise(line)
