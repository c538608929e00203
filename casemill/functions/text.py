"""Whitespace normalization, CSV field parsing and column header formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_OTHER_WHITE_SPACE = r"[\t-\r\xA0]"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
NON_ALPHANUMERIC_PATTERN = r"[^A-Za-z0-9]+"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def tidy(text: Column) -> Column:
    """Replace no-break spaces with spaces, trim, then collapse whitespace runs to one space.

    Only spaces are trimmed, so a leading tab becomes a leading space. Most values only need
    trimming, and checking for that is cheaper than always running the replacement.
    """
    trimmed = F.trim(F.replace(text, F.lit(_NO_BREAK_SPACE), F.lit(" ")))
    needs_cleanup = text.contains("  ") | text.rlike(_OTHER_WHITE_SPACE)
    return F.when(needs_cleanup, F.regexp_replace(trimmed, r"\s+", " ")).otherwise(
        F.trim(text)
    )


def split_csv_line(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into a variable-length array of fields, keeping empty fields as ``''``.

    A double-quoted field may contain the separator, and escapes a quote by doubling it.
    """
    if not separator or '"' in separator:
        raise ValueError(f"unusable CSV separator: {separator!r}")
    sep_pattern = re.escape(separator)
    unquoted_pattern = f"[^{sep_pattern}]*" if len(separator) == 1 else "(?s:.*?)"
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(f"({_QUOTED_FIELD_PATTERN}|{unquoted_pattern}){sep_pattern}"),
        1,
    )
    parsed_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, sep_pattern)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def underscored(heading: Column) -> Column:
    """Convert a header to the feed's snake_case format: ``Part 1-2`` becomes ``part_1_2``."""
    return F.lower(
        F.btrim(F.regexp_replace(heading, NON_ALPHANUMERIC_PATTERN, "_"), F.lit("_"))
    )


def hyphenate_header(heading: Column) -> Column:
    """Convert a header to the Parquet export's format: ``Part 1-2`` becomes ``Part-1-2``."""
    return F.translate(heading, " ", "-")
