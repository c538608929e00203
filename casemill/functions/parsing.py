"""Parse numbers and dates from untrusted text.

Every parser returns null for malformed input, regardless of the session's ANSI mode, time zone or
parser policy. Each cast is guarded by a regex check, because a failed ``try_cast`` incurs the cost
of a Java exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Date format used by the feed: MM/dd/yyyy hh:mm:ss a.
_FEED_DATE_PATTERN = (
    r"^\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)

_LONG_LIMIT = 2.0**63


def parse_long(text: Column) -> Column:
    """Parse an integer, ignoring padding and truncating any fraction, so ``' 510.9'`` is 510.

    The value is never cast to a double, which preserves full 64-bit precision.
    """
    is_integer = text.rlike(rf"^\s*+{_INTEGER_PATTERN}(?:\.\d*+)?\s*+\z")
    return F.when(is_integer, F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity``, ignoring padding."""
    is_number = text.rlike(rf"^\s*+(?:{_DECIMAL_PATTERN}|NaN|[+-]?Infinity)\s*+\z")
    return F.when(is_number, text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Read the day of a timestamp such as ``03/01/2020 12:00:00 AM``; near misses are null."""
    month = F.substring(text, 1, 2)
    day = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    return F.when(
        text.rlike(_FEED_DATE_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a floating-point number toward zero, returning null for NaN or 64-bit overflow."""
    return F.when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("bigint")
    )


def is_plain_long(text: Column) -> Column:
    """Return whether the text is a 64-bit integer with no padding or fractional part."""
    return F.when(
        text.rlike(rf"^{_INTEGER_PATTERN}\z"), text.try_cast("bigint")
    ).isNotNull()


def is_plain_number(text: Column) -> Column:
    """Return whether the text is an unpadded number in decimal or scientific notation."""
    return text.rlike(rf"^{_DECIMAL_PATTERN}\z")


def parse_integer_part(text: Column) -> Column:
    """Parse the integer part of decimal or scientific notation; 64-bit overflow gives null."""
    has_exponent = text.rlike("[eE]")
    return F.when(has_exponent, truncate_to_long(parse_double(text))).otherwise(
        parse_long(text)
    )
