"""Strict parsers for string columns: values that do not match the expected format become null.

Spark's built-in casts also accept partial dates, time zone names, exponents and padding, which would turn malformed
values into plausible ones. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, current_timezone, lit, when

_DATE = r"^\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_END = r"\z"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT")

WHITE_SPACE = " \t\r\n\f\v"


def iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date."""
    return when(text.rlike(_DATE + _END), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with microsecond precision. Values without an offset are treated as UTC."""
    # Appending a time zone to every row triples the cost of the cast, so skip it when the session is in UTC.
    is_unambiguous = current_timezone().isin(*_UTC_NAMES) | text.rlike(_OFFSET + _END)
    normalized = when(is_unambiguous, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(f"{_DATE_AND_TIME}{_OFFSET}?{_END}"),
        normalized.try_cast("timestamp"),
    )


def plain_decimal(text: Column) -> Column:
    """Parse a decimal number with no exponent or thousands separators as a double."""
    return when(
        text.rlike(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)" + _END), text.try_cast("double")
    )


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point."""
    return when(text.rlike(r"^[+-]?\d+" + _END), text.try_cast("bigint"))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))
