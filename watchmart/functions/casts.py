"""Strict string parsers that accept exactly one format and return null for anything else.

Spark's built-in casts are more lenient: they trim whitespace, parse `yes` as true, and parse a bare year or
time of day as a timestamp. In logs, such values indicate corruption and must not be accepted as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    transform,
    try_make_timestamp_ntz,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampType,
    VariantType,
)

from watchmart.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]+)?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2})"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd."""
    text = as_column(text)
    return when(
        _is_full_match(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"),
        text.try_cast("date"),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted as yyyy-M-d, with optional H:m:s, fractional seconds and offset (Z, +HH or -HH).

    Values without an offset are parsed as UTC, regardless of the session time zone.
    """
    text = as_column(text)
    with_timezone = (
        when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN), concat(text, lit("Z"))
        )
        .when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(_is_full_match(text, _DATE_PATTERN), concat(text, lit(" 00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def parse_date_from_filename(file_name: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits of a file name as yyyyMMdd."""
    digits_unless_year_zero = regexp_extract(file_name, "0000[0-9]{4}|([0-9]{8})", 1)
    # Building the date from integers is twice as fast as a format parser. No match yields 0, an invalid date.
    date_int = concat(lit("0"), digits_unless_year_zero).cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    return try_make_timestamp_ntz(year, month, day, *[lit(0)] * 3).cast("date")


def safe_cast(value: ColumnOrName, to: DataType) -> Column:
    """Cast a string, or each element of a string array, returning null for invalid values."""
    value = as_column(value)
    if isinstance(to, ArrayType):
        return transform(value, lambda element: safe_cast(element, to.elementType))
    if isinstance(to, IntegralType):
        return when(_is_full_match(value, "[+-]?[0-9]+"), value.try_cast(to))
    if isinstance(to, BooleanType):
        return when(_is_full_match(value, "(?i)true|false"), value.try_cast(to))
    if isinstance(to, DateType):
        return parse_date(value)
    if isinstance(to, TimestampType):
        return parse_timestamp(value)
    if isinstance(to, VariantType):
        return try_parse_json(value)
    return value.try_cast(to)


def strict_cast(value: ColumnOrName, to: DataType) -> Column:
    """Cast like `safe_cast`, but fail the job on the first invalid value."""
    value = as_column(value)
    if isinstance(to, ArrayType):
        return transform(value, lambda element: strict_cast(element, to.elementType))
    error_message = concat(lit(f"not a valid {to.simpleString()}: "), value)
    return when(
        value.isNotNull(), coalesce(safe_cast(value, to), raise_error(error_message))
    )
