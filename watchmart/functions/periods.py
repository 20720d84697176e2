"""Calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from calendar import SUNDAY, THURSDAY
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)
from pyspark.sql.types import DateType

from watchmart.functions.columns import ColumnOrName

MICROS_PER_PERIOD = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}

_EPOCH = date(1970, 1, 1)
_EPOCH_WEEKDAY = THURSDAY


def instant(moment: date | datetime | None) -> Column:
    """Build a timestamp literal. Dates map to midnight, naive datetimes to UTC, and None to the current timestamp."""
    if moment is None:
        return current_timestamp()
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def to_utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * 86_400)


def as_timestamp(df: DataFrame, column: str) -> Column:
    """Return a date or timestamp column as a timestamp."""
    return (
        start_of_day(column)
        if isinstance(df.schema[column].dataType, DateType)
        else col(column)
    )


def period_number(moment: ColumnOrName, unit: str, week_start: int = SUNDAY) -> Column:
    """Return the sequential index of the period containing a timestamp."""
    if unit in MONTHS_PER_PERIOD:
        day = to_utc_date(moment)
        months = (year(day) - _EPOCH.year) * 12 + month(day) - 1
        return _floor_divide(months.cast("long"), MONTHS_PER_PERIOD[unit])
    return _floor_divide(
        unix_micros(moment) - _period_origin_micros(unit, week_start),
        _period_length_micros(unit),
    )


def period_start(moment: ColumnOrName, unit: str, week_start: int = SUNDAY) -> Column:
    """Truncate a timestamp to the start of its period."""
    return _period_start_from_number(
        period_number(moment, unit, week_start), unit, week_start
    )


def period_last_day(
    moment: ColumnOrName, unit: str, week_start: int = SUNDAY
) -> Column:
    """Return the last date of the period containing a timestamp."""
    next_start = _period_start_from_number(
        period_number(moment, unit, week_start) + 1, unit, week_start
    )
    return to_utc_date(add_periods(next_start, "microsecond", -1))


def add_periods(moment: ColumnOrName, unit: str, count: Column | int) -> Column:
    """Add whole periods to a timestamp, clamping to month end if the day does not exist in the target month."""
    if unit in MONTHS_PER_PERIOD:
        day = to_utc_date(moment)
        months = (lit(count) * MONTHS_PER_PERIOD[unit]).cast("int")
        return add_periods(moment, "day", datediff(add_months(day, months), day))
    return timestamp_micros(
        unix_micros(moment) + lit(count).cast("long") * _period_length_micros(unit)
    )


def count_period_boundaries(
    start: ColumnOrName, end: ColumnOrName, unit: str, week_start: int = SUNDAY
) -> Column:
    """Count the period boundaries between two timestamps. For example, 23:59 to 00:01 counts as one day."""
    return period_number(end, unit, week_start) - period_number(start, unit, week_start)


def _period_start_from_number(number: Column, unit: str, week_start: int) -> Column:
    if unit in MONTHS_PER_PERIOD:
        return start_of_day(
            add_months(lit(_EPOCH), (number * MONTHS_PER_PERIOD[unit]).cast("int"))
        )
    return timestamp_micros(
        number * _period_length_micros(unit) + _period_origin_micros(unit, week_start)
    )


def _period_length_micros(unit: str) -> int:
    if unit not in MICROS_PER_PERIOD:
        raise ValueError(
            f"unknown period {unit!r}; choose from {[*MICROS_PER_PERIOD, *MONTHS_PER_PERIOD]}"
        )
    return MICROS_PER_PERIOD[unit]


def _period_origin_micros(unit: str, week_start: int) -> int:
    return (
        (week_start - _EPOCH_WEEKDAY) * MICROS_PER_PERIOD["day"]
        if unit == "week"
        else 0
    )


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
