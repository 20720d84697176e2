"""Sets of days encoded as a month and a bitmask, where bit 0 is the first day of the month.

This encoding counts distinct days without a distinct aggregate. `bit_or` merges masks before the shuffle,
and each key needs only one integer per month regardless of its row count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    date_add,
    datediff,
    dayofmonth,
    greatest,
    least,
    length,
    lit,
    trunc,
    when,
)

from watchmart.functions.columns import ColumnOrName, as_column

FIRST_DAY_MASK = 1


def truncate_to_month(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def to_day_mask(day: ColumnOrName) -> Column:
    """Return a mask with only this day's bit set, or 0 if the day is null."""
    return coalesce(_bit_mask(dayofmonth(day) - 1), lit(0))


def day_count(mask: ColumnOrName) -> Column:
    return bit_count(mask)


def first_day(month: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the earliest date in the mask, or null if the mask is empty."""
    mask = as_column(mask)
    return last_day(month, mask.bitwiseAND(-mask))


def last_day(month: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the latest date in the mask, or null if the mask is empty."""
    return when(as_column(mask) > 0, date_add(month, length(F.bin(mask)) - 1))


def days_before(month: ColumnOrName, mask: ColumnOrName, cutoff_date: date) -> Column:
    """Restrict the mask to days strictly before `cutoff_date`."""
    days_to_keep = least(greatest(datediff(lit(cutoff_date), month), lit(0)), lit(31))
    return as_column(mask).bitwiseAND(_bit_mask(days_to_keep) - 1)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
