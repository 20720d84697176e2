"""Integer series and date spines, generated on the executors."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmart.functions.periods import (
    add_periods,
    count_period_boundaries,
    instant,
    to_utc_date,
)
from watchmart.operators.literals import evaluate_constant

_WHOLE_DAY_PARTS = ("day", "week", "month", "quarter", "year")


def generate_series(spark: SparkSession, count: int) -> DataFrame:
    """Generate the integers from 1 to `count` in a `generated_number` column."""
    if count < 1:
        raise ValueError("a series needs at least one number")
    return spark.range(1, count + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, part: str, start: date, end: date, inclusive: bool = False
) -> DataFrame:
    """Generate one row per period from `start` up to `end` in a `date_<part>` column.

    The column holds dates if `start` is a date and the periods are whole days, otherwise timestamps.
    """
    start_ts, end_ts = instant(start), instant(end)
    num_boundaries = evaluate_constant(
        spark, count_period_boundaries(start_ts, end_ts, part)
    )
    ts = add_periods(start_ts, part, col("generated_number") - 1)
    spine_df = generate_series(spark, max(num_boundaries, 0) + 1).filter(
        ts <= end_ts if inclusive else ts < end_ts
    )
    as_dates = part in _WHOLE_DAY_PARTS and not isinstance(start, datetime)
    return spine_df.select((to_utc_date(ts) if as_dates else ts).alias(f"date_{part}"))
