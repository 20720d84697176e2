"""Peak concurrency of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from watchmart.functions.periods import to_utc_date

_SECONDS_PER_DAY = 86_400


def daily_peaks(
    intervals: DataFrame, start_col: str, end_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `peak` concurrency per UTC `day` and group, and the first second it is reached as `peak_at`.

    Intervals are half-open, [start, end), at one-second resolution. Each emits a +1 and a -1 delta regardless of its
    length. Deltas are netted per second and accumulated within each day, and daily net deltas carry over to the next
    day. A window partition thus holds at most a day's seconds, or one row per day, however many intervals overlap.
    """
    start_second = unix_seconds(start_col)
    end_second = unix_seconds(end_col)
    deltas = explode(create_map(start_second, lit(1), end_second, lit(-1))).alias(
        "_second", "_step"
    )
    net_deltas = (
        intervals.filter(start_second < end_second)
        .select(*group_cols, deltas)
        .groupBy(*group_cols, "_second")
        .agg(F.sum("_step").alias("_step"))
    )
    running_sum = F.sum("_step").over(
        Window.partitionBy(*group_cols, "_day").orderBy("_second")
    )
    intraday = net_deltas.withColumn(
        "_day", floor(col("_second") / _SECONDS_PER_DAY)
    ).withColumn("_rise", running_sum)
    daily = intraday.groupBy(*group_cols, "_day").agg(
        F.sum("_step").alias("_net"),
        F.min("_second").alias("_first"),
        F.max(_peak_sort_key(col("_rise"), col("_second"))).alias("_top"),
    )

    day_window = Window.partitionBy(*group_cols).orderBy("_day")
    daily = daily.withColumns(
        {
            "_closing": F.sum("_net").over(day_window),
            "_next": lead("_day").over(day_window),
        }
    )
    # Forward-fill days without deltas with the previous closing count.
    last_fill_day = when(col("_closing") > 0, col("_next") - 1).otherwise(col("_day"))
    filled = daily.withColumn("_shown", explode(sequence("_day", last_fill_day)))
    day_start = col("_shown") * _SECONDS_PER_DAY
    opening_count = col("_closing") - col("_net")
    intraday_peak = _peak_sort_key(
        opening_count + col("_top.open"), -col("_top.earliness")
    )
    peak = when(
        col("_shown") > col("_day"), _peak_sort_key(col("_closing"), day_start)
    ).otherwise(
        greatest(
            intraday_peak,
            when(col("_first") > day_start, _peak_sort_key(opening_count, day_start)),
        )
    )
    peaks = filled.select(
        *group_cols,
        peak["open"].alias("peak"),
        timestamp_seconds(-peak["earliness"]).alias("peak_at"),
    )
    return peaks.filter("peak > 0").select(
        to_utc_date("peak_at").alias("day"), *group_cols, "peak", "peak_at"
    )


def _peak_sort_key(concurrency: Column, second: Column) -> Column:
    """Build a sort key whose maximum is the highest concurrency, with ties broken by the earliest second."""
    return struct(concurrency.alias("open"), (-second).alias("earliness"))
