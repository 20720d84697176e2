"""Idempotent loads that overwrite whole partitions of a time-partitioned table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.types import DateType

from watchmart.functions.periods import add_periods, instant, period_start, to_utc_date
from watchmart.operators.literals import evaluate_constant, collect_values
from watchmart.operators.series import date_spine
from watchmart.sinks.partitioned import (
    PartitionedTable,
    partition_start,
    time_partition,
)
from watchmart.workspace import run_in_parallel


def load_since_watermark(
    target: PartitionedTable, source: DataFrame, time_column: str
) -> None:
    """Reload from the target's latest, possibly incomplete, partition onward. An empty target gets a full load.

    Earlier partitions are neither read nor modified, so late-arriving rows for them are skipped, as are rows with a
    null `time_column`.
    """
    grain = _get_partition_grain(target)
    watermark = target.newest_partition()
    if watermark is None:
        target.replace_present(source.filter(col(time_column).isNotNull()))
    else:
        start = partition_start(
            lit(watermark).cast(target.partitioning.data_type), grain
        )
        # Later partitions are new, but the watermark partition must be overwritten even if it has no source rows left.
        target.replace_present(
            filter_time_range(source, time_column, start), also=[watermark]
        )


def load_time_batches(
    target: PartitionedTable,
    source: DataFrame,
    time_column: str,
    transform: Callable[[DataFrame], DataFrame],
    start_date: date,
    end_date: date,
    batch_size: str = "day",
) -> None:
    """Backfill the periods covering `start_date` through `end_date`, each from its own source rows only.

    Periods are transformed and committed independently, in parallel. Each overwrites its partition, or clears it if it
    has no rows, so periods can be replayed in any order. A failed period keeps its existing rows and does not stop the
    others; its error is raised after all periods finish.
    """
    if batch_size != _get_partition_grain(target):
        raise ValueError(
            f"batches of one {batch_size} do not fit partitions of one {_get_partition_grain(target)}"
        )
    first_period_start = evaluate_constant(
        target.spark, period_start(instant(start_date), batch_size)
    )
    periods = date_spine(
        target.spark, batch_size, first_period_start, end_date, inclusive=True
    ).toDF("start")
    partitions = periods.select(time_partition(col("start"), batch_size))

    def load_period(period: tuple[datetime, object]) -> None:
        start, partition = instant(period[0]), period[1]
        batch = filter_time_range(
            source, time_column, start, add_periods(start, batch_size, 1)
        )
        target.replace_partition(partition, transform(batch))

    run_in_parallel(
        target.spark,
        load_period,
        zip(sorted(collect_values(periods)), sorted(collect_values(partitions))),
    )


def filter_time_range(
    df: DataFrame, time_column: str, start: Column, end: Column | None = None
) -> DataFrame:
    """Filter rows to the half-open range [`start`, `end`). Date values are treated as midnight.

    The bounds are converted instead of the column to preserve partition pruning and file skipping.
    """

    def convert_bound(timestamp: Column) -> Column:
        if not isinstance(df.schema[time_column].dataType, DateType):
            return timestamp
        return date_add(to_utc_date(add_periods(timestamp, "microsecond", -1)), 1)

    filtered = df.filter(col(time_column) >= convert_bound(start))
    return (
        filtered
        if end is None
        else filtered.filter(col(time_column) < convert_bound(end))
    )


def _get_partition_grain(target: PartitionedTable) -> str:
    if target.partitioning.grain is None:
        raise ValueError(f"{target.folder} is not partitioned by time")
    return target.partitioning.grain
