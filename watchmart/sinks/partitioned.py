"""Parquet tables with Hive-style (`column=value`) partitions that can be read and overwritten individually."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    raise_error,
    spark_partition_id,
    to_date,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, LongType, StringType, StructType

from watchmart import folders
from watchmart.functions.periods import (
    add_periods,
    as_timestamp,
    start_of_day,
    period_number,
    period_start,
    to_utc_date,
)
from watchmart.operators.literals import collect_values
from watchmart.sinks.stored import isolated_staging_options
from watchmart.workspace import run_in_parallel, materialize, scratch_scope

TIME_GRAINS = ("hour", "day", "month", "year")
OUT_OF_RANGE = "outside"

# Spark's folder name for the null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column, how it is derived from `source` and, for time partitions, the grain."""

    column: str
    data_type: DataType
    value: Callable[[DataFrame], Column]
    source: str | None
    grain: str | None = None

    def assign(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, self.value(rows))


def time_partition(timestamp: Column, grain: str) -> Column:
    """Return a timestamp's partition value: the period start date, or a yyyyMMddHH integer for hourly grain."""
    if grain != "hour":
        return to_utc_date(period_start(timestamp, grain))
    day = to_utc_date(timestamp)
    date_key = year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
    return date_key * 100 + pmod(period_number(timestamp, "hour"), lit(24))


def partition_start(partition: Column, grain: str) -> Column:
    """Return the start timestamp of a time partition."""
    if grain != "hour":
        return start_of_day(partition)
    day = to_date(floor(partition / 100).cast("string"), "yyyyMMdd")
    return add_periods(start_of_day(day), "hour", pmod(partition, lit(100)))


def by_time(
    source: str | None, grain: str = "day", column: str | None = None
) -> Partitioning:
    """Partition by a date or timestamp column at the given grain, or by load time if `source` is None."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"a time grain is one of {TIME_GRAINS}, not {grain!r}")

    def partition_expr(rows: DataFrame) -> Column:
        return time_partition(
            as_timestamp(rows, source) if source else current_timestamp(), grain
        )

    data_type = LongType() if grain == "hour" else DateType()
    return Partitioning(
        column or f"{source or 'load'}_{grain}",
        data_type,
        partition_expr,
        source,
        grain,
    )


def by_day(column: str) -> Partitioning:
    """Partition directly by an existing date column."""
    return Partitioning(column, DateType(), lambda _rows: col(column), column, "day")


def by_value(column: str, data_type: DataType) -> Partitioning:
    """Partition by a low-cardinality column."""
    return Partitioning(column, data_type, lambda _rows: col(column), column)


def by_range(source: str, start: int, end: int, step: int) -> Partitioning:
    """Partition integers in [`start`, `end`) into ranges of width `step`, labeled by their lower bound.

    Values outside that interval go to the `OUT_OF_RANGE` partition.
    """
    if step < 1 or start >= end:
        raise ValueError("a range needs a positive step, and a start below its end")

    def partition_expr(_rows: DataFrame) -> Column:
        value = col(source)
        lower_bound = (value - pmod(value - start, lit(step))).cast("string")
        return when((value < start) | (value >= end), OUT_OF_RANGE).otherwise(
            lower_bound
        )

    return Partitioning(f"{source}_range", StringType(), partition_expr, source)


class PartitionedTable:
    """A partitioned Parquet table with a single writer.

    Large partitions are written by multiple tasks. With `cluster_by`, files hold sorted, contiguous ranges of
    those columns, so filters on them can skip most files using min/max statistics. An explicit `schema` must include
    the partition column, and avoids schema inference.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning,
        cluster_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.partitioning = partitioning
        self.column = partitioning.column
        self.cluster_by = tuple(cluster_by)
        self._schema = schema

    def exists(self) -> bool:
        return bool(self._partition_folders())

    def newest_partition(self) -> str | None:
        """Return the latest non-empty time partition, formatted as in its folder name, without reading earlier ones."""
        paths = self._partition_folders()
        paths.pop(_NULL_PARTITION, None)
        newest_first = sorted(paths, reverse=True)
        return next(
            (
                value
                for value in newest_first
                if not self.spark.read.parquet(paths[value]).isEmpty()
            ),
            None,
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values, formatted as in folder names. `rows` must have the partition column."""
        return collect_values(rows.select(self._label()).distinct())

    def is_among(self, partitions: Sequence[object]) -> Column:
        return self._label().isin(sorted(_format_partition_values(partitions)))

    def read(self) -> DataFrame:
        """Read the whole table. Filters on the partition column use partition pruning."""
        if self._schema is None:
            data_schema = (
                self.spark.read.parquet(self.folder, mergeSchema=True)
                .drop(self.column)
                .schema
            )
            self._schema = data_schema.add(self.column, self.partitioning.data_type)
        return self.spark.read.schema(self._schema).parquet(self.folder)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Fails if the folder contains anything that is not part of the table."""
        folders.validate_folder_contents(self.spark, self.folder, f"{self.column}=*")
        self._write(self.partitioning.assign(rows), "overwrite")

    def append(self, rows: DataFrame) -> None:
        self._write(self.partitioning.assign(rows), "append")

    def replace_present(self, batch: DataFrame, also: Sequence[object] = ()) -> None:
        """Overwrite the partitions present in the batch, including the null partition. This is idempotent.

        Partitions listed in `also` are truncated if the batch has no rows for them.
        """
        self.restate(self.partitioning.assign(batch), also)

    def replace_partition(self, partition: object, batch: DataFrame) -> None:
        """Overwrite one partition, failing if any row belongs to another.

        Different partitions can be overwritten concurrently.
        """
        error_message = concat(
            lit(f"the batch for {self.column}={partition} has a row for "),
            self._label(),
        )
        partition_check = when(self.is_among([partition]), True).otherwise(
            raise_error(error_message)
        )
        self.restate(
            self.partitioning.assign(batch).filter(partition_check), [partition]
        )

    @scratch_scope()
    def replace_listed(self, batch: DataFrame, partitions: Sequence[object]) -> None:
        """Overwrite the listed partitions, truncating any missing from the batch, and append the remaining rows."""
        rows = materialize(self.partitioning.assign(batch), "batch")
        self.restate(rows.filter(self.is_among(partitions)), partitions)
        self._write(rows.filter(~self.is_among(partitions)), "append")

    def restate(self, rows: DataFrame, also: Sequence[object] = ()) -> None:
        """Like `replace_present`, for rows that already have the partition column. They may be read from this table."""
        files_before = {
            folder: folders.list_child_names(self.spark, folder)
            for folder in map(self._folder_of, _format_partition_values(also))
        }
        self._write(rows, "overwrite", "dynamic")
        # Every write generates new file names, so unchanged names mean the partition received no rows.
        stale_paths = [
            path
            for path, names in files_before.items()
            if names and names == folders.list_child_names(self.spark, path)
        ]
        empty_df = rows.drop(self.column).limit(0)
        run_in_parallel(
            self.spark,
            lambda folder: empty_df.write.parquet(folder, mode="overwrite"),
            stale_paths,
        )

    def _label(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(_NULL_PARTITION))

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        if self.cluster_by:
            # Use the input partition ID as a tiebreaker so that a hot key can be spread across several tasks.
            repartitioned_df = rows.repartitionByRange(
                self.column, *self.cluster_by, spark_partition_id()
            )
            output_df = repartitioned_df.sortWithinPartitions(
                self.column, *self.cluster_by
            )
        else:
            output_df = rows.hint("rebalance", self.column)
        writer = output_df.write.options(
            partitionOverwriteMode=overwrite_mode, **isolated_staging_options()
        )
        writer.parquet(self.folder, mode=mode, partitionBy=self.column)
        self._schema = rows.schema

    def _folder_of(self, partition_value: str) -> str:
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return f"{self.folder}/{catalog_utils.getPartitionPathString(self.column, partition_value)}"

    def _partition_folders(self) -> dict[str, str]:
        prefix = f"{self.column}="
        names = folders.list_child_names(self.spark, self.folder, f"{prefix}*")
        return {
            unquote(name.removeprefix(prefix)): f"{self.folder}/{name}"
            for name in names
        }


def _format_partition_values(partitions: Sequence[object]) -> set[str]:
    """Format partition values as the strings used in folder names."""
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}
