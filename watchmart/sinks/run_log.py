"""Per-run storage for idempotent writes: retrying a run overwrites its rows instead of duplicating them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from watchmart import folders
from watchmart.operators.joins import fits_broadcast
from watchmart.operators.unions import union_by_name
from watchmart.sinks.bucketed import get_bucket_count, read_bucketed, write_bucketed
from watchmart.sinks.stored import SUCCESS_MARKER_OPTIONS, is_complete

# Compact the log into one folder after this many runs, so that reads never have to list thousands of folders.
RUNS_PER_MERGE = 32


class RunLog:
    """A Parquet folder with one subfolder per numbered run. `through` is the last run number to read, inclusive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self._schema: StructType | None = None

    def write(self, run: int, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write a run's rows, overwriting any previous attempt, and read them back."""
        if later_runs := [number for number in self._numbers("run") if number > run]:
            raise ValueError(
                f"run {run} cannot be redone, because run {later_runs[-1]} in {self.folder} builds on it"
            )
        return self._store(df, self._location("run", run), bucket_by)

    def merge(
        self,
        through: int,
        compact_fn: Callable[[DataFrame], DataFrame],
        bucket_by: str | None = None,
        min_folders: int = 2,
    ) -> None:
        """Compact completed runs with `compact_fn` once they span at least `min_folders` folders.

        The result is written to a single folder, which later reads use instead of the individual runs.
        """
        if self.folder_count(through) >= min_folders:
            self._store(
                compact_fn(self.read(through)),
                self._location("merged", through),
                bucket_by,
            )
            folders.remove_owned_folders(self.spark, self.superseded())

    def superseded(self) -> list[str]:
        """Return the folders superseded by the latest compaction."""
        last_merge = self._latest_merge(max(self._numbers("merged"), default=-1))
        run_paths = [
            self._location("run", run)
            for run in self._numbers("run")
            if run <= last_merge
        ]
        return run_paths + [
            self._location("merged", number)
            for number in self._numbers("merged")
            if number < last_merge
        ]

    def folder_count(self, through: int) -> int:
        return len(self._locations(through))

    def read(self, through: int) -> DataFrame:
        return self._read(self._locations(through))

    def read_latest(self, through: int) -> DataFrame:
        """Read only the latest run at or before `through`."""
        return self._read(
            [
                self._location("run", run)
                for run in self._numbers("run")
                if run <= through
            ][-1:]
        )

    def read_matching(self, through: int, keys_df: DataFrame) -> DataFrame:
        """Semi-join the log with a single column of distinct keys. Runs bucketed by the join key are not shuffled.

        Null keys match each other. They are looked up separately because a null-safe join cannot use bucketing.
        """
        (column,), locations = keys_df.columns, self._locations(through)
        schema = self._read(locations[:1]).schema
        can_broadcast = fits_broadcast(keys_df)
        paths_by_layout: dict[int | None, list[str]] = defaultdict(list)
        for folder in locations:
            paths_by_layout[
                None if can_broadcast else get_bucket_count(self.spark, folder)
            ].append(folder)
        matches = (
            [self._read(paths_by_layout.pop(None)).join(keys_df, column, "left_semi")]
            if None in paths_by_layout
            else []
        )
        for num_buckets, paths in paths_by_layout.items():
            # Read with a single glob, since a union would lose the bucketing. A shuffle hash join avoids a sort.
            names = ",".join(folder.rpartition("/")[2] for folder in paths)
            bucketed_df = read_bucketed(
                self.spark, f"{self.folder}/{{{names}}}", schema, column, num_buckets
            )
            matches.append(
                bucketed_df.join(keys_df.hint("shuffle_hash"), column, "left_semi")
            )
        null_key_df = self._read(locations).filter(isnull(column))
        return union_by_name(
            [*matches, null_key_df.filter(keys_df.filter(isnull(column)).exists())]
        )

    def _store(self, df: DataFrame, location: str, bucket_by: str | None) -> DataFrame:
        if not folders.exists(self.spark, location):
            folders.register_owned_folders(location)
        if bucket_by:
            write_bucketed(df, location, bucket_by)
        else:
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                location, mode="overwrite"
            )
        self._schema = df.schema
        return self._read([location])

    def _read(self, locations: Sequence[str]) -> DataFrame:
        if not locations:
            raise FileNotFoundError(f"nothing has been delivered to {self.folder}")
        df = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(*locations)
        self._schema = df.schema
        return df

    def _latest_merge(self, through: int) -> int:
        merges = (
            number for number in reversed(self._numbers("merged")) if number <= through
        )
        return next(
            (
                number
                for number in merges
                if is_complete(self.spark, self._location("merged", number))
            ),
            -1,
        )

    def _locations(self, through: int) -> list[str]:
        last_merge = self._latest_merge(through)
        run_paths = [
            self._location("run", run)
            for run in self._numbers("run")
            if last_merge < run <= through
        ]
        return (
            run_paths
            if last_merge < 0
            else [self._location("merged", last_merge), *run_paths]
        )

    def _numbers(self, prefix: str) -> list[int]:
        return folders.list_child_numbers(self.spark, self.folder, prefix)

    def _location(self, prefix: str, number: int) -> str:
        return folders.numbered_child_path(self.folder, prefix, number)
