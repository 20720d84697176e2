"""A history table in which closed rows are append-only and open rows are replaced on each write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from watchmart import folders
from watchmart.sinks.stored import SUCCESS_MARKER_OPTIONS

_STATE_COLUMN = "version_state"
_FULL_REFRESH_MARKER = "_afresh"


class HistoryTable:
    """A table stored as one subfolder per step, each with a snapshot of the open rows and the newly closed rows.

    A read combines the open rows of the latest completed step with the closed rows of all completed steps since the
    last full refresh. Each step is committed by a single write, so readers never see a failed step. Concurrent
    writers are not supported. `keep` controls retention, as in `VersionedTable`.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 5) -> None:
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self._keep = keep

    def exists(self) -> bool:
        return bool(self._complete_steps())

    def read(self) -> DataFrame:
        return DataFrame.union(*self.read_open_and_closed())

    def read_open_and_closed(self) -> tuple[DataFrame, DataFrame]:
        """Return the open and closed rows separately. Columns added after a row was closed are null for that row."""
        steps = self._since_fresh_start(self._complete_steps())
        if not steps:
            raise FileNotFoundError(f"no history is stored in {self.folder}")
        open_df = self.spark.read.parquet(f"{steps[-1]}/{_STATE_COLUMN}=open")
        closed_paths = [
            path
            for step in steps
            if folders.exists(self.spark, path := f"{step}/{_STATE_COLUMN}=closed")
        ]
        return open_df, (
            self.spark.read.schema(open_df.schema).parquet(*closed_paths)
            if closed_paths
            else open_df.limit(0)
        )

    def advance(self, df: DataFrame, is_open: Column, afresh: bool = False) -> None:
        """Write a new step: rows matching `is_open` replace the open rows, and the rest are appended as closed."""
        step = folders.next_child_path(self.spark, self.folder, "step")
        # Write an empty file to preserve the schema in case there are no open rows.
        df.limit(0).write.parquet(f"{step}/{_STATE_COLUMN}=open")
        folders.register_owned_folders(step, f"{step}/{_STATE_COLUMN}=open")
        if afresh:
            folders.create_marker_file(self.spark, f"{step}/{_FULL_REFRESH_MARKER}")
        labeled_df = df.withColumn(
            _STATE_COLUMN, when(is_open, "open").otherwise("closed")
        )
        labeled_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            step, "append", _STATE_COLUMN
        )
        folders.remove_owned_folders(self.spark, self.superseded())

    def superseded(self) -> list[str]:
        """Return the folders that are not needed to read the latest `keep` steps."""
        steps = self._complete_steps()
        expired_steps = steps[: -self._keep]
        required_steps = self._since_fresh_start(steps[: len(expired_steps) + 1])
        paths = (
            f"{step}/{_STATE_COLUMN}=open" if step in required_steps else step
            for step in expired_steps
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def _complete_steps(self) -> list[str]:
        steps = folders.list_numbered_children(self.spark, self.folder, "step")
        return [
            step for step in steps if folders.exists(self.spark, f"{step}/_SUCCESS")
        ]

    def _since_fresh_start(self, steps: list[str]) -> list[str]:
        refresh_indices = [
            i
            for i, step in enumerate(steps)
            if folders.exists(self.spark, f"{step}/{_FULL_REFRESH_MARKER}")
        ]
        return steps[max(refresh_indices, default=0) :]
