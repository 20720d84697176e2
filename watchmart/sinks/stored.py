"""A versioned Parquet table that supports safe overwrites."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchmart import folders

# Enable the _SUCCESS marker explicitly, because some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def isolated_staging_options() -> dict[str, str]:
    """Return writer options that give an append its own staging directory.

    By default all writers share one staging directory, so an append would also commit files left by a failed writer.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write using `SUCCESS_MARKER_OPTIONS` has completed in this folder."""
    return folders.exists(spark, f"{folder}/_SUCCESS")


class VersionedTable:
    """A table stored as one subfolder per full write. The current version is the latest with a `_SUCCESS` marker.

    Overwriting Parquet in place deletes the old data before the new data is written, and cannot read from its own
    target. Writing a new version avoids both problems, and readers never see a partially written version. Concurrent
    writers are not supported.

    Args:
        keep: Number of versions to retain for active readers. Older versions are deleted if this application wrote
            them; otherwise they are left in place and listed by `superseded`.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 5) -> None:
        if keep < 1:
            raise ValueError("the current version must be kept")
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self._keep = keep
        self._written: dict[str, StructType] = {}

    def location(self) -> str | None:
        """Return the path of the current version, or None if no write has completed."""
        newest_first = reversed(
            folders.list_numbered_children(self.spark, self.folder, "version")
        )
        return next(
            (folder for folder in newest_first if is_complete(self.spark, folder)), None
        )

    def superseded(self) -> list[str]:
        """List all versions, complete or not, that are older than the latest `keep` complete versions."""
        versions = folders.list_numbered_children(self.spark, self.folder, "version")
        retained = list(
            islice(
                (
                    folder
                    for folder in reversed(versions)
                    if is_complete(self.spark, folder)
                ),
                self._keep,
            )
        )
        return versions[: versions.index(retained[-1])] if retained else []

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the path for a new version, which becomes current once it contains a `_SUCCESS` marker."""
        location = folders.next_child_path(self.spark, self.folder, "version")
        folders.register_owned_folders(location)
        yield location
        folders.remove_owned_folders(self.spark, self.superseded())

    def exists(self) -> bool:
        return self.location() is not None

    def read(self) -> DataFrame:
        location = self.location()
        if location is None:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        schema = self._written.get(location)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(location)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if it does not exist yet."""
        return self.read() if self.exists() else template_df.limit(0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new version and read it back. `rows` may be derived from this table."""
        with self.next_version() as location:
            rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(location)
        self._written = {location: rows.schema}
        return self.spark.read.schema(rows.schema).parquet(location)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, creating the table if needed. New columns are allowed, but type changes are not."""
        location = self.location()
        if location is None:
            self.replace(rows)
            return
        existing_df = self.read()
        existing_types = dict(existing_df.dtypes)
        if mismatched_columns := [
            name
            for name, dtype in rows.dtypes
            if existing_types.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"the columns {mismatched_columns} have other types in {self.folder}"
            )
        rows.write.options(**isolated_staging_options()).parquet(
            location, mode="append"
        )
        if location in self._written:
            self._written[location] = existing_df.unionByName(
                rows, allowMissingColumns=True
            ).schema
