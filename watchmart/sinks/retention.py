"""Find superseded table folders that are eligible for cleanup.

The library deletes only folders written by the current application. Folders from earlier runs may still have readers,
so they are listed here for a storage tool to delete. A purely age-based retention policy would also delete the current
data of a rarely updated table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from watchmart import folders
from watchmart.sinks.history_table import HistoryTable
from watchmart.sinks.run_log import RunLog
from watchmart.sinks.stored import VersionedTable

_MANAGED_FOLDER_PREFIXES = ("version-", "run-", "merged-", "step-")


def find_superseded_folders(
    spark: SparkSession, root: str, keep: int = 1
) -> Iterator[str]:
    """Recursively yield versions older than the latest `keep`, compacted runs and superseded history table folders."""
    yield from VersionedTable(spark, root, keep).superseded()
    yield from RunLog(spark, root).superseded()
    yield from HistoryTable(spark, root, keep).superseded()
    file_system, path = folders.resolve_path(spark, root)
    for entry in file_system.listStatus(path):
        name = entry.getPath().getName()
        if (
            entry.isDirectory()
            and not name.startswith(_MANAGED_FOLDER_PREFIXES)
            and "=" not in name
        ):
            yield from find_superseded_folders(spark, f"{root}/{name}", keep)
