"""Folder and marker file utilities for any file system Spark can read."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = resolve_path(spark, location)
    file_system.createNewFile(path)


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of direct children matching a glob pattern, or an empty list if the folder is missing."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path, _glob_filter(spark, pattern))
    )


def validate_folder_contents(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise `ValueError` unless all non-hidden entries match a glob pattern, to avoid overwriting a mistyped path."""
    file_system, path = resolve_path(spark, folder)
    allowed_filter = _glob_filter(spark, f"{{{pattern},_*,.*}}")
    if file_system.exists(path) and len(
        file_system.listStatus(path, allowed_filter)
    ) < len(file_system.listStatus(path)):
        raise ValueError(
            f"{folder} holds entries other than {pattern}, and will not be replaced"
        )


def numbered_child_path(folder: str, prefix: str, number: int) -> str:
    return f"{folder}/{prefix}-{number:06d}"


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sequence numbers of existing `<prefix>-<number>` children in ascending order."""
    suffixes = (
        name.removeprefix(f"{prefix}-")
        for name in list_child_names(spark, folder, f"{prefix}-*")
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def list_numbered_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [
        numbered_child_path(folder, prefix, number)
        for number in list_child_numbers(spark, folder, prefix)
    ]


def next_child_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the `numbered_child_path` that follows the highest existing sequence number."""
    return numbered_child_path(
        folder, prefix, max(list_child_numbers(spark, folder, prefix), default=0) + 1
    )


def register_owned_folders(*locations: str) -> None:
    """Register folders as created by this application, making them eligible for deletion."""
    _owned_folders.update(locations)


def remove_owned_folders(spark: SparkSession, locations: Iterable[str]) -> None:
    """Delete the given folders, skipping any not registered as created by this application."""
    for location in _owned_folders.intersection(locations):
        file_system, path = resolve_path(spark, location)
        file_system.delete(path, True)
        _owned_folders.discard(location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI. The catalog would resolve a relative path against its own folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def contains(spark: SparkSession, folder: str, location: str) -> bool:
    """Return whether a location is the folder itself or one of its descendants."""
    return f"{qualify_path(spark, location)}/".startswith(
        qualify_path(spark, folder).rstrip("/") + "/"
    )


def _glob_filter(spark: SparkSession, pattern: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
