"""Binary file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from watchmart import folders


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its fully qualified path. Raise `FileExistsError` if it is not empty."""
    if folders.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = folders.resolve_path(spark, folder)
    file_system.mkdirs(path)
    return folders.qualify_path(spark, folder)


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so readers never see a failed task's partial output.

    Writes must be idempotent: a retried task has to write the same bytes to the same location.
    """
    file_system, path = _resolve_filesystem(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".unfinished-{uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is unescaped and may use `s3a` or `s3n` for S3."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path
