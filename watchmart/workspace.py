"""Where jobs keep intermediate and default output, and how they run independent steps side by side."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from watchmart import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.watchmart.output.dir"
MAX_CONCURRENT_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")
Arguments = ParamSpec("Arguments")

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def is_local(spark: SparkSession) -> bool:
    """Whether all tasks run inside this one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="watchmart-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder on shared storage that lasts until its `scratch_scope` or the application ends."""
    folder = f"{get_shared_folder(spark)}/watchmart-{label}-{uuid4().hex}"
    file_system, path = folders.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (removals := _cleanup_stack.get()) is not None:
        removals.callback(file_system.cancelDeleteOnExit, path)
        removals.callback(file_system.delete, path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders and intermediate tables made within this block when it ends."""
    with ExitStack() as removals:
        token = _cleanup_stack.set(removals)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


def get_output_folder(spark: SparkSession, name: str) -> str:
    """The lasting home of a result whose caller named no destination."""
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    root = (
        root
        or f"{get_shared_folder(spark)}/watchmart-{spark.sparkContext.applicationId}"
    )
    return f"{root.rstrip('/')}/{name}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Compute rows once and read them back from shared storage.

    Unlike a cache, the copy cuts the lineage, outlives lost executors, and gives the planner a real size.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialized(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a step store its result, and then remove the intermediate tables that it needed on the way."""

    @wraps(step)
    def run(*arguments: Arguments.args, **options: Arguments.kwargs) -> DataFrame:
        outside = copy_context()
        with scratch_scope():
            return outside.run(
                materialize, step(*arguments, **options), step.__name__.strip("_")
            )

    return run


def run_in_parallel(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a step to each item on its own thread, so that one job's tail does not idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        pending = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), item
            )
            for item in items
        ]
        return [result.result() for result in pending]


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """Materialize independent frames side by side and return them in the order given."""
    spark = next(iter(frames.values())).sparkSession
    return run_in_parallel(
        spark, lambda label: materialize(frames[label], label), frames
    )
