"""Helpers for running NumPy functions on bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

import watchmart
from watchmart import folders
from watchmart.llm.arrays import change_mask, lengths_to_offsets, pack
from watchmart.workspace import get_shared_folder, get_shuffle_partitions

# Processing a slice takes tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64
_MIN_CHUNK_CELLS = 256
_REDUCE_BYTES_PER_TASK = 1 << 18
_PYTHON_BATCH_ROWS = 512
_SHIP_PACKAGE_LOCK = threading.Lock()

Batches = Iterator[pa.RecordBatch]
# Output of a mapped function: one array or list per column of its schema.
Columns = Sequence[object]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each slice of rows, with slices sized by the `text` column."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def make_batch_udf(
    func: Callable[..., tuple | None], schema: str
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF that returns one struct per row."""
    _ship_package(SparkSession.active().sparkContext)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(len(columns[0]), 1), _PYTHON_BATCH_ROWS)
        chunks = (
            [column.slice(start, _PYTHON_BATCH_ROWS).to_pylist() for column in columns]
            for start in starts
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, *chunk)), arrow_type) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `size` bytes in `column`. Oversized values are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            change_mask(lengths_to_offsets(row_sizes)[:-1] // size)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> Columns:
    """Transpose rows into columns. Empty input produces `num_columns` empty columns."""
    return [list(column) for column in zip(*rows)] or [[]] * num_columns


def sum_vectors(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    vector_size: int,
    dtype: type = np.int64,
) -> np.ndarray:
    """Accumulate each partition into a fixed-size vector and return the element-wise sum of those vectors.

    The vectors are split into chunks and reduced in parallel, so the driver collects only the final vector. It arrives
    in small Arrow batches, which the JVM streams instead of buffering and copying the whole vector.
    """
    total = np.zeros(vector_size, dtype)
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), total.nbytes // _REDUCE_BYTES_PER_TASK
    )
    chunk_size = max(vector_size // (4 * num_partitions), _MIN_CHUNK_CELLS)
    offsets = np.append(np.arange(0, vector_size, chunk_size), vector_size)

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        vector = np.zeros(vector_size, dtype)
        accumulate(vector, batches)
        nonzero_chunks = np.flatnonzero(
            np.logical_or.reduceat(vector != 0, offsets[:-1])
        )
        for chunk_ids in np.array_split(
            nonzero_chunks, 1 + vector.nbytes // SLICE_BYTES
        ):
            yield chunk_ids, pack(vector, offsets).take(chunk_ids)

    def merge_partial_sums(batches: Batches) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, values in zip(batch["part"].to_pylist(), batch["cells"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        for chunk_id, values in totals.items():
            yield [chunk_id], [values.tobytes()]

    schema = "part int, cells binary"
    chunk_sums = map_batches(
        map_batches(df, compute_partial_sums, schema).repartition(
            num_partitions, "part"
        ),
        merge_partial_sums,
        schema,
    ).toArrow()
    for chunk_id, values in zip(chunk_sums["part"].to_pylist(), chunk_sums["cells"]):
        total[offsets[chunk_id] : offsets[chunk_id + 1]] = np.frombuffer(
            values.as_buffer(), dtype
        )
    return total


def _make_batch_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark.sparkContext)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_array(values: object, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [to_array(*pair) for pair in zip(columns, arrow_schema.types, strict=True)],
            schema=arrow_schema,
        )

    return build_batch


def _ship_package(context: SparkContext) -> None:
    with _SHIP_PACKAGE_LOCK:
        _ship_once(context)


@lru_cache(maxsize=1)
def _ship_once(context: SparkContext) -> None:
    """Zip this package and ship it to the executors. A package loaded from an archive has already been shipped."""
    package_dir = Path(watchmart.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    archive_uri = folders.qualify_path(
        spark, f"{get_shared_folder(spark)}/watchmart-code-{context.applicationId}.zip"
    )
    file_system, path = folders.resolve_path(spark, archive_uri)
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    context.addPyFile(archive_uri)
