"""Parallel scans over globally ordered rows, using range partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

from watchmart.llm.arrays import lengths_to_offsets
from watchmart.llm.tasks import ROW_OVERHEAD_BYTES, Batches, Columns, map_batches
from watchmart.workspace import materialize


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    scan_fn: Callable[[Batches], Iterable[Columns]],
    added_schema: str,
) -> DataFrame:
    """Range-partition and sort the rows, apply `scan_fn` to each partition, and materialize the result.

    `scan_fn` appends the columns in the DDL string `added_schema`. The result also has a `slice` column holding the
    partition id. The number of slices is at most the number of shuffle partitions.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("slice", spark_partition_id())
    )
    schema = StructType([*sorted_df.schema, *StructType.fromDDL(added_schema)])
    return materialize(map_batches(sorted_df, scan_fn, schema), "slices")


def lookup_by_slice(values: Mapping[int, int]) -> Column:
    """Return a column that looks up each row's `slice` in `values`, defaulting to 0."""
    literals = ", ".join(
        f"{values.get(slice_id, 0)}L" for slice_id in range(max(values, default=0) + 1)
    )
    return expr(f"coalesce(get(array({literals}), slice), 0L)")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows. The scan is materialized, so the result is cheap to reuse."""

    def compute_prefix_sums(batches: Batches) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            totals = running_total + lengths_to_offsets(np.asarray(batch[value_col]))
            running_total = totals[-1]
            yield *batch.columns, totals[:-1]

    scanned_df = scan_in_order(df, order_by, compute_prefix_sums, f"{output_col} long")
    slice_totals = dict(
        sorted(scanned_df.groupBy("slice").agg(F.sum(value_col)).collect())
    )
    slice_offsets = dict(
        zip(slice_totals, accumulate(slice_totals.values(), initial=0))
    )
    return scanned_df.withColumn(
        output_col, col(output_col) + lookup_by_slice(slice_offsets)
    ).drop("slice")


def collect_in_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[list[Row]]:
    """Collect the distinct rows of a side table in sorted blocks, each at most `block_bytes` plus one row."""
    sized_df = df.distinct().withColumn(
        "_bytes", row_bytes.cast("long") + ROW_OVERHEAD_BYTES
    )
    offsets_df = with_running_total(sized_df, df.columns, "_bytes", "_before")
    max_offset = offsets_df.agg(F.max("_before")).first()[0]
    for block_start in range(
        0, 0 if max_offset is None else max_offset + 1, block_bytes
    ):
        block = offsets_df.filter(
            col("_before").between(block_start, block_start + block_bytes - 1)
        ).collect()
        if block:
            yield sorted(block, key=lambda row: row["_before"])
