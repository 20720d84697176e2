"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from watchmart.functions.columns import ColumnOrName
from watchmart.workspace import materialize

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the bits above.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number using sorted range partitions. Only partition sizes are collected."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(name, monotonically_increasing_id()), "positions"
    )
    partition = shiftright(name, _ROW_OFFSET_BITS).cast("int")
    offset = col(name) % (1 << _ROW_OFFSET_BITS)
    partition_sizes = dict(indexed_df.groupBy(partition).count().collect())
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return indexed_df.withColumn(
        name,
        expr(f"array({', '.join(f'{start}L' for start in starts)})")[partition]
        + offset,
    )
