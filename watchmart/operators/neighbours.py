"""Next-row lookup (`lead`) for ordered groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from watchmart.functions.columns import all_of
from watchmart.workspace import materialize, get_shuffle_partitions

# The sort order is split into four to eight slices per shuffle partition, capped at 2 ** 15 slices.
MAX_SLICE_BITS = 15


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct with the `order_by` columns of the next row in the group, or null for the group's last row.

    Equivalent to `lead` partitioned by `keys` and ordered by `order_by` (ascending, nulls first), but a group
    need not fit in one task and `keys` may be empty. Pseudo-randomly sampled boundary rows split the global
    sort order into slices, and the window runs within each slice. Each boundary is the first row of its slice,
    so the successor of a slice's last row is looked up in the boundary array.
    """
    # Row IDs let a boundary fall between tied rows. Materialize so that both passes see the same IDs.
    indexed_df = materialize(
        df.withColumn("_number", monotonically_increasing_id()), "ordered-rows"
    )
    slice_bits = min(
        get_shuffle_partitions(df.sparkSession).bit_length() + 2, MAX_SLICE_BITS
    )
    sort_key = struct(*keys, *order_by, "_number")
    boundaries = _choose_slice_boundaries(indexed_df, sort_key, 2**slice_bits - 1)

    # Binary search for the number of boundaries at or before each row, one bit at a time.
    sliced_df = indexed_df.withColumn("_slice", lit(0))
    for bit in reversed(range(slice_bits)):
        candidate_slice = col("_slice") + 2**bit
        at_or_after = get(boundaries, candidate_slice - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", when(at_or_after, candidate_slice).otherwise(col("_slice"))
        )

    next_in_slice = lead(struct(*order_by)).over(
        Window.partitionBy("_slice", *keys).orderBy(*order_by, "_number")
    )
    next_boundary = col("_next_cut")
    same_group = next_boundary.isNotNull() & all_of(
        next_boundary[key].eqNullSafe(col(key)) for key in keys
    )
    next_across_slices = when(
        same_group,
        struct(*(next_boundary[column].alias(column) for column in order_by)),
    )
    return (
        sliced_df.withColumn(output_col, next_in_slice)
        .withColumn("_next_cut", get(boundaries, "_slice"))
        .withColumn(output_col, coalesce(output_col, next_across_slices))
        .drop("_number", "_slice", "_next_cut")
    )


def _choose_slice_boundaries(
    indexed_df: DataFrame, sort_key: Column, count: int
) -> Column:
    """Sample a sorted array of at most `count` sort keys. Hash-based sampling keeps it stable across evaluations."""
    unit_hash = xxhash64("_number") / 2.0**64 + 0.5
    # Pre-filter to keep the candidate set small regardless of the number of input partitions.
    sample_df = indexed_df.filter(unit_hash <= 2 * count / max(indexed_df.count(), 1))
    return (
        sample_df.orderBy(unit_hash, "_number")
        .limit(count)
        .agg(sort_array(collect_list(sort_key)))
        .scalar()
    )
