"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from watchmart.functions.columns import ColumnOrName, as_column


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`. Null keys form one group.

    Spark also applies a `row_number` limit on the map side (up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so hot keys are pruned before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. `order_by` should break all ties so that the result is deterministic."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def greatest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], rank_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the greatest `rank_by` values per key, comparing left to right with nulls lowest."""
    return deduplicate(
        df, keys, [as_column(column).desc_nulls_last() for column in rank_by]
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, using the first column as the record ID.

    The latest version has the greatest values in the remaining columns, compared left to right with nulls lowest.
    This is a plain aggregation, so hot keys are partially aggregated before the shuffle.
    """
    id_col, *rank_by = versions.columns
    return (
        versions.groupBy(id_col)
        .agg(F.max(struct(*rank_by)).alias("latest"))
        .select(id_col, "latest.*")
    )
