"""Summary aggregations: top values, ordered lists, histograms, completeness and shares of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    width_bucket,
    zeroifnull,
)

from watchmart.functions.columns import exact_column
from watchmart.operators.literals import create_literal_df
from watchmart.operators.numbering import with_row_number
from watchmart.operators.ranking import top_per_key


def top_values(
    df: DataFrame, column: str, limit: int, measure: Column | None = None
) -> DataFrame:
    """Return the top `limit` values by `measure` (row count by default), breaking ties by ascending value.

    The result contains a 1-based `position`, the value and its `measure`.
    """
    agg_df = df.groupBy(column).agg(
        (count("*") if measure is None else measure).alias("measure")
    )
    sort_key = struct(isnull("measure"), -col("measure"), column, "measure")
    top_df = (
        agg_df.orderBy(sort_key)
        .limit(limit)
        .agg(sort_array(collect_list(sort_key)).alias("all"))
    )
    return top_df.select(posexplode("all").alias("index", "leader")).select(
        (col("index") + 1).alias("position"),
        col("leader")[column].alias(column),
        "leader.measure",
    )


def column_values(
    spark: SparkSession,
    df: DataFrame | None,
    column: str,
    order_by: str = "-n_records",
    limit: int | None = None,
    default: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct values of a column, including null, optionally limited to the first `limit`.

    The result contains a 1-based `position`, `value` as a string, `n_records` and `is_default`. Rows are sorted
    ascending by `order_by`, a SQL expression over `value` and `n_records`, with ties broken by ascending value.
    Pass None as `df` if the table does not exist. A missing or empty table yields the `default` values; a missing
    table with no default raises `LookupError`.
    """
    if df is None and default is None:
        raise LookupError(
            f"the table with the column {column} does not exist, and there is no default"
        )
    if df is not None:
        counts_df = df.groupBy(exact_column(column).alias("value")).agg(
            count("*").alias("n_records")
        )
        ordering = [expr(order_by), "value"]
        ranked_df = with_row_number(
            counts_df if limit is None else counts_df.orderBy(*ordering).limit(limit),
            ordering,
        )
        if not ranked_df.isEmpty():
            return ranked_df.selectExpr(
                "position", "string(value) AS value", "n_records", "false AS is_default"
            )
    defaults = [
        (position, value, 0, True)
        for position, value in enumerate(default or (), start=1)
    ]
    return create_literal_df(
        spark,
        defaults[:limit],
        "position bigint, value string, n_records bigint, is_default boolean",
    )


def list_agg(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order_by: Sequence[Column],
    limit: int,
    delimiter: str = ",",
) -> DataFrame:
    """Concatenate the first `limit` non-null values per key into a string. Keys with only nulls are omitted.

    The limit is required because it bounds the row size: it is applied before the values are collected.
    """
    top_df = top_per_key(
        df.filter(col(column).isNotNull()), keys, order_by, limit, "_place"
    )
    entries = sort_array(
        collect_list(struct("_place", col(column).cast("string").alias("text")))
    )
    return top_df.groupBy(*keys).agg(
        array_join(entries["text"], delimiter).alias(column)
    )


def histogram(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    buckets: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count non-null values in equal-width buckets with inclusive lower bounds. Empty buckets have a count of 0.

    Returns `bucket` and `row_count` per group. Bucket 0 holds the values below `low`, and bucket
    `buckets + 1` holds those at or above `high`.
    """
    if buckets < 1 or low >= high:
        raise ValueError(
            "a histogram needs at least one bucket, and a lower bound below the upper one"
        )
    bucket = width_bucket(column, lit(low), lit(high), lit(buckets)).cast("int")
    counts = (
        df.filter(bucket.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()
    )
    groups = counts.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("bucket", "count"))).alias("_counts")
    )
    all_buckets = groups.withColumn(
        "bucket", explode(sequence(lit(0), lit(buckets + 1)))
    )
    return all_buckets.select(
        *keys,
        "bucket",
        zeroifnull(try_element_at("_counts", "bucket")).alias("row_count"),
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's type, total `row_count` and non-null `filled_count`, computed in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(exact_column(name)).alias("filled_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def with_share(
    totals_df: DataFrame, column: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group total. Intended for report rows that are already aggregated."""
    return totals_df.withColumn(
        output_col, try_divide(column, F.sum(column).over(Window.partitionBy(*keys)))
    )
