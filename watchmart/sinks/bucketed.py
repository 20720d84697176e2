"""Bucketed Parquet folders that can be joined on the bucket column without a shuffle.

Spark supports bucketing only for catalog tables, so each read or write registers the folder under a temporary table
name. The bucket count is stored in a marker file. Without the marker, the folder is treated as plain Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchmart import folders
from watchmart.functions.columns import quote_name, quote_sql_string
from watchmart.sinks.stored import SUCCESS_MARKER_OPTIONS
from watchmart.workspace import get_shuffle_partitions

_BUCKET_MARKER = "_buckets"


def write_bucketed(df: DataFrame, folder: str, column: str) -> None:
    """Overwrite a folder with data bucketed by `column`, using one bucket per shuffle partition.

    Data that was just grouped by `column` is already partitioned to match the buckets.
    """
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df.sparkSession)
    with _temp_table_name(spark) as name:
        df.write.bucketBy(num_buckets, column).saveAsTable(
            name, "parquet", "overwrite", path=folder, **SUCCESS_MARKER_OPTIONS
        )
    folders.create_marker_file(
        spark, folders.numbered_child_path(folder, _BUCKET_MARKER, num_buckets)
    )


def get_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the folder's bucket count, or None if it is not bucketed."""
    return max(folders.list_child_numbers(spark, folder, _BUCKET_MARKER), default=None)


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, column: str, num_buckets: int
) -> DataFrame:
    """Read a folder, or a glob of folders, that was written with `num_buckets` buckets."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quote_name(column)}) INTO {num_buckets} BUCKETS LOCATION {quote_sql_string(folder)}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"watchmart_bucketed_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
