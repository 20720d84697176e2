"""Query raw files in place, without ingesting them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from watchmart.functions.text import spelled_null_to_null
from watchmart.operators.reshape import map_string_columns
from watchmart.sources.schemas import CONTENT_RECORD

DAILY_FILE_PATTERN = "[0-9]" * 8 + ".json"


def read_external_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | None = None,
    name_pattern: str = "*",
    columns: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read the files whose names match a glob pattern. Other files are never opened.

    `columns` maps output column names to SQL expressions over the source fields; by default all fields are
    returned. In string columns, the literal "null" (case-insensitive) is converted to null.
    """
    reader = spark.read.options(
        **(options or {}), pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    df = reader.load(folder, file_format, schema)
    if columns:
        df = df.select(
            *(expr(expression).alias(name) for name, expression in columns.items())
        )
    return map_string_columns(df, spelled_null_to_null)


def read_daily_content(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the regular daily viewing logs without ingesting them. Re-sent and recovered files are excluded."""
    columns = {
        "log_id": "_id",
        "contract": "_source.Contract",
        "mac_address": "_source.Mac",
        "app_name": "_source.AppName",
        "watch_minutes": "_source.TotalDuration / 60",
    }
    return read_external_files(
        spark, folder, "json", CONTENT_RECORD, DAILY_FILE_PATTERN, columns
    )
