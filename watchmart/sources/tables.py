"""Read tables from a data directory that has one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchmart.operators.literals import collect_values
from watchmart.sources.content_files import flatten_records
from watchmart.sources.schemas import TABLES


def table_location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and no transformations."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def read_as_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in its flattened bronze layout, so that models can run on it without ingestion."""
    df = read_table(spark, data_dir, name)
    return flatten_records(df) if name == "log_content" else df


def read_sessions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `session_id` and the given columns, deduplicated. Redelivered sessions are exact duplicates."""
    return (
        read_table(spark, data_dir, "app_sessions")
        .select("session_id", *columns)
        .distinct()
    )


def get_export_times(exports_df: DataFrame) -> list[datetime]:
    """Return the distinct billing export timestamps in ascending order."""
    return sorted(collect_values(exports_df.select("exported_at").distinct()))
