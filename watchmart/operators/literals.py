"""Transfer small amounts of data between the Python driver and Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_VALUES = 100_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per job or column. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_values(df: DataFrame) -> list:
    """Collect a small single-column DataFrame to a list. Unlike `collect`, this returns timezone-aware timestamps."""
    values = [row[0] for row in df.take(MAX_COLLECTED_VALUES + 1)]
    if len(values) > MAX_COLLECTED_VALUES:
        raise ValueError(
            f"{df.columns[0]} has more than {MAX_COLLECTED_VALUES} values, too many to collect"
        )
    return [
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in values
    ]


def evaluate_constant(spark: SparkSession, expr: Column) -> Any:
    """Evaluate an expression that references no columns and return its Python value."""
    return collect_values(spark.sql("VALUES (1)").select(expr))[0]
