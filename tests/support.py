"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from watchmart.operators.literals import create_literal_df
from watchmart.sources.schemas import TABLES


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes are treated as UTC."""
    return create_literal_df(spark, rows, schema)


def table(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted trailing columns with nulls."""
    schema = TABLES[name]
    return create_df(
        spark,
        schema.toDDL(),
        *(row + (None,) * (len(schema) - len(row)) for row in rows),
    )


def failing(rows: DataFrame) -> DataFrame:
    """Wrap a DataFrame so that evaluating it raises an error on the executors."""
    return rows.repartition(2).filter(
        "raise_error('planted failure in task ' || spark_partition_id()) IS NULL"
    )


def fail_first_task_attempt(rows):
    """Wrap a DataFrame so that the first attempt of every task fails after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    return rows.mapInArrow(fail_once, rows.schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting lists to tuples and timestamps to naive UTC datetimes."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_rows(actual_df)) == Counter(
        tuple(map(_normalize_value, row)) for row in expected
    )


def assert_df_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, *collect_rows(expected_df))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result. Floats are compared with a tolerance."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        Counter(collect_rows(table.select(exact_columns)))
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])
    for name in set(actual.column_names) - set(exact_columns):
        sort_keys = [(column, "ascending") for column in (*exact_columns, name)]
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_numpy() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(
            expected_values, rel=1e-9, abs=1e-9, nan_ok=True
        )
        assert actual[name].null_count == expected[name].null_count


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(str(directory).removeprefix("file:")).rglob("part-*")
    }


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
