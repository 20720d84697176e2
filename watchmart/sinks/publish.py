"""Publish tables, views and functions to the catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from watchmart.functions.columns import exact_column, quote_name, quote_sql_string
from watchmart.operators.schema_diff import require_schema
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.catalog import (
    ExternalTable,
    ensure_schema_exists,
    unregister_table,
    quote_table,
    register_table,
)
from watchmart.sources.delimited import read_lookup
from watchmart.workspace import get_output_folder


def publish_table(
    df: DataFrame,
    name: str,
    folder: str | None = None,
    expected_schema: StructType | None = None,
) -> DataFrame:
    """Write a new table version and register it as `name`. Readers see the previous version until it is complete.

    If `expected_schema` is given, columns are written in its order, and any missing, extra or mistyped column
    raises `SchemaMismatchError` before anything is written.
    """
    spark = df.sparkSession
    if expected_schema is not None:
        require_schema(expected_schema, df.schema)
        df = df.select(*map(exact_column, expected_schema.names))
    table = VersionedTable(
        spark, folder or get_output_folder(spark, name.replace(".", "/"))
    )
    written_df = table.replace(df)
    register_current_version(table, name)
    return written_df


def register_current_version(table: VersionedTable, name: str) -> None:
    """Point the catalog table `name` to the current version of `table`."""
    spark = table.spark
    quoted_name = quote_table(name)
    df = table.read()
    location = table.location()
    is_external = (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).tableType == "EXTERNAL"
    )
    if is_external and spark.table(quoted_name).dtypes == df.dtypes:
        # Use a single catalog update so that the table stays available to readers.
        spark.sql(
            f"ALTER TABLE {quoted_name} SET LOCATION {quote_sql_string(location)}"
        )
        spark.catalog.refreshTable(quoted_name)
    else:
        register_table(
            spark, ExternalTable(name, location, columns=df.schema), full_refresh=True
        )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view that is visible to other sessions sharing the catalog."""
    quoted_name = quote_table(name)
    ensure_schema_exists(spark, name)
    if (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).tableType != "VIEW"
    ):
        unregister_table(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {query}")


def publish_function(
    spark: SparkSession,
    name: str,
    arguments: Mapping[str, str],
    return_type: str,
    body: str,
) -> None:
    """Create or replace a typed scalar SQL function, which Spark inlines into the queries that call it.

    A schema-qualified name is persisted in the catalog; an unqualified name creates a session-scoped function.
    """
    ensure_schema_exists(spark, name)
    scope = "" if "." in name else "TEMPORARY "
    signature = ", ".join(
        f"{quote_name(argument)} {data_type}"
        for argument, data_type in arguments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE {scope}FUNCTION {quote_table(name)}({signature}) RETURNS {return_type} RETURN {body}"
    )


def publish_model(
    spark: SparkSession,
    transform: Callable[..., DataFrame],
    inputs: Mapping[str, DataFrame | str],
    name: str,
    folder: str | None = None,
) -> DataFrame:
    """Publish the result of a user-defined transform. `inputs` maps its arguments to DataFrames or table names."""
    tables = {
        argument: spark.table(table) if isinstance(table, str) else table
        for argument, table in inputs.items()
    }
    result = transform(**tables)
    if not isinstance(result, DataFrame):
        raise TypeError(
            f"the model {name} must return a Spark DataFrame, not {type(result).__name__}"
        )
    return publish_table(result, name, folder)


def publish_lookup(
    spark: SparkSession,
    source: str,
    name: str,
    delimiter: str = ",",
    column_types: Mapping[str, DataType] | None = None,
    folder: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Publish a delimited lookup file as a catalog table, replacing any previous version."""
    return publish_table(
        read_lookup(spark, source, delimiter, column_types, multi_line), name, folder
    )
