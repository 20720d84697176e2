"""Register external tables in the catalog and look up tables by name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchmart import folders
from watchmart.functions.columns import quote_name, quote_sql_string
from watchmart.sources.ingest import INGESTION_JOBS, bronze_location
from watchmart.workspace import run_in_parallel, get_output_folder

BRONZE_SCHEMA = "raw"
CREATED, REFRESHED = "created", "refreshed"


@dataclass(frozen=True)
class ExternalTable:
    """Definition of a table whose data files are not managed by the catalog.

    Attributes:
        name: Qualified name in the form `schema.table`.
        location: Folder containing the data files.
        columns: Full schema, including partition columns. Inferred from the files if omitted.
        partition_by: Partition columns encoded in `key=value` folder names, outermost first.
        options: File format options, such as a CSV delimiter.
    """

    name: str
    location: str
    format: str = "parquet"
    columns: StructType | None = None
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


def get_bronze_tables(bronze_root: str) -> list[ExternalTable]:
    """Return an external table definition for the output of each ingestion job."""
    return [
        ExternalTable(
            f"{BRONZE_SCHEMA}.{table}", bronze_location(f"{bronze_root}/{table}")
        )
        for table in INGESTION_JOBS
    ]


def quote_table(name: str) -> str:
    return ".".join(map(quote_name, name.split(".")))


def ensure_schema_exists(spark: SparkSession, table_name: str) -> None:
    """Create the schema of a qualified table name if it is missing. The schema name is used as is, with no prefix."""
    schema = table_name.rpartition(".")[0]
    if schema and not spark.catalog.databaseExists(quote_table(schema)):
        location = quote_sql_string(
            folders.qualify_path(spark, get_output_folder(spark, f"schemas/{schema}"))
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_table(schema)} LOCATION {location}"
        )


def register_table(
    spark: SparkSession, table: ExternalTable, full_refresh: bool = False
) -> str:
    """Create the table if it is missing or `full_refresh` is set; otherwise refresh its files and partitions.

    Only catalog metadata changes; no data files are copied, modified or deleted. Returns `CREATED` or `REFRESHED`.
    """
    quoted_name = quote_table(table.name)
    ensure_schema_exists(spark, table.name)
    table_exists = spark.catalog.tableExists(quoted_name)
    if table_exists and full_refresh:
        unregister_table(spark, table.name)
    if table_exists and not full_refresh:
        spark.catalog.refreshTable(quoted_name)
    else:
        spark.sql(
            _build_create_statement(table, folders.qualify_path(spark, table.location))
        )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {quoted_name} SYNC PARTITIONS")
    return REFRESHED if table_exists and not full_refresh else CREATED


def register_tables(
    spark: SparkSession,
    tables: Sequence[ExternalTable],
    select: Iterable[str] = (),
    full_refresh: bool = False,
) -> dict[str, str]:
    """Register all tables, or only those selected by `schema` or `schema.table`, and return each table's status."""
    requested = set(select)
    selectors = {
        table.name: {table.name, table.name.rpartition(".")[0]} for table in tables
    }
    if unknown := requested.difference(*selectors.values()):
        raise ValueError(f"no declared table matches {sorted(unknown)}")
    selected = [
        table for table in tables if not requested or requested & selectors[table.name]
    ]
    return dict(
        run_in_parallel(
            spark,
            lambda table: (table.name, register_table(spark, table, full_refresh)),
            selected,
        )
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table from the catalog without deleting its data files."""
    table_type = spark.catalog.getTable(quote_table(name)).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is a {table_type.lower()} table, and replacing it could delete data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {quote_table(name)}")


def find_tables(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str = "%",
    exclude: str = "",
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Return the matching tables and views, keyed by qualified name.

    Patterns use the SQL LIKE wildcards `%` and `_`; `prefix` is literal. Matching is case-insensitive.
    """
    schemas = [
        row[0]
        for row in spark.sql("SHOW SCHEMAS").collect()
        if _matches_like_pattern(row[0], schema_pattern)
    ]
    qualified_names = [
        f"{schema}.{table.tableName}"
        for schema in schemas
        for table in spark.sql(f"SHOW TABLES IN {quote_name(schema)}").collect()
        if not table.isTemporary
        and table.tableName.lower().startswith(prefix.lower())
        and _matches_like_pattern(table.tableName, table_pattern)
        and not _matches_like_pattern(table.tableName, exclude)
    ]
    return {name: spark.table(quote_table(name)) for name in sorted(qualified_names)}


def _matches_like_pattern(name: str, pattern: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(wildcards.get(char, re.escape(char)) for char in pattern)
    return re.fullmatch(regex, name, re.IGNORECASE) is not None


def _build_create_statement(table: ExternalTable, location: str) -> str:
    clauses = [f"CREATE TABLE {quote_table(table.name)}"]
    if table.columns is not None:
        clauses.append(f"({table.columns.toNullable().toDDL()})")
    clauses.append(f"USING {table.format}")
    if table.options:
        options = ", ".join(
            f"{quote_sql_string(key)} = {quote_sql_string(value)}"
            for key, value in table.options.items()
        )
        clauses.append(f"OPTIONS ({options})")
    if table.partition_by and table.columns is not None:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_name, table.partition_by))})"
        )
    return " ".join([*clauses, f"LOCATION {quote_sql_string(location)}"])
