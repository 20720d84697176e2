"""Ingest raw source files into the bronze layer.

Each job preserves the source values, adds lineage columns, fully overwrites its destination and returns the written
data. Jobs are therefore idempotent: a rerun never duplicates rows, even after a crash. If a job fails or finds no
source files, the existing data is left unchanged.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from watchmart import folders
from watchmart.operators.literals import create_literal_df
from watchmart.sources import schemas
from watchmart.sources.content_files import flatten_records, parse_lines, read_lines
from watchmart.sources.delimited import read_csv
from watchmart.workspace import run_in_parallel

logger = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("ingested_at", "source_file")
# Each bronze table stores all its rows in this single partition.
DELIVERY_COLUMN, LATEST = "delivery", "latest"

# Month tag for the monthly view reports; "thang" is Vietnamese for month.
MONTH_TAG = "thang{month}"

SUCCESS, FAILED = "SUCCESS", "FAILED"
OUTCOME_SCHEMA = "bronze_table string, job_order int, job string, status string, row_count bigint, seconds double, error string"


def add_lineage_columns(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path to each row."""
    return df.withColumns(
        {"ingested_at": current_timestamp(), "source_file": col("_metadata.file_path")}
    )


def bronze_location(destination: str) -> str:
    """Return the path of the partition that contains a bronze table's Parquet files."""
    return f"{destination}/{DELIVERY_COLUMN}={LATEST}"


def write_bronze(df: DataFrame, source: str, destination: str) -> DataFrame:
    """Overwrite a bronze table and read it back. Fails if the destination contains anything else.

    A static overwrite clears the folder before writing, whereas a dynamic partition overwrite stages the new partition
    and swaps it in only on success. The table is stored as a single partition for this reason.
    """
    spark = df.sparkSession
    location = bronze_location(destination)
    if folders.contains(spark, destination, source) or folders.contains(
        spark, source, destination
    ):
        raise ValueError(
            f"the source {source} and the destination {destination} overlap"
        )
    if not len(df._jdf.inputFiles()):
        raise FileNotFoundError(f"there is no source file in {source}")
    folders.validate_folder_contents(spark, destination, f"{DELIVERY_COLUMN}={LATEST}")
    previous_files = folders.list_child_names(spark, location)
    output_df = df.withColumn(DELIVERY_COLUMN, lit(LATEST))
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        destination, "overwrite", DELIVERY_COLUMN
    )
    if folders.list_child_names(spark, location) == previous_files:
        # Empty input produces no partition, so write an empty one explicitly.
        df.limit(0).write.parquet(location, mode="overwrite")
    return spark.read.schema(df.schema).parquet(location)


def ingest_registrations(
    spark: SparkSession, source: str, destination: str, multi_line: bool = False
) -> DataFrame:
    """Ingest the registrations CSV export, whose first column is an unnamed row index."""
    df = read_csv(spark, source, schemas.REGISTRATIONS, multi_line=multi_line)
    return write_bronze(add_lineage_columns(df), source, destination)


def ingest_contracts(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Ingest contracts from Parquet. A column type mismatch in any file fails the job."""
    return write_bronze(
        add_lineage_columns(spark.read.schema(schemas.CONTRACTS).parquet(source)),
        source,
        destination,
    )


def ingest_keyword_mapping(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Ingest the keyword-to-category mapping from JSON Lines. Fields not in the schema are ignored."""
    return write_bronze(
        add_lineage_columns(spark.read.json(source, schemas.KEYWORD_MAPPING)),
        source,
        destination,
    )


def ingest_monthly_views(
    spark: SparkSession,
    source: str,
    destination: str,
    month: int,
    multi_line: bool = False,
) -> DataFrame:
    """Ingest a monthly view report from CSV and tag each row with its month."""
    df = read_csv(spark, source, schemas.MONTHLY_VIEWS, multi_line=multi_line)
    tagged_df = df.withColumn("month", lit(MONTH_TAG.format(month=month)))
    return write_bronze(add_lineage_columns(tagged_df), source, destination)


def ingest_content_logs(
    spark: SparkSession,
    source: str,
    destination: str,
    pattern: str = "*.json",
    dated_by_path: bool = False,
) -> DataFrame:
    """Ingest the viewing logs matching `pattern` as flat records. Malformed lines are kept with null record fields.

    `log_date` is parsed from the file name or, if `dated_by_path` is set, from the path relative to `source`, such as
    `20220401/part-0.json`.
    """
    base_path = folders.qualify_path(spark, source) if dated_by_path else None
    lines_df = add_lineage_columns(
        read_lines(spark.read, source, pattern, names_from=base_path)
    )
    return write_bronze(
        flatten_records(parse_lines(lines_df), *LINEAGE_COLUMNS), source, destination
    )


def ingest_search_logs(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Recursively ingest Parquet search logs, with schema merging and without partition discovery."""
    df = spark.read.parquet(source, recursiveFileLookup=True, mergeSchema=True)
    return write_bronze(add_lineage_columns(df), source, destination)


class IngestionJob(NamedTuple):
    """The order, name and function of a bronze ingestion job. `land` takes a session, source and destination."""

    job_order: int
    job: str
    land: Callable[..., DataFrame]


INGESTION_JOBS = {
    "user_registrations": IngestionJob(1, "ingest_registrations", ingest_registrations),
    "user_contracts": IngestionJob(2, "ingest_contracts", ingest_contracts),
    "keyword_mapping": IngestionJob(
        3, "ingest_keyword_mapping", ingest_keyword_mapping
    ),
    **{
        table: IngestionJob(
            4, "ingest_monthly_views", partial(ingest_monthly_views, month=month)
        )
        for month, table in schemas.VIEW_TABLES.items()
    },
    "log_content": IngestionJob(5, "ingest_content_logs", ingest_content_logs),
    "log_search": IngestionJob(6, "ingest_search_logs", ingest_search_logs),
}


def ingest_all(
    spark: SparkSession,
    raw_root: str,
    bronze_root: str,
    overrides: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Ingest `<raw_root>/<table>` into `<bronze_root>/<table>` for every table and return one status row per table.

    The jobs are independent, so they run in parallel and a failure is recorded without stopping the others.
    `overrides` sets job arguments per table, such as `{"log_search": {"source": "s3a://logs/search"}}`.
    """

    def run_job(table: str) -> tuple:
        job_order, job_name, ingest_fn = INGESTION_JOBS[table]
        locations = {
            "source": f"{raw_root}/{table}",
            "destination": f"{bronze_root}/{table}",
        }
        start_time = time.monotonic()
        try:
            bronze_df = ingest_fn(
                spark, **{**locations, **(overrides or {}).get(table, {})}
            )
            status, row_count, error = SUCCESS, bronze_df.count(), None
        except Exception as exc:
            logger.exception("landing %s failed", table)
            status, row_count, error = FAILED, None, str(exc).partition("\n")[0]
        return (
            table,
            job_order,
            job_name,
            status,
            row_count,
            time.monotonic() - start_time,
            error,
        )

    return create_literal_df(
        spark, run_in_parallel(spark, run_job, INGESTION_JOBS), OUTCOME_SCHEMA
    )
