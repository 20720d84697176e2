"""CLI command handlers. Each returns an exit code."""

from __future__ import annotations

import inspect
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmart.jobs import JOBS, get_job_options
from watchmart.loads.history import ALL_COLUMNS, SnapshotConfig, take_snapshot
from watchmart.loads.incremental import load_append, load_delete_insert, load_merge
from watchmart.plans.customer_updates import IncrementalCustomerMart
from watchmart.plans.refresh import (
    check_warehouse,
    refresh_all,
    build_staging_from_bronze,
)
from watchmart.plans.warehouse import Warehouse
from watchmart.quality.assertions import has_errors
from watchmart.settings import ReportSettings
from watchmart.sinks.history_table import HistoryTable
from watchmart.sinks.partitioned import PartitionedTable, by_time
from watchmart.sinks.retention import find_superseded_folders
from watchmart.sinks.stored import VersionedTable
from watchmart.sources import schemas
from watchmart.sources.catalog import get_bronze_tables, register_tables
from watchmart.sources.content_files import flatten_records, parse_lines, read_lines
from watchmart.sources.ingest import FAILED, INGESTION_JOBS, bronze_location, ingest_all
from watchmart.streaming import marts
from watchmart.streaming.files import append_content_lines, read_file_stream

OK, JOB_FAILED, ASSERTION_FAILED = 0, 1, 3

KEYED_LOADS = {"merge": load_merge, "delete-insert": load_delete_insert}
STREAMS = ("content-lines", "content-stats", "top-searches", "hourly-searches")


def ingest(spark: SparkSession, arguments: Namespace) -> int:
    """Ingest one raw source into a bronze table."""
    format_options = _get_source_formats(arguments).get(arguments.table, {})
    bronze_df = INGESTION_JOBS[arguments.table].land(
        spark, arguments.source, arguments.destination, **format_options
    )
    print(f"{arguments.table}: {bronze_df.count()} rows")
    return OK


def ingest_everything(spark: SparkSession, arguments: Namespace) -> int:
    """Ingest all raw sources, continuing if one fails."""
    report = ingest_all(
        spark, arguments.raw, arguments.bronze, _get_source_formats(arguments)
    )
    _show_report(report)
    return OK if report.filter(col("status") == FAILED).isEmpty() else JOB_FAILED


def register(spark: SparkSession, arguments: Namespace) -> int:
    """Register the bronze folders as catalog tables."""
    outcomes = register_tables(
        spark,
        get_bronze_tables(arguments.bronze),
        arguments.select,
        arguments.full_refresh,
    )
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome}")
    return OK


def build(spark: SparkSession, arguments: Namespace) -> int:
    """Build and publish all models from the bronze tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.build(
        build_staging_from_bronze(spark, arguments.bronze),
        _build_report_settings(arguments),
    )
    warehouse.publish()
    _show_report(warehouse.inventory())
    return OK


def check(spark: SparkSession, arguments: Namespace) -> int:
    """Run the data quality assertions on the latest build."""
    return _get_exit_code(
        check_warehouse(
            Warehouse(spark, arguments.warehouse),
            store_failures=arguments.store_failures,
        )
    )


def refresh(spark: SparkSession, arguments: Namespace) -> int:
    """Run a full refresh: ingest, register, build and check."""
    locations = arguments.raw, arguments.bronze, arguments.warehouse
    options = (
        _build_report_settings(arguments),
        arguments.store_failures,
        _get_source_formats(arguments),
    )
    result = refresh_all(spark, *locations, *options)
    _show_report(result.ingestion)
    return _get_exit_code(result.quality)


def update(spark: SparkSession, arguments: Namespace) -> int:
    """Incrementally update a customer mart from newly ingested bronze tables."""
    batches = {
        table: spark.read.parquet(bronze_location(f"{arguments.bronze}/{table}"))
        for table in arguments.tables
    }
    mart = IncrementalCustomerMart(
        spark, arguments.folder, _build_report_settings(arguments)
    )
    _show_report(mart.apply(arguments.run, batches).groupBy("change_kind").count())
    return OK


def load(spark: SparkSession, arguments: Namespace) -> int:
    """Load a Parquet batch into a target table."""
    if bool(arguments.key) != (arguments.strategy in KEYED_LOADS):
        raise ValueError(
            f"give --key for {' and '.join(KEYED_LOADS)}, and only for those"
        )
    target = VersionedTable(spark, arguments.target)
    batch = spark.read.parquet(arguments.source)
    if arguments.partition_by:
        target = PartitionedTable(
            spark, arguments.target, by_time(arguments.partition_by, arguments.grain)
        )
    options = {
        "on_schema_change": arguments.on_schema_change,
        "full_refresh": arguments.full_refresh,
    }
    if arguments.key:
        KEYED_LOADS[arguments.strategy](target, batch, arguments.key, **options)
    else:
        load_append(target, batch, **options)
    print(target.folder if arguments.partition_by else target.location())
    return OK


def snapshot(spark: SparkSession, arguments: Namespace) -> int:
    """Snapshot the current state of a Parquet table into its history table."""
    check_cols = () if arguments.updated_at else arguments.check or ALL_COLUMNS
    config = SnapshotConfig(
        arguments.key, arguments.updated_at, check_cols, arguments.deletes
    )
    take_snapshot(
        HistoryTable(spark, arguments.target),
        spark.read.parquet(arguments.source),
        config,
    )
    return OK


def superseded(spark: SparkSession, arguments: Namespace) -> int:
    """List old version folders no longer needed by any table under a folder. Nothing is deleted."""
    for folder in find_superseded_folders(spark, arguments.folder, arguments.keep):
        print(folder)
    return OK


def stream(spark: SparkSession, arguments: Namespace) -> int:
    """Update a table from a stream of viewing files (JSON Lines) or search files (Parquet)."""
    folder = arguments.folder
    interval = arguments.interval
    if arguments.stream.startswith("content"):
        lines = read_lines(spark.readStream, arguments.source)
        if arguments.stream == "content-lines":
            query = append_content_lines(
                lines, f"{folder}/result", f"{folder}/checkpoint", interval
            )
        else:
            query = marts.maintain_content_stats(
                flatten_records(parse_lines(lines)), folder, interval
            )
    else:
        searches = read_file_stream(spark, arguments.source, schemas.SEARCH_EVENT)
        if arguments.stream == "hourly-searches":
            query = marts.maintain_hourly_searches(searches, folder, interval)
        elif arguments.keywords:
            query = marts.maintain_top_searches(
                searches, spark.read.parquet(arguments.keywords), folder, interval
            )
        else:
            raise ValueError("top-searches needs --keywords")
    query.awaitTermination()
    return OK


def run(spark: SparkSession, arguments: Namespace) -> int:
    """Run one job on a data folder, and preview the result or write it to Parquet."""
    job = JOBS[arguments.job]
    raw_options = dict(pair.split("=", 1) for pair in arguments.set)
    parsers = get_job_options(job)
    if not raw_options.keys() <= parsers.keys():
        raise ValueError(f"the options of {arguments.job} are {list(parsers)}")
    result = job(
        spark,
        arguments.data,
        **{name: parsers[name](text) for name, text in raw_options.items()},
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return (
        ASSERTION_FAILED
        if "should_error" in result.columns and has_errors(result)
        else OK
    )


def list_jobs() -> int:
    """List the jobs available to `run`, with their options."""
    for name, job in JOBS.items():
        options = "".join(f" [{option}]" for option in get_job_options(job))
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}{options}")
    return OK


def _build_report_settings(arguments: Namespace) -> ReportSettings:
    return ReportSettings(
        **{
            setting.name: getattr(arguments, setting.name)
            for setting in fields(ReportSettings)
        }
    )


def _get_source_formats(arguments: Namespace) -> dict[str, dict[str, bool]]:
    csv_options = {
        table: {"multi_line": True} for table in arguments.quoted_line_breaks
    }
    return csv_options | {"log_content": {"dated_by_path": arguments.dated_by_path}}


def _get_exit_code(report: DataFrame) -> int:
    _show_report(report)
    return ASSERTION_FAILED if has_errors(report) else OK


def _show_report(report: DataFrame) -> None:
    report.show(1000, truncate=100)
