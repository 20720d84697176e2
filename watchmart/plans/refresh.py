"""Full refresh pipeline, from raw files to published marts and a data-quality report."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmart.models.staging import Staging
from watchmart.plans.warehouse import VIEW_MODELS, Warehouse
from watchmart.quality.assertions import (
    Assertion,
    ModelRef,
    ModelSubset,
    run_assertions,
)
from watchmart.quality.suite import WAREHOUSE_ASSERTIONS
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.catalog import BRONZE_SCHEMA, get_bronze_tables, register_tables
from watchmart.sources.ingest import FAILED, ingest_all

logger = logging.getLogger(__name__)


class IngestionError(RuntimeError):
    """Raised when ingesting a source fails, since building the models would then mix stale and fresh data."""


class RefreshResult(NamedTuple):
    ingestion: DataFrame
    quality: DataFrame
    customer_360: DataFrame


def build_staging_from_bronze(spark: SparkSession, bronze_root: str) -> Staging:
    """Register the bronze tables in the catalog and return a staging layer that reads from them."""
    register_tables(spark, get_bronze_tables(bronze_root), full_refresh=True)
    return Staging(lambda table: spark.table(f"{BRONZE_SCHEMA}.{table}"))


def get_referenced_models(
    assertions: Sequence[Assertion] = WAREHOUSE_ASSERTIONS,
) -> set[str]:
    """Return the names of the models that the assertions test or use as lookups."""
    parent_models = {
        value.name
        for a in assertions
        for value in a.arguments.values()
        if isinstance(value, ModelRef)
    }
    return parent_models | {assertion.model for assertion in assertions}


def check_warehouse(
    warehouse: Warehouse,
    assertions: Sequence[Assertion] = WAREHOUSE_ASSERTIONS,
    store_failures: bool = False,
) -> DataFrame:
    """Run assertions on the latest build and write the report, and optionally failing rows, to `<folder>/quality`."""
    spark = warehouse.spark
    quality_dir = f"{warehouse.folder}/quality"
    names = get_referenced_models(assertions)
    subsets = {
        name: ModelSubset(VIEW_MODELS[name].base, VIEW_MODELS[name].where)
        for name in names & VIEW_MODELS.keys()
    }
    models = {
        name: warehouse.read(name)
        for name in names | {subset.base for subset in subsets.values()}
    }
    report_df = run_assertions(
        spark,
        models,
        assertions,
        f"{quality_dir}/failures" if store_failures else None,
        subsets,
    )
    for row in report_df.filter("should_warn").collect():
        logger.warning(
            "%s.%s fails %s: %s failures",
            row.model,
            row.column_name,
            row.test,
            row.failures,
        )
    return VersionedTable(spark, f"{quality_dir}/report").replace(report_df.coalesce(1))


def refresh_all(
    spark: SparkSession,
    raw_root: str,
    bronze_root: str,
    warehouse_root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    store_failures: bool = False,
    ingest_overrides: Mapping[str, Mapping[str, object]] | None = None,
) -> RefreshResult:
    """Ingest and register all sources, then build, publish and validate all models.

    Failed assertions are reported but do not block publishing. Every step fully overwrites its output, so an
    interrupted run can safely be restarted.
    """
    ingestion_df = ingest_all(spark, raw_root, bronze_root, ingest_overrides)
    if failures := ingestion_df.filter(col("status") == FAILED).collect():
        raise IngestionError(
            "; ".join(f"{row.bronze_table}: {row.error}" for row in failures)
        )
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.build(build_staging_from_bronze(spark, bronze_root), settings)
    warehouse.publish()
    quality_df = check_warehouse(warehouse, store_failures=store_failures)
    return RefreshResult(ingestion_df, quality_df, warehouse.read("customer_360"))
