"""Entry points for warehouse jobs that read from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmart.models.staging import Staging
from watchmart.plans.customer_updates import IncrementalCustomerMart
from watchmart.plans.refresh import get_referenced_models, check_warehouse
from watchmart.plans.warehouse import Warehouse
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.sources.ingest import INGESTION_JOBS
from watchmart.sources.tables import read_as_bronze
from watchmart.workspace import get_output_folder, create_scratch_folder


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish all models, and return an inventory with their row counts."""
    warehouse = Warehouse(spark, folder or get_output_folder(spark, "warehouse"))
    warehouse.build(Staging.of_folder(spark, data_dir), settings)
    warehouse.publish()
    return warehouse.inventory()


def run_quality_suite(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    store_failures: bool = False,
) -> DataFrame:
    """Run all data-quality assertions against an unpublished trial build of the models."""
    warehouse = Warehouse(spark, folder or get_output_folder(spark, "trial_warehouse"))
    warehouse.build(Staging.of_folder(spark, data_dir), only=get_referenced_models())
    return check_warehouse(warehouse, store_failures=store_failures)


def refresh_customer_360_incremental(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    late_from: date = date(2022, 7, 15),
) -> DataFrame:
    """Run an initial load of the customer mart, then incrementally apply late-arriving data.

    The second batch contains June's views and the searches with a `folder_date` on or after `late_from`.
    These are the first two runs of an `IncrementalCustomerMart`, so `folder` must be new.
    """
    tables = {name: read_as_bronze(spark, data_dir, name) for name in INGESTION_JOBS}
    views_df = tables.pop("views_june")
    searches_df = tables.pop("log_search")
    is_late = col("folder_date") >= late_from
    mart = IncrementalCustomerMart(
        spark, folder or create_scratch_folder(spark, "customer-mart")
    )
    mart.apply(1, {**tables, "log_search": searches_df.filter(~is_late)})
    return mart.apply(
        2, {"views_june": views_df, "log_search": searches_df.filter(is_late)}
    )
