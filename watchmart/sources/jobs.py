"""Ingestion job for contracts, the only source stored in its raw format in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmart.sources import ingest
from watchmart.sources.tables import table_location
from watchmart.workspace import get_output_folder


def ingest_contracts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest contracts into the bronze layer and return the written rows without lineage columns."""
    destination = destination or get_output_folder(spark, "bronze/user_contracts")
    bronze_df = ingest.ingest_contracts(
        spark, table_location(data_dir, "user_contracts"), destination
    )
    return bronze_df.drop(*ingest.LINEAGE_COLUMNS)
