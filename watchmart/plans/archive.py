"""Pipeline that builds the daily viewing report from an archive of raw viewing files in dated folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from watchmart.models.content import classify_content
from watchmart.models.staging import clean_content_logs
from watchmart.sources.ingest import ingest_content_logs


def build_daily_viewing_report(
    spark: SparkSession, archive_dir: str, bronze_dir: str, pattern: str = "*"
) -> DataFrame:
    """Ingest an archive into `bronze_dir` and report records, distinct contracts and seconds per day and content type.

    A record's date comes from the first eight digits of its path relative to `archive_dir`. If no file matches, the
    job fails and the bronze table is left unchanged.
    """
    bronze_df = ingest_content_logs(
        spark, archive_dir, bronze_dir, pattern, dated_by_path=True
    )
    return (
        classify_content(clean_content_logs(bronze_df))
        .groupBy("log_date", "content_type")
        .agg(
            count("*").alias("log_count"),
            count_distinct("contract").alias("contracts"),
            F.sum("total_duration").alias("total_duration"),
        )
    )
