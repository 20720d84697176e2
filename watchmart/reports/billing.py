"""Reports on the billing system's exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from watchmart.functions.periods import instant, to_utc_date
from watchmart.models import jobs as models
from watchmart.sources.tables import get_export_times, read_table


def plan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts that joined, left, switched or stayed in each export after the first, by old and new plan."""
    exports_df = read_table(spark, data_dir, "contract_exports")
    later_export_times = _to_timestamp_array(get_export_times(exports_df)[1:])
    # Each row is both the "after" state of its own export and the "before" state of the next export.
    next_export_time = array_min(
        F.filter(later_export_times, lambda ts: ts > col("exported_at"))
    )
    before_df = exports_df.select(
        "contract",
        next_export_time.alias("exported_at"),
        struct("plan_name").alias("before"),
    )
    after_df = exports_df.select(
        "contract", "exported_at", struct("plan_name").alias("after")
    )
    transitions_df = (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .filter(array_contains(later_export_times, col("exported_at")))
        .groupBy("contract", "exported_at")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    movement = (
        when(isnull("before"), "joined")
        .when(isnull("after"), "left")
        .when(col("before") == col("after"), "stayed")
        .otherwise("switched")
    )
    plan_cols = col("before.plan_name").alias("from_plan"), col(
        "after.plan_name"
    ).alias("to_plan")
    return transitions_df.groupBy(
        "exported_at", movement.alias("movement"), *plan_cols
    ).agg(count("*").alias("contracts"))


def watch_time_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time by content type and billing plan, using the latest export as of the viewing date.

    `is_billed` is false if the contract is missing from that export, no export exists yet, or `log_date` is null.
    """
    exports_df = read_table(spark, data_dir, "contract_exports")
    export_times_to_date = F.filter(
        _to_timestamp_array(get_export_times(exports_df)),
        lambda ts: to_utc_date(ts) <= col("log_date"),
    )
    viewing_df = (
        models.classify_content(spark, data_dir)
        .groupBy("contract", "log_date", "content_type")
        .agg(count("*").alias("logs"), F.sum("total_duration").alias("seconds"))
        .withColumn("exported_at", array_max(export_times_to_date))
    )
    billed_df = exports_df.select(
        "contract", "exported_at", "plan_name", lit(True).alias("listed")
    ).distinct()
    return (
        viewing_df.join(billed_df, ["contract", "exported_at"], "left")
        .groupBy(
            col("listed").isNotNull().alias("is_billed"), "plan_name", "content_type"
        )
        .agg(
            count_distinct("contract").alias("contracts"),
            F.sum("logs").alias("log_count"),
            F.sum("seconds").alias("total_duration"),
        )
    )


def _to_timestamp_array(timestamps: list[datetime]) -> Column:
    return array(*map(instant, timestamps)).cast("array<timestamp>")
