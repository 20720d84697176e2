"""View facts and per-user aggregates from the monthly view reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, bit_count, bit_or, col, explode_outer, expr

IS_VIEW_FACT = "user_id IS NOT NULL AND content_name IS NOT NULL"


def view_facts(views: DataFrame) -> DataFrame:
    """Return the report rows that have both a user and a title."""
    return views.filter(IS_VIEW_FACT)


def view_rollup(views: DataFrame) -> DataFrame:
    """Return one row per user in the reports, with the total views and month bitmask of their view facts.

    Bit m of `month_mask` represents month m, which avoids the second shuffle of a distinct count. It is null
    for a user who appears only in rows without a title.
    """
    return views.groupBy("user_id").agg(
        expr(f"sum(total_view) FILTER (WHERE {IS_VIEW_FACT})").alias("total_views"),
        expr(
            f"bit_or(shiftleft(1, int(report_month))) FILTER (WHERE {IS_VIEW_FACT})"
        ).alias("month_mask"),
    )


def merge_view_rollups(rollups: DataFrame) -> DataFrame:
    """Merge the unioned rollups of several batches into one row per user."""
    return rollups.groupBy("user_id").agg(
        F.sum("total_views").alias("total_views"),
        bit_or("month_mask").alias("month_mask"),
    )


def fact_months(views: DataFrame) -> DataFrame:
    """Return each report row's `user_id` and `report_month`. The month is null unless the row is a view fact."""
    return views.selectExpr(
        "user_id", f"if({IS_VIEW_FACT}, report_month, NULL) AS report_month"
    )


def fact_months_from_rollup(rollup: DataFrame) -> DataFrame:
    """Derive deduplicated `fact_months` from a rollup."""
    return rollup.select(
        "user_id", explode_outer(_months_in_mask()).alias("report_month")
    )


def view_summary(rollup: DataFrame) -> DataFrame:
    """Return the total views, active month count and latest month of each user with a view fact."""
    return rollup.filter("month_mask IS NOT NULL").select(
        "user_id",
        col("total_views").alias("total_views_all_time"),
        bit_count("month_mask").cast("long").alias("active_months_count"),
        array_max(_months_in_mask()).cast("long").alias("latest_view_month"),
    )


def _months_in_mask() -> Column:
    return expr("filter(sequence(1, 12), month -> bit_get(month_mask, month) = 1)")
