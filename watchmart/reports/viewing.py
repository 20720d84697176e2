"""Reports on viewing records and monthly view reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from watchmart.functions.keys import surrogate_key
from watchmart.functions.numeric import safe_add, safe_subtract
from watchmart.models import jobs as models
from watchmart.models.content import content_months, content_stats
from watchmart.operators.reshape import pivot, unpivot
from watchmart.operators.summaries import histogram
from watchmart.operators.unions import set_membership
from watchmart.sources.schemas import VIEW_TABLES

VIEW_KEY = ("user_id", "content_name", "screen_name", "report_month")


def unpivot_content_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the content mart to one row per contract and duration column, for charts by content type."""
    stats = content_stats(content_months(models.classify_content(spark, data_dir)))
    return unpivot(
        stats,
        ["contract", "active_days"],
        ["most_watch", "taste"],
        "long",
        value_name="duration",
    )


def duration_histogram(
    spark: SparkSession, data_dir: str, longest: int = 14_400, buckets: int = 24
) -> DataFrame:
    """Build a watch time histogram per content type, with equal-width buckets from 0 to `longest` seconds."""
    records = models.classify_content(spark, data_dir)
    counts = histogram(records, "total_duration", 0, longest, buckets, ["content_type"])
    return counts.withColumnRenamed("row_count", "log_count")


def compare_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user and title pair as viewed in May only, June only or both months."""
    views = models.stack_monthly_views(spark, data_dir)
    may, june = (
        views.filter(col("report_month") == month).select("user_id", "content_name")
        for month in (5, 6)
    )
    return set_membership(may, june, "may_only", "both", "june_only")


def generate_view_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a surrogate key per distinct `VIEW_KEY`, plus the legacy key that treats nulls as empty strings."""
    natural_keys = (
        models.stack_monthly_views(spark, data_dir).select(*VIEW_KEY).distinct()
    )
    return natural_keys.withColumns(
        {
            "view_key": surrogate_key(*VIEW_KEY),
            "legacy_key": surrogate_key(*VIEW_KEY, nulls_as_empty=True),
        }
    )


def compute_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and total views per title, and the May-to-June change as a difference and a ratio."""
    facts = models.view_facts(spark, data_dir)
    views = col("total_view")
    monthly_views = pivot(
        facts,
        ["content_name"],
        "report_month",
        list(VIEW_TABLES),
        then=views,
        otherwise=None,
        prefix="views_m",
    )
    return monthly_views.withColumns(
        {
            "total_views": safe_add("views_m4", "views_m5", "views_m6"),
            "june_change": safe_subtract("views_m6", "views_m5"),
            "june_ratio": try_divide("views_m6", "views_m5"),
        }
    )
