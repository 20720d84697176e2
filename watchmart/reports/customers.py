"""Dashboard summaries of the customer and search marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from watchmart.models import jobs as models
from watchmart.models.customers import Rollups, customer_360
from watchmart.models.search import CHURNED, search_taste
from watchmart.models.staging import Staging
from watchmart.operators.summaries import with_share
from watchmart.operators.unions import union_relations
from watchmart.sources.tables import read_table


def summarize_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user counts and engagement metrics by lifecycle segment and primary content category."""
    customers_df = customer_360(
        Rollups.of(Staging.of_folder(spark, data_dir)).materialized()
    )
    segments_df = customers_df.groupBy(
        "customer_lifecycle_segment", "primary_content_category"
    ).agg(
        count("*").alias("users"),
        count_if(col("taste_status") == CHURNED).alias("churned_searchers"),
        F.sum("viewership_total_views").alias("total_views"),
        avg("total_active_days_count").alias("mean_active_days"),
    )
    return with_share(
        segments_df, "users", ["customer_lifecycle_segment"], "share_of_segment"
    )


def taste_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by June-to-July search category transition. June is null for new users, July for churned users."""
    taste_df = search_taste(
        models.monthly_top_search(spark, data_dir),
        models.keyword_dimension(spark, data_dir),
    )
    transitions_df = taste_df.groupBy("category_m6", "category_m7").agg(
        count("*").alias("users")
    )
    return with_share(transitions_df, "users", ["category_m6"], "share")


def union_activity_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw searches, sessions and June views with a non-null `user_id`, labelling each row with its source."""
    return union_relations(
        {
            name: read_table(spark, data_dir, name)
            for name in ("log_search", "app_sessions", "views_june")
        },
        include=["user_id", "platform", "keyword", "started_at", "totalview"],
        types={"totalview": "decimal(28,6)"},
        where="user_id IS NOT NULL",
    )
