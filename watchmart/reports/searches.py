"""Reports on the search log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    bool_or,
    col,
    concat,
    concat_ws,
    desc,
    instr,
    length,
    lit,
    posexplode,
    replace,
    right,
)

from watchmart.functions.text import split_part
from watchmart.models.staging import Staging
from watchmart.operators.reshape import blank_to_null, pivot, select_except
from watchmart.operators.summaries import list_agg, top_values
from watchmart.sources.tables import read_table

MAIN_PLATFORMS = ("android", "ios", "web", "smart-tv", "Set Top Box")


def top_keywords(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top keywords ordered by search count, without normalizing them."""
    searches = (
        Staging.of_folder(spark, data_dir)
        .searches(through="keyword")
        .filter("keyword IS NOT NULL")
    )
    return top_values(searches, "keyword", limit).withColumnRenamed(
        "measure", "searches"
    )


def pivot_searches_by_platform(
    spark: SparkSession, data_dir: str, platforms: Sequence[str] = MAIN_PLATFORMS
) -> DataFrame:
    """Count searches per user, pivoted into one column per platform."""
    searches = Staging.of_folder(spark, data_dir).searches(through="platform")
    return pivot(searches, ["user_id"], "platform", platforms, prefix="on_")


def user_search_digest(
    spark: SparkSession, data_dir: str, keywords: int = 5
) -> DataFrame:
    """Summarize each user's searches for support staff: recent keywords, voice search usage and a sample platform."""
    searches = Staging.of_folder(spark, data_dir).searches(through="platform")
    user_stats = searches.groupBy("user_id").agg(
        bool_or(col("category") == "voice").alias("used_voice"),
        F.min("platform").alias("example_platform"),
    )
    recent_keywords = list_agg(
        searches,
        ["user_id"],
        "keyword",
        [desc("datetime"), asc("keyword")],
        keywords,
        "|",
    )
    return user_stats.join(recent_keywords, "user_id", "left").select(
        "user_id",
        col("keyword").alias("recent_keywords"),
        "used_voice",
        "example_platform",
    )


def split_user_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each search's `PLAN:channel` entries and parse them into fields that help detect malformed values."""
    searches = Staging.of_folder(spark, data_dir).searches()
    entries = searches.select(
        "event_id", "user_id", posexplode("user_plans_map").alias("index", "entry")
    )
    return entries.filter("entry IS NOT NULL").select(
        "event_id",
        (col("index") + 1).alias("entry_number"),
        split_part("entry", ":", 1).alias("plan_name"),
        split_part("entry", ":", 2).alias("channel"),
        split_part("entry", ":", -1).alias("last_piece"),
        instr("entry", ":").alias("colon_at"),
        length("entry").alias("entry_length"),
        right("entry", lit(3)).alias("ending"),
        concat_ws("/", "user_id", replace("entry", lit(":"), lit("-"))).alias("label"),
    )


def build_search_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two arrays per search: its device tags, and its plans, device tags and category combined.

    The combined array is null if the plans are null.
    """
    device_tags = array("platform", "network_type")
    all_tags = concat("user_plans_map", array_append(device_tags, col("category")))
    searches = Staging.of_folder(spark, data_dir).searches()
    return searches.select(
        "event_id", device_tags.alias("device_tags"), all_tags.alias("all_tags")
    )


def standardize_search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw search log for joins: drop technical columns, prefix names and convert blank strings to null."""
    searches = read_table(spark, data_dir, "log_search")
    return blank_to_null(
        select_except(
            searches, ["PROXY_ISP", "Action", "userPlansMap"], prefix="search_"
        )
    )
