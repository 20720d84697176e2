"""Sessionize searches into visits and measure search-to-view conversion."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    month,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from watchmart.functions.periods import MICROS_PER_PERIOD, to_utc_date
from watchmart.functions.text import normalize_keyword
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize

# Event category of an abandoned search.
CANCELLED = "cancel"


def search_visits(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per user visit, starting a new visit after more than `gap_minutes` of inactivity.

    Searches are pre-aggregated into time buckets of `gap_minutes`, so no bucket spans two visits. Each window
    partition then holds one row per bucket in which the user was active, regardless of search volume.
    """
    gap_micros = gap_minutes * MICROS_PER_PERIOD["minute"]
    bucket = floor(unix_seconds("datetime") / (60 * gap_minutes)).alias("slot")
    event = struct("datetime", "event_id", "keyword", "category")
    keyword_stats = searches.groupBy("user_id", bucket, "keyword").agg(
        count("*").alias("searches"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
    )
    keyword_stats = materialize(keyword_stats, "slot-keywords")

    buckets = keyword_stats.groupBy("user_id", "slot").agg(
        unix_micros(F.min("first.datetime")).alias("opens"),
        unix_micros(F.max("last.datetime")).alias("closes"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_visit = col("opens") - lag("closes").over(user_window) <= gap_micros
    flagged = buckets.withColumn("begins", when(is_same_visit, 0).otherwise(1))
    visit_numbers = flagged.select(
        "user_id", "slot", F.sum("begins").over(user_window).alias("visit_number")
    )

    has_keyword = col("keyword").isNotNull()
    return (
        lookup_join(keyword_stats, visit_numbers, ["user_id", "slot"])
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("first.datetime").alias("started_at"),
            F.max("last.datetime").alias("ended_at"),
            F.sum("searches").alias("searches"),
            count_distinct("keyword").alias("distinct_keywords"),
            F.min(when(has_keyword, col("first")))["keyword"].alias("first_keyword"),
            F.max(when(has_keyword, col("last")))["keyword"].alias("last_keyword"),
            F.max("last")["category"].eqNullSafe(CANCELLED).alias("abandoned"),
        )
    )


def search_conversion(
    searches: DataFrame, view_facts: DataFrame, year: int, months: Collection[int]
) -> DataFrame:
    """Compute, per month and normalized keyword, the share of searchers who viewed a matching title that month."""
    search_date = to_utc_date("datetime")
    user_searches = (
        searches.filter(
            (F.year(search_date) == year) & month(search_date).isin(*months)
        )
        .withColumns(
            {
                "report_month": month(search_date).cast("long"),
                "keyword": normalize_keyword("keyword"),
            }
        )
        .groupBy("report_month", "keyword", "user_id")
        .agg(count("*").alias("searches"))
        .filter("keyword <> ''")
    )
    titles = view_facts.withColumn("keyword", normalize_keyword("content_name"))
    user_views = titles.filter("total_view > 0").select(
        "report_month", "keyword", "user_id", lit(True).alias("watched")
    )
    keyword_counts = (
        user_searches.join(
            user_views.distinct(), ["report_month", "keyword", "user_id"], "left"
        )
        .groupBy("report_month", "keyword")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("searchers"),
            count("watched").alias("viewers"),
        )
    )
    return keyword_counts.join(
        titles.select("keyword", lit(True).alias("known")).distinct(), "keyword", "left"
    ).selectExpr(
        "report_month",
        "keyword",
        "searches",
        "searchers",
        "known IS NOT NULL AS known_title",
        "viewers AS converted_searchers",
        "viewers / searchers AS conversion_rate",
    )
