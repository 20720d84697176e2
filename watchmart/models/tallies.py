"""Additive aggregates of the content and search logs that support retractions, for incremental mart updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, zeroifnull

from watchmart.functions.day_masks import truncate_to_month
from watchmart.loads.changelog import AggregateSpec
from watchmart.models import content, search, staging


def _content_measures(winners: DataFrame) -> DataFrame:
    weight = col("weight")
    duration = col("total_duration")
    return staging.to_valid_content(winners).select(
        "contract",
        "log_date",
        content.content_type().alias("content_type"),
        weight.alias("records"),
        when(duration.isNotNull(), weight).otherwise(0).alias("timed_records"),
        zeroifnull(weight * duration).alias("seconds"),
    )


def _daily_search_measures(winners: DataFrame) -> DataFrame:
    return search.to_search_counts(staging.to_valid_searches(winners), col("weight"))


def _monthly_search_measures(winners: DataFrame) -> DataFrame:
    return (
        _daily_search_measures(winners)
        .withColumn("month", truncate_to_month("day"))
        .drop("day")
    )


_search_versions = partial(staging.search_versions, through="keyword")

CONTENT_BY_DAY = AggregateSpec(
    staging.content_versions,
    _content_measures,
    ("contract", "log_date", "content_type"),
)
SEARCHES_BY_DAY = AggregateSpec(
    _search_versions, _daily_search_measures, ("user_id", "day", "keyword")
)
SEARCHES_BY_MONTH = AggregateSpec(
    _search_versions, _monthly_search_measures, ("user_id", "month", "keyword")
)


def content_months_from_totals(totals: DataFrame) -> DataFrame:
    """Derive `content_months` from `CONTENT_BY_DAY` totals. Seconds are treated as null if no record has a duration."""
    return content.content_months(
        totals.withColumn(
            "total_duration", expr("if(timed_records > 0, seconds, NULL)")
        )
    )


def search_months_from_totals(totals: DataFrame) -> DataFrame:
    """Derive `search_months` from `SEARCHES_BY_DAY` totals."""
    return search.search_months(search.monthly_keyword_counts(totals))


def top_searches_from_totals(totals: DataFrame) -> DataFrame:
    """Derive `monthly_top_search` from `SEARCHES_BY_MONTH` totals."""
    return search.monthly_top_search(
        totals.groupBy("user_id", "month").agg(search.top_keyword())
    )
