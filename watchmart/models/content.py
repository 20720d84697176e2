"""Content classification and viewing metrics per contract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    when,
)

from watchmart.functions.day_masks import day_count, to_day_mask, truncate_to_month
from watchmart.functions.text import slugify

# The content types (TV, films, sport, children, entertainment) and the apps that serve them.
# Order matters: a tie for the most watched type goes to the one listed first.
APPS_BY_TYPE = {
    "Truyen Hinh": ("CHANNEL", "DSHD", "KPLUS", "KPlus"),
    "Phim Truyen": ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    "The Thao": ("SPORT",),
    "Thieu Nhi": ("CHILD",),
    "Giai Tri": ("RELAX",),
}
UNKNOWN_TYPE = "Other"
NOTHING_WATCHED = "None"

DURATION_COLUMNS = {label: f"duration_{slugify(label)}" for label in APPS_BY_TYPE}


def content_type(apps_by_type: Mapping[str, Sequence[str]] = APPS_BY_TYPE) -> Column:
    """Map `app_name` to a content type. Matching is exact, including case and whitespace."""
    matches = [
        when(col("app_name").isin(*apps), label) for label, apps in apps_by_type.items()
    ]
    return coalesce(*matches, lit(UNKNOWN_TYPE))


def classify_content(
    content: DataFrame, apps_by_type: Mapping[str, Sequence[str]] = APPS_BY_TYPE
) -> DataFrame:
    """Label cleaned viewing records with their `content_type`."""
    return content.select(
        "log_id",
        "contract",
        "log_date",
        "total_duration",
        content_type(apps_by_type).alias("content_type"),
    )


def content_months(classified: DataFrame) -> DataFrame:
    """Aggregate viewing to one row per contract and month. This is the marts' only scan of the log.

    `day_mask` holds the days with any viewing. `typed_day_mask` and the durations cover only known content
    types, and are null for a month without them.
    """
    type_column = col("content_type")
    is_known_type = type_column != UNKNOWN_TYPE
    return classified.groupBy(
        "contract", truncate_to_month("log_date").alias("month")
    ).agg(
        bit_or(to_day_mask("log_date")).alias("day_mask"),
        bit_or(when(is_known_type, to_day_mask("log_date"))).alias("typed_day_mask"),
        *(
            F.sum(
                when(type_column == label, col("total_duration")).when(is_known_type, 0)
            ).alias(name)
            for label, name in DURATION_COLUMNS.items()
        ),
    )


def most_watched() -> Column:
    """Return the content type with the longest duration, or `NOTHING_WATCHED` if no duration is positive."""
    max_duration = greatest(*DURATION_COLUMNS.values())
    top_type = coalesce(
        *(
            when(col(name) == max_duration, label)
            for label, name in DURATION_COLUMNS.items()
        )
    )
    return when(max_duration > 0, top_type).otherwise(NOTHING_WATCHED)


def taste_profile() -> Column:
    """Return the content types with a positive duration, sorted alphabetically and joined with hyphens."""
    return concat_ws(
        "-",
        *(
            when(col(name) > 0, label)
            for label, name in sorted(DURATION_COLUMNS.items())
        ),
    )


def with_preferences(durations: DataFrame) -> DataFrame:
    return durations.withColumns(
        {"most_watch": most_watched(), "taste": taste_profile()}
    )


def content_stats(contract_months: DataFrame) -> DataFrame:
    """Build the content mart: active days, duration per type, most watched type and taste profile per contract."""
    totals = (
        contract_months.filter("typed_day_mask IS NOT NULL")
        .groupBy("contract")
        .agg(
            F.sum(day_count("typed_day_mask")).alias("active_days"),
            *(F.sum(name).alias(name) for name in DURATION_COLUMNS.values()),
        )
    )
    return with_preferences(totals)


def watch_time_per_user(content: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each user's watched contract count, record count and total seconds across all apps and owned contracts."""
    per_contract = content.groupBy("contract").agg(
        count("*").alias("logs"), F.sum("total_duration").alias("seconds")
    )
    user_contracts = (
        contracts.select("contract", "user_id")
        .distinct()
        .join(per_contract, "contract")
    )
    return user_contracts.groupBy("user_id").agg(
        count("*").alias("watched_contracts"),
        F.sum("logs").alias("log_count"),
        F.sum("seconds").alias("total_duration"),
    )
