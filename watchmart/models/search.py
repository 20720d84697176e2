"""Search models: each user's top keywords, their categories and the changes between months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, struct, when

from watchmart.functions.day_masks import to_day_mask, truncate_to_month
from watchmart.functions.periods import instant, start_of_day, to_utc_date
from watchmart.functions.text import normalize_keyword
from watchmart.operators.joins import lookup_join
from watchmart.operators.ranking import greatest_per_key
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings

SEARCH_FACT_COLUMNS = (
    "event_id",
    "user_id",
    "datetime AS search_datetime",
    "keyword",
    "category",
    "platform",
    "network_type",
)

# The default category for unmapped keywords, and the possible values of `taste_status`.
UNKNOWN_CATEGORY = "Other"
TASTE_STATUSES = NEW, CHURNED, UNCHANGED, CHANGED = (
    "New",
    "Churned",
    "Unchanged",
    "Changed",
)


def search_facts(searches: DataFrame) -> DataFrame:
    """Select the analyst-facing columns from cleaned searches."""
    return searches.selectExpr(*SEARCH_FACT_COLUMNS)


def keyword_dimension(keyword_map: DataFrame) -> DataFrame:
    """Deduplicate by normalized keyword, keeping the original spelling. Conflicts resolve to the maximum category."""
    return greatest_per_key(
        keyword_map, [normalize_keyword("keyword")], ["category_std", "keyword"]
    )


def keyword_labels(keyword_dim: DataFrame) -> DataFrame:
    """Return a lookup from `normalized_keyword` to `category`, excluding null categories."""
    labelled = keyword_dim.filter("category_std IS NOT NULL")
    return labelled.select(
        normalize_keyword("keyword").alias("normalized_keyword"),
        col("category_std").alias("category"),
    )


def to_search_counts(searches: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Project cleaned searches to `user_id`, `day`, `keyword` and an additive `searches` count."""
    return searches.select(
        "user_id",
        to_utc_date("datetime").alias("day"),
        "keyword",
        lit(weight).alias("searches"),
    )


def monthly_keyword_counts(search_counts: DataFrame) -> DataFrame:
    """Return the search count and active-day bitmask per user, month and keyword."""
    return search_counts.groupBy(
        "user_id", truncate_to_month("day").alias("month"), "keyword"
    ).agg(
        F.sum("searches").alias("searches"),
        bit_or(to_day_mask("day")).alias("day_mask"),
    )


def top_keyword() -> Column:
    """Aggregate counts to `most_search`, the most frequent non-null keyword. Ties go to the one that sorts first."""
    sort_key = when(col("keyword").isNotNull(), struct(-col("searches"), "keyword"))
    return F.min(sort_key)["keyword"].alias("most_search")


def search_months(keyword_counts: DataFrame) -> DataFrame:
    """Roll up `monthly_keyword_counts` to each user's active-day bitmask and top keyword per month."""
    return keyword_counts.groupBy("user_id", "month").agg(
        bit_or("day_mask").alias("day_mask"), top_keyword()
    )


def monthly_top_search(monthly_searches: DataFrame) -> DataFrame:
    """Return each user's most searched keyword per month, as typed. Months without a keyword are omitted."""
    with_keyword = monthly_searches.filter("most_search IS NOT NULL")
    return with_keyword.select(
        "user_id", start_of_day("month").alias("report_month"), "most_search"
    )


def categorize_searches(top_searches: DataFrame, keyword_dim: DataFrame) -> DataFrame:
    """Add the `category` of each top keyword."""
    with_join_key = top_searches.withColumn(
        "normalized_keyword", normalize_keyword("most_search")
    )
    labelled = lookup_join(
        with_join_key,
        keyword_labels(keyword_dim),
        ["normalized_keyword"],
        "left",
        costly_rows=True,
    )
    return labelled.select(
        *top_searches.columns,
        coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category"),
    )


def month_column(name: str, month: date) -> str:
    """Return the search mart's column name for a month, such as `category_m6`."""
    return f"{name}_m{month.month}"


def search_taste(
    top_searches: DataFrame,
    keyword_dim: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the search mart: each user's top keyword and category in two months, with a change status."""
    months = (settings.earlier_month, settings.later_month)
    report_month = col("report_month")
    categorized = categorize_searches(
        top_searches.filter(report_month.isin(*map(instant, months))), keyword_dim
    )
    pivoted = categorized.groupBy("user_id").agg(
        *(
            F.max(when(report_month == instant(month), col(name))).alias(
                month_column(name, month)
            )
            for name in ("most_search", "category")
            for month in months
        )
    )
    before, after = (col(month_column("category", month)) for month in months)
    status = (
        when(before.isNull(), NEW)
        .when(after.isNull(), CHURNED)
        .when(before == after, UNCHANGED)
    )
    return pivoted.withColumn("taste_status", status.otherwise(CHANGED))
