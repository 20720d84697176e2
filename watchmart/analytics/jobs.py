"""Job entry points that run each analysis on a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmart.analytics import (
    churn,
    engagement,
    estimates,
    households,
    keywords,
    recommendations,
    tastes,
    visits,
)
from watchmart.models import jobs as models
from watchmart.models import search
from watchmart.models.activity import build_activity_from_staging
from watchmart.models.content import content_months, content_stats
from watchmart.models.staging import Staging
from watchmart.settings import DEFAULT_SETTINGS
from watchmart.sinks.publish import publish_table
from watchmart.sources.schemas import VIEW_TABLES
from watchmart.workspace import get_output_folder

ACTIVITY_MONTHS = tuple(date(2022, month, 1) for month in (4, 5, 6, 7))
REPORT_DATES = tuple(date(2022, month, 1) for month in (5, 6, 7, 8))


def daily_active_users(
    spark: SparkSession,
    data_dir: str,
    start: date = ACTIVITY_MONTHS[0],
    end: date = REPORT_DATES[-1],
) -> DataFrame:
    """Count daily and weekly active users for every calendar day from `start` up to `end`."""
    staging = Staging.of_folder(spark, data_dir)
    return engagement.daily_active_users(
        build_activity_from_staging(staging), staging.contracts(), start, end
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ACTIVITY_MONTHS
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that was active in each of `months`."""
    staging = Staging.of_folder(spark, data_dir)
    return engagement.cohort_retention(
        build_activity_from_staging(staging), staging.registrations(), months
    )


def segment_history(
    spark: SparkSession, data_dir: str, report_dates: Sequence[date] = REPORT_DATES
) -> DataFrame:
    """Rebuild and publish each user's lifecycle segment history."""
    staging = Staging.of_folder(spark, data_dir)
    activity = build_activity_from_staging(staging)
    history = engagement.segment_history(
        activity, staging.registrations(), staging.contracts(), report_dates
    )
    return publish_table(history, "marts.segment_history")


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers connected through shared contracts or devices into households."""
    staging = Staging.of_folder(spark, data_dir)
    return households.link_households(
        staging.contracts(), staging.content(through="mac_address")
    )


def approx_title_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish viewer sketches per title and month, and estimate monthly and overall audiences from them."""
    sketches = estimates.build_audience_sketches(models.view_facts(spark, data_dir))
    return estimates.estimate_title_audience(
        publish_table(sketches, "marts.title_audience_sketches")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of watch time for each content type."""
    return estimates.estimate_duration_quantiles(
        models.classify_content(spark, data_dir)
    )


def unmapped_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List searched keywords that have no category, with usage counts to prioritize labelling."""
    search_counts = search.to_search_counts(
        Staging.of_folder(spark, data_dir).searches(through="keyword")
    )
    return keywords.unmapped_keywords(
        search.monthly_keyword_counts(search_counts),
        _load_keyword_labels(spark, data_dir),
    )


def learn_keyword_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict every keyword's category, and write predictions for unlabelled keywords to `folder` as new labels."""
    searches = Staging.of_folder(spark, data_dir).searches(through="keyword")
    predictions = keywords.predict_categories(
        keywords.build_keyword_examples(searches, _load_keyword_labels(spark, data_dir))
    )
    published = publish_table(predictions, "marts.keyword_predictions")
    keywords.write_new_labels(
        published, folder or get_output_folder(spark, "learned_keyword_mapping")
    )
    return published


def predict_search_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users who searched in June by their risk of not searching in July."""
    return churn.score_churn(
        churn.build_churn_examples(
            Staging.of_folder(spark, data_dir).searches(through="keyword")
        )
    )


def cluster_viewing_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into five clusters by their share of watch time per content type."""
    stats = content_stats(content_months(models.classify_content(spark, data_dir)))
    return tastes.cluster_tastes(tastes.compute_taste_shares(stats))


def sessionize_searches(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's searches into visits, with first and last keywords and an abandonment flag."""
    return visits.search_visits(
        Staging.of_folder(spark, data_dir).searches(through="category"), gap_minutes
    )


def search_to_view_conversion(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_SETTINGS.view_year
) -> DataFrame:
    """Compute search-to-view conversion per month and keyword, and flag keywords that match a known title."""
    searches = Staging.of_folder(spark, data_dir).searches(through="keyword")
    return visits.search_conversion(
        searches, models.view_facts(spark, data_dir), year, VIEW_TABLES
    )


def recommend_titles(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Recommend unseen titles to each viewer based on April and May views, and flag those watched in June."""
    facts = models.view_facts(spark, data_dir)
    recommended = recommendations.recommend_titles(
        facts.filter("report_month IN (4, 5)"), count
    )
    june_views = (
        facts.filter("report_month = 6")
        .selectExpr("user_id", "content_name", "true AS viewed")
        .distinct()
    )
    # Force a sort-merge join: titles compress so well that the planner would underestimate and broadcast June's views.
    evaluated = recommended.join(
        june_views.hint("merge"), ["user_id", "content_name"], "left"
    )
    return evaluated.selectExpr(
        "user_id", "position", "content_name", "viewed IS NOT NULL AS viewed_in_june"
    )


def _load_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.keyword_labels(models.keyword_dimension(spark, data_dir))
