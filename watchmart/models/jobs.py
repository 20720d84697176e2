"""Jobs that run each model on a data directory. The three marts are also published as `marts.<name>`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmart.models import activity, content, customers, search, views
from watchmart.models.staging import Staging
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.sinks.publish import publish_table


def clean_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts deduplicated to one owner and one device each."""
    return Staging.of_folder(spark, data_dir).contracts()


def clean_content_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each viewing record, if it has a contract."""
    return Staging.of_folder(spark, data_dir).content()


def clean_search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each search, if it has a valid timestamp and user."""
    return Staging.of_folder(spark, data_dir).searches()


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered user, with the earliest sign-up date and a surrogate key."""
    return Staging.of_folder(spark, data_dir).registrations()


def stack_monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the cleaned monthly view reports."""
    return Staging.of_folder(spark, data_dir).views()


def view_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view rows that have both a user and a title."""
    return views.view_facts(stack_monthly_views(spark, data_dir))


def search_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned searches without their technical columns."""
    return search.search_facts(
        Staging.of_folder(spark, data_dir).searches(through="network_type")
    )


def user_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users across registrations, contracts, searches and views."""
    staging = Staging.of_folder(spark, data_dir)
    searches = staging.searches(through="user_id")
    return customers.user_spine(
        staging.registrations(), staging.contracts(), searches, staging.views()
    )


def contract_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's representative contract, contract count and primary MAC address."""
    return customers.contract_rollup(clean_contracts(spark, data_dir))


def keyword_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category per keyword, ignoring case and surrounding whitespace."""
    return search.keyword_dimension(Staging.of_folder(spark, data_dir).keyword_map())


def monthly_top_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most searched keyword per calendar month."""
    search_counts = search.to_search_counts(
        Staging.of_folder(spark, data_dir).searches(through="keyword")
    )
    return search.monthly_top_search(
        search.search_months(search.monthly_keyword_counts(search_counts))
    )


def categorize_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly top keyword with its category."""
    return search.categorize_searches(
        monthly_top_search(spark, data_dir), keyword_dimension(spark, data_dir)
    )


def view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total views, number of months with views and latest view month."""
    return views.view_summary(views.view_rollup(stack_monthly_views(spark, data_dir)))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known user's primary MAC address and latest search time."""
    staging = Staging.of_folder(spark, data_dir)
    searches = staging.searches(through="user_id")
    return customers.device_summary(
        staging.contracts(), searches, staging.registrations(), staging.views()
    )


def loyalty_metrics(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active user's first and last active dates, active day count, recency and tenure."""
    return activity.loyalty_metrics(
        _build_timeline(Staging.of_folder(spark, data_dir), settings)
    )


def lifecycle_segments(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every known user's lifecycle segment."""
    staging = Staging.of_folder(spark, data_dir)
    users = customers.with_subscription(
        _build_timeline(staging, settings), staging.contracts()
    )
    segmented = customers.with_lifecycle_segment(users, settings)
    return segmented.select("user_id", "is_subscriber", "customer_lifecycle_segment")


def classify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing record with the content type of its app."""
    return content.classify_content(clean_content_logs(spark, data_dir))


def content_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the content mart: viewing statistics per contract."""
    stats = content.content_stats(
        content.content_months(classify_content(spark, data_dir))
    )
    return publish_table(stats, "marts.content_stats")


def search_taste(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the search mart: the change in each user's top category between two months."""
    taste = search.search_taste(
        monthly_top_search(spark, data_dir),
        keyword_dimension(spark, data_dir),
        settings,
    )
    return publish_table(taste, "marts.search_taste")


def customer_360(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the customer mart: one consolidated profile per user."""
    rollups = customers.Rollups.of(Staging.of_folder(spark, data_dir)).materialized()
    return publish_table(
        customers.customer_360(rollups, settings), "marts.customer_360"
    )


def _build_timeline(staging: Staging, settings: ReportSettings) -> DataFrame:
    return activity.user_timeline(
        activity.build_activity_from_staging(staging, settings),
        staging.registrations(),
        settings,
    )
