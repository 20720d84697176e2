"""Data quality jobs for the source tables in a data directory. A check passes if it returns no rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from watchmart.functions.periods import instant, to_utc_date
from watchmart.models.content import APPS_BY_TYPE
from watchmart.models.staging import Staging, search_time
from watchmart.operators.unions import union_relations
from watchmart.quality import checks, comparisons, losses, sequences
from watchmart.quality.assertions import run_assertions, with_grades
from watchmart.quality.source_suite import (
    SOURCE_ASSERTIONS,
    load_audited_tables,
    get_latest_export,
)
from watchmart.sources.tables import read_as_bronze, read_sessions, read_table

# Values written to the search log by test traffic and outdated clients.
FORBIDDEN_SEARCH_VALUES = {
    "action": ("debug", "test"),
    "networktype": ("WIFI", "unknown"),
    "user_id": ("NULL", "null"),
}

# Maps each source to the load time column and row filter used to measure its freshness.
FRESHNESS_SOURCES = {
    "log_content": ("log_date", "true"),
    "log_search": ("folder_date", "true"),
    "contract_exports": ("exported_at", "true"),
    "app_sessions": ("received_at", "user_id IS NOT NULL"),
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that still have duplicates after cleaning because the source formats them inconsistently."""
    return checks.check_unique(
        Staging.of_folder(spark, data_dir).contracts(), "contract"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing records whose `log_date` is null because the source filename contains no date."""
    return checks.check_not_null(
        Staging.of_folder(spark, data_dir).content(through="contract"), "log_date"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app names in the raw viewing log with no content type mapping. The content mart excludes these."""
    mapped_apps = [app for apps in APPS_BY_TYPE.values() for app in apps]
    return checks.check_accepted_values(
        read_as_bronze(spark, data_dir, "log_content"), "app_name", mapped_apps
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose `user_id` has no matching registration."""
    staging = Staging.of_folder(spark, data_dir)
    return comparisons.check_relationships(
        staging.contracts(), "user_id", staging.registrations(), costly_rows=True
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw viewing records whose daily watch time is negative or exceeds 24 hours."""
    return checks.check_range(
        read_as_bronze(spark, data_dir, "log_content"), "total_duration", 0, 86_400
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw searches dated more than a day after their `folder_date`, which indicates device clock skew."""
    searches_df = read_table(spark, data_dir, "log_search").select(
        "eventid", "datetime", "platform", "folder_date"
    )
    return checks.check_expression(
        searches_df, datediff(to_utc_date(search_time()), "folder_date") <= 1
    )


def check_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forbidden values found in the raw search log."""
    return checks.check_rejected_values(
        read_table(spark, data_dir, "log_search"), FORBIDDEN_SEARCH_VALUES
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw searches with a blank keyword, flagging those that are empty even before trimming."""
    blank_df = checks.check_not_empty(
        read_table(spark, data_dir, "log_search"), "keyword"
    )
    return blank_df.select(
        "eventid",
        "folder_date",
        "keyword",
        (col("keyword") == "").alias("fails_untrimmed"),
    )


def check_group_columns(
    spark: SparkSession, data_dir: str, at_least: float = 0.9
) -> DataFrame:
    """Return platforms whose `networktype` is always null, has a low fill rate or is constant."""
    searches_df = read_table(spark, data_dir, "log_search")
    return checks.check_groups(
        searches_df, "networktype", ["platform"], at_least=at_least
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of user, title, screen and month in the view reports."""
    views_df = Staging.of_folder(spark, data_dir).views()
    return checks.check_unique_combination(
        views_df, ["user_id", "content_name", "screen_name", "report_month"]
    )


def check_relationships_where(
    spark: SparkSession, data_dir: str, billed_before: date = date(2022, 6, 1)
) -> DataFrame:
    """Return records with positive watch time whose contract has no owner in any export before `billed_before`."""
    return comparisons.check_relationships(
        Staging.of_folder(spark, data_dir)
        .content()
        .select("log_id", "contract", "total_duration"),
        "contract",
        read_table(spark, data_dir, "contract_exports"),
        where="total_duration > 0",
        parent_where=(col("exported_at") < instant(billed_before))
        & col("user_id").isNotNull(),
        costly_rows=True,
    )


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the cleaned contracts table and the latest billing export."""
    latest_export_df = get_latest_export(
        read_table(spark, data_dir, "contract_exports")
    )
    return comparisons.check_equality(
        Staging.of_folder(spark, data_dir).contracts(), latest_export_df
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose report row count changed from May to June, and those whose count did not increase."""
    may_df, june_df = (
        read_table(spark, data_dir, name) for name in ("views_may", "views_june")
    )
    return comparisons.check_row_counts(may_df, june_df, ["contentname"])


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose viewing record counts differ before and after cleaning."""
    staging = Staging.of_folder(spark, data_dir)
    raw_df = staging.bronze("log_content")
    clean_df = staging.content(through="contract")
    return comparisons.check_cardinality(
        raw_df, "contract", clean_df, sides=("raw", "clean")
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose time range is invalid or overlaps the same user's next session."""
    sessions_df = read_sessions(spark, data_dir, "user_id", "started_at", "ended_at")
    failing_df = sequences.check_exclusive_ranges(
        sessions_df, "started_at", "ended_at", ["user_id"], ["session_id"]
    )
    return failing_df.withColumnRenamed("clashes_with_next", "overlaps_next")


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the registration export's row index, which indicate missing or duplicate rows."""
    registrations_df = read_table(spark, data_dir, "user_registrations")
    return sequences.check_sequential(registrations_df, "_c0").toDF(
        "row_index", "previous_index"
    )


def check_recency(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2022, 8, 1),
    days: int = 7,
) -> DataFrame:
    """Return platforms whose latest search is more than `days` days old."""
    searches_df = Staging.of_folder(spark, data_dir).searches(through="platform")
    return checks.check_recency(searches_df, "datetime", "day", days, ["platform"], now)


def check_columns_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw search log columns that contain nulls, with severity flags."""
    return with_grades(
        checks.check_columns_not_null(read_table(spark, data_dir, "log_search"))
    )


def check_columns_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate row indexes and user IDs in the registration export."""
    return checks.check_columns_unique(
        read_table(spark, data_dir, "user_registrations"), ["_c0", "log_user_id"]
    )


def run_declared_checks(
    spark: SparkSession, data_dir: str, failures_folder: str | None = None
) -> DataFrame:
    """Run the source audit and reconciliation suite, writing failing rows to `failures_folder` if set."""
    report_df = run_assertions(
        spark, load_audited_tables(spark, data_dir), SOURCE_ASSERTIONS, failures_folder
    )
    return report_df.drop("model", "column_name")


def get_source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2022, 8, 15)
) -> DataFrame:
    """Return each source's latest load timestamp and its age in hours as of `now`."""
    freshness_by_table = {
        table: checks.source_freshness(
            read_as_bronze(spark, data_dir, table), loaded_at_col, where, now
        )
        for table, (loaded_at_col, where) in FRESHNESS_SOURCES.items()
    }
    return union_relations(freshness_by_table, source_column="source_table")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw viewing and search log rows by cleaning outcome: kept, or the reason they were dropped."""
    outcomes_by_table = {
        "log_content": losses.count_content_outcomes(
            read_as_bronze(spark, data_dir, "log_content")
        ),
        "log_search": losses.count_search_outcomes(
            read_as_bronze(spark, data_dir, "log_search")
        ),
    }
    return union_relations(outcomes_by_table, source_column="source_table")
