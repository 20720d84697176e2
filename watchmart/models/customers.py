"""User dimensions, lifecycle segments and the customer 360 mart."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from watchmart.functions.keys import surrogate_key
from watchmart.models import content, search
from watchmart.models.activity import user_activity, user_timeline
from watchmart.models.staging import Staging
from watchmart.models.views import fact_months_from_rollup, view_rollup, view_summary
from watchmart.operators.unions import union_by_name
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.workspace import materialize_all

# Lifecycle segments, in rule evaluation order.
SEGMENTS = (
    ACTIVE_SUBSCRIBER,
    AT_RISK_SUBSCRIBER,
    HEALTHY_SUBSCRIBER,
    LOYAL_GUEST,
    ACTIVE_GUEST,
    CASUAL_GUEST,
) = (
    "VVIP - Active",
    "Subscriber - At Risk",
    "Subscriber - Healthy",
    "Loyal Guest",
    "Active Guest",
    "Casual Guest",
)


def user_spine(registrations: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return each distinct `user_id` across the inputs, with a surrogate key and the sign-up date.

    Ids set to null during cleaning collapse into one null user, which matches no registration and has no sign-up date.
    """
    users = union_by_name(_select_user_ids(registrations, *other_dfs)).distinct()
    with_signup_date = users.join(
        registrations.select("user_id", "created_date"), "user_id", "left"
    )
    return with_signup_date.select(
        surrogate_key("user_id").alias("id"), "user_id", "created_date"
    )


def device_summary(
    contracts: DataFrame, searches: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Return the maximum MAC address and latest search time for each `user_id` across the inputs."""
    user_records = union_by_name(
        [
            searches.select("user_id", "datetime"),
            *_select_user_ids(contracts, *other_dfs),
        ],
        allow_missing=True,
    )
    users = user_records.groupBy("user_id").agg(
        F.max("datetime").alias("last_search_at")
    )
    with_devices = users.join(contract_rollup(contracts), "user_id", "left")
    return with_devices.select("user_id", "primary_mac_address", "last_search_at")


def contract_rollup(contracts: DataFrame) -> DataFrame:
    """Aggregate contracts per subscriber. The maximum contract and MAC address may come from different rows."""
    return contracts.groupBy("user_id").agg(
        F.max("contract").alias("contract"),
        count("*").alias("total_contracts"),
        F.max("mac").alias("primary_mac_address"),
    )


def with_subscription(users: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add `is_subscriber` to a table that has few rows per user."""
    subscribers = contracts.select(
        "user_id", lit(True).alias("is_subscriber")
    ).distinct()
    return users.join(subscribers, "user_id", "left").withColumn(
        "is_subscriber", col("is_subscriber").isNotNull()
    )


def lifecycle_segment(
    is_subscriber: Column,
    recency: Column,
    active_days: Column,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> Column:
    """Return a user's segment. Null recency matches no recency rule, so a never-active subscriber counts as healthy."""
    is_recent = recency <= settings.recent_days
    subscriber_segment = when(is_recent, ACTIVE_SUBSCRIBER).when(
        recency > settings.at_risk_days, AT_RISK_SUBSCRIBER
    )
    guest_segment = when(active_days >= settings.loyal_days, LOYAL_GUEST).when(
        is_recent, ACTIVE_GUEST
    )
    return when(
        is_subscriber, subscriber_segment.otherwise(HEALTHY_SUBSCRIBER)
    ).otherwise(guest_segment.otherwise(CASUAL_GUEST))


def with_lifecycle_segment(
    timeline: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `customer_lifecycle_segment` to a user timeline that has `is_subscriber`."""
    segment_inputs = map(
        col, ("is_subscriber", "days_since_last_activity", "total_active_days")
    )
    return timeline.withColumn(
        "customer_lifecycle_segment", lifecycle_segment(*segment_inputs, settings)
    )


@dataclass(frozen=True)
class Rollups:
    """Mart inputs: the cleaned reference tables, and each log aggregated to a few rows per user or contract."""

    contracts: DataFrame
    registrations: DataFrame
    keyword_dimension: DataFrame
    search_months: DataFrame
    content_months: DataFrame
    views: DataFrame

    @classmethod
    def of_cleaned(
        cls,
        contracts: DataFrame,
        registrations: DataFrame,
        keyword_map: DataFrame,
        searches: DataFrame,
        content_logs: DataFrame,
        views: DataFrame,
    ) -> Rollups:
        return cls(
            contracts,
            registrations,
            search.keyword_dimension(keyword_map),
            search.search_months(
                search.monthly_keyword_counts(search.to_search_counts(searches))
            ),
            content.content_months(content.classify_content(content_logs)),
            view_rollup(views),
        )

    @classmethod
    def of(cls, staging: Staging) -> Rollups:
        reference_tables = (
            staging.contracts(),
            staging.registrations(),
            staging.keyword_map(),
        )
        return cls.of_cleaned(
            *reference_tables,
            staging.searches(through="keyword"),
            staging.content(),
            staging.views(),
        )

    def materialized(self, already_stored: Collection[str] = ()) -> Rollups:
        """Materialize the rollups to avoid recomputing them for each downstream model."""
        pending = {
            name: df for name, df in vars(self).items() if name not in already_stored
        }
        return replace(self, **dict(zip(pending, materialize_all(**pending))))

    def timeline(self, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
        view_months = fact_months_from_rollup(self.views)
        activity = user_activity(
            self.search_months,
            self.content_months,
            view_months,
            self.contracts,
            settings,
        )
        return user_timeline(activity, self.registrations, settings)

    def search_taste(self, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
        return search.search_taste(
            search.monthly_top_search(self.search_months),
            self.keyword_dimension,
            settings,
        )


def customer_360(
    rollups: Rollups, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the customer mart: one row per user with contract, device, viewing, search taste, loyalty and segment.

    Every joined table has one row per user, which rules out join skew and fan-out. The content columns
    describe the representative contract only, while the activity columns cover all of a user's contracts.
    """
    subscriptions = contract_rollup(rollups.contracts).join(
        content.content_stats(rollups.content_months), "contract", "left"
    )
    profile = (
        rollups.timeline(settings)
        .join(subscriptions, "user_id", "left")
        .join(view_summary(rollups.views), "user_id", "left")
        .join(rollups.search_taste(settings), "user_id", "left")
        .withColumn("is_subscriber", col("contract").isNotNull())
    )
    return with_lifecycle_segment(profile, settings).select(
        "user_id",
        "registration_date",
        "contract",
        col("primary_mac_address").alias("mac_address"),
        "is_subscriber",
        "total_contracts",
        zeroifnull("active_days").alias("content_total_active_days"),
        col("most_watch").alias("primary_content_category"),
        zeroifnull("total_views_all_time").alias("viewership_total_views"),
        col("active_months_count").alias("viewership_active_months"),
        col(search.month_column("most_search", settings.later_month)).alias(
            "latest_search_keyword"
        ),
        col(search.month_column("category", settings.later_month)).alias(
            "latest_search_category"
        ),
        "taste_status",
        "first_active_date",
        "last_active_date",
        coalesce("days_since_last_activity", lit(settings.unknown_recency)).alias(
            "days_since_last_activity"
        ),
        zeroifnull("total_active_days").alias("total_active_days_count"),
        "customer_lifecycle_segment",
    )


def _select_user_ids(*dfs: DataFrame) -> list[DataFrame]:
    return [df.select("user_id") for df in dfs]
