"""Daily user activity across searches, viewing logs and view reports.

An activity table has the columns `user_id`, `month` and `day_mask`, and any number of rows per user and month.
A mask of 0 means activity on an unknown date. A null mask means the user exists but has no activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, datediff, lit, make_date, when

from watchmart.functions.casts import parse_date
from watchmart.functions.columns import ColumnOrName
from watchmart.functions.day_masks import (
    FIRST_DAY_MASK,
    day_count,
    first_day,
    last_day,
    to_day_mask,
    truncate_to_month,
)
from watchmart.functions.periods import to_utc_date
from watchmart.models.staging import Staging
from watchmart.models.views import fact_months
from watchmart.operators.unions import union_by_name
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings

ACTIVITY_COLUMNS = ("user_id", "month", "day_mask")


def as_day_masks(df: DataFrame, key: str, date_column: ColumnOrName) -> DataFrame:
    """Convert each row to its key, month and a single-day bitmask."""
    return df.select(
        key,
        truncate_to_month(date_column).alias("month"),
        to_day_mask(date_column).alias("day_mask"),
    )


def merge_day_masks(masks: DataFrame, key: str = "user_id") -> DataFrame:
    """Combine day masks with bitwise OR into one row per key and month."""
    return masks.groupBy(key, "month").agg(bit_or("day_mask").alias("day_mask"))


def user_activity(
    search_days: DataFrame,
    contract_months: DataFrame,
    view_months: DataFrame,
    contracts: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the activity table for every user who searched, owns a contract or appears in a view report.

    Viewing is attributed to every owner of the contract. A view report counts as activity on the first of its month.

    Args:
        search_days: Day masks by `user_id`.
        contract_months: Day masks pre-aggregated to one row per `contract` and month to avoid join skew.
        view_months: The output of `fact_months`.
        contracts: Cleaned contracts.
    """
    viewing_activity = contracts.join(contract_months, "contract", "left")
    report_activity = view_months.select(
        "user_id",
        make_date(lit(settings.view_year), "report_month", lit(1)).alias("month"),
        when(col("report_month").isNotNull(), FIRST_DAY_MASK).alias("day_mask"),
    )
    return union_by_name(
        source.select(*ACTIVITY_COLUMNS)
        for source in (search_days, viewing_activity, report_activity)
    )


def build_activity_from_staging(
    staging: Staging, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build `user_activity` directly from the logs, reading only their id and date columns."""
    return user_activity(
        as_day_masks(
            staging.searches(through="user_id"), "user_id", to_utc_date("datetime")
        ),
        merge_day_masks(
            as_day_masks(staging.content(through="contract"), "contract", "log_date"),
            "contract",
        ),
        fact_months(staging.views()),
        staging.contracts(),
        settings,
    )


def user_timeline(
    activity: DataFrame,
    registrations: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each known user's first and last active date, active day count, registration date and recency.

    `total_active_days` is null for a user without any activity. Recency is negative for activity after the
    report date. The result covers the same users as `user_spine`, so downstream models need not join to it.
    """
    all_users = activity.unionByName(
        registrations.select("user_id"), allowMissingColumns=True
    )
    timeline = (
        merge_day_masks(all_users)
        .groupBy("user_id")
        .agg(
            F.min(first_day("month", "day_mask")).alias("first_active_date"),
            F.max(last_day("month", "day_mask")).alias("last_active_date"),
            F.sum(day_count("day_mask")).alias("total_active_days"),
        )
    )
    registration_dates = registrations.select(
        "user_id", col("created_date").alias("registration_date")
    )
    recency = datediff(lit(settings.report_date), "last_active_date").cast("long")
    return timeline.join(registration_dates, "user_id", "left").withColumn(
        "days_since_last_activity", recency
    )


def loyalty_metrics(timeline: DataFrame) -> DataFrame:
    """Filter to active users and add the days from registration to last activity, null if the date is unparseable."""
    tenure = datediff("last_active_date", parse_date("registration_date")).cast("long")
    return timeline.filter("total_active_days IS NOT NULL").withColumn(
        "tenure_days", tenure
    )
