"""Engagement metrics over time, computed from an activity table's day bitmasks instead of per-day rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from watchmart.functions.casts import parse_date
from watchmart.functions.day_masks import (
    day_count,
    days_before,
    last_day,
    truncate_to_month,
)
from watchmart.models.activity import merge_day_masks
from watchmart.models.customers import lifecycle_segment, with_subscription
from watchmart.operators.series import date_spine
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings

# The longest rolling window that spans at most two calendar months, even across February.
MAX_WINDOW_DAYS = 29


def daily_active_users(
    activity: DataFrame,
    contracts: DataFrame,
    start: date,
    end: date,
    window_days: int = 7,
) -> DataFrame:
    """Return exact daily counts of active users, active subscribers and users active in the trailing
    `window_days` days, from `start` (inclusive) to `end` (exclusive)."""
    if not 1 <= window_days <= MAX_WINDOW_DAYS:
        raise ValueError(f"the window must be from 1 to {MAX_WINDOW_DAYS} days")
    month = col("month")
    day_mask = col("day_mask")
    activity_in_range = activity.filter(
        (month >= (start - timedelta(window_days - 1)).replace(day=1)) & (month < end)
    )

    # An active day counts towards every rolling window that contains it, so the mask may carry into the next month.
    rolling_mask = reduce(
        Column.bitwiseOR, (shiftleft(day_mask, offset) for offset in range(window_days))
    )
    carryover_mask = call_function(
        "shiftright", rolling_mask, dayofmonth(F.last_day(month))
    )
    monthly_masks = array(
        struct(month, day_mask, rolling_mask.alias("reach")),
        struct(
            add_months(month, 1).alias("month"),
            lit(0).alias("day_mask"),
            carryover_mask.alias("reach"),
        ),
    )
    exploded_masks = activity_in_range.select("user_id", inline(monthly_masks)).filter(
        "reach > 0"
    )
    user_months = exploded_masks.groupBy("user_id", "month").agg(
        bit_or(day_mask).alias("day_mask"), bit_or("reach").alias("reach")
    )

    metric_masks = {
        "active_users": day_mask,
        "active_subscribers": when(col("is_subscriber"), day_mask),
        f"active_users_{window_days}d": col("reach"),
    }
    daily_counts = (
        with_subscription(user_months, contracts)
        .withColumn("bit", explode(sequence(lit(0), dayofmonth(F.last_day(month)) - 1)))
        .groupBy(date_add(month, "bit").alias("date_day"))
        .agg(
            *(
                F.sum(bit_get(mask, "bit")).alias(name)
                for name, mask in metric_masks.items()
            )
        )
    )
    return (
        date_spine(activity.sparkSession, "day", start, end)
        .join(daily_counts, "date_day", "left")
        .fillna(0)
    )


def cohort_retention(
    activity: DataFrame, registrations: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return the retention of each monthly sign-up cohort in each of `months`, given as month start dates."""
    month_by_flag = {f"active_{i}": month for i, month in enumerate(months)}
    activity_flags = (
        activity.filter(col("month").isin(*months))
        .groupBy("user_id")
        .agg(
            *(
                bool_or(col("month") == month).alias(flag)
                for flag, month in month_by_flag.items()
            )
        )
    )
    cohort_members = registrations.select(
        "user_id", truncate_to_month(parse_date("created_date")).alias("cohort_month")
    ).dropna()
    monthly_counts = [
        struct(lit(month).alias("activity_month"), count_if(flag).alias("active_users"))
        for flag, month in month_by_flag.items()
    ]
    cohorts = (
        cohort_members.join(activity_flags, "user_id", "left")
        .groupBy("cohort_month")
        .agg(count("*").alias("cohort_users"), array(*monthly_counts).alias("months"))
    )
    return cohorts.select("cohort_month", "cohort_users", inline("months")).selectExpr(
        "cohort_month",
        "activity_month",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def segment_history(
    activity: DataFrame,
    registrations: DataFrame,
    contracts: DataFrame,
    report_dates: Sequence[date],
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build an SCD Type 2 history of each user's lifecycle segment across `report_dates` in a single pass.

    Each report date uses only earlier activity. The user list and subscription status are current, not point-in-time.
    """

    def build_snapshot(report_date: date) -> Column:
        prior_days_mask = days_before("month", "day_mask", report_date)
        return struct(
            lit(report_date).alias("valid_from"),
            datediff(lit(report_date), F.max(last_day("month", prior_days_mask))).alias(
                "recency"
            ),
            F.sum(day_count(prior_days_mask)).alias("active_days"),
        )

    all_user_activity = activity.unionByName(
        registrations.select("user_id"), allowMissingColumns=True
    )
    user_snapshots = (
        merge_day_masks(all_user_activity.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(array(*map(build_snapshot, sorted(set(report_dates)))).alias("standings"))
    )
    segment = lifecycle_segment(
        col("is_subscriber"), col("recency"), col("active_days"), settings
    )
    exploded_snapshots = with_subscription(user_snapshots, contracts).select(
        "user_id", "is_subscriber", inline("standings")
    )

    # Each user has one row per report date, so window partitions stay small regardless of activity volume.
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    user_segments = exploded_snapshots.withColumn("segment", segment).withColumn(
        "previous", lag("segment").over(user_window)
    )
    return user_segments.filter("NOT (segment <=> previous)").select(
        "user_id",
        "segment",
        "valid_from",
        lead("valid_from").over(user_window).alias("valid_to"),
    )
