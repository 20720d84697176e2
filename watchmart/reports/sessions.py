"""Reports on app and web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, BooleanType

from watchmart.functions.numeric import UNITS_PER_MILE, great_circle_distance
from watchmart.functions.periods import (
    add_periods,
    count_period_boundaries,
    period_last_day,
    period_start,
    to_utc_date,
)
from watchmart.functions.urls import url_host, url_parameter, url_path
from watchmart.operators.concurrency import daily_peaks
from watchmart.operators.json_objects import expand_json
from watchmart.operators.ranking import greatest_per_key
from watchmart.sources.schemas import DAY, WHOLE, build_schema
from watchmart.sources.tables import read_sessions, read_table

SESSION_PROPERTIES = build_schema(
    bitrate=WHOLE, autoplay=BooleanType(), trial_end=DAY, stalls=ArrayType(WHOLE)
)
CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium")
COORDINATES = ("client_lat", "client_lon", "edge_lat", "edge_lon")


def deduplicate_latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session for each user and platform."""
    sessions = read_table(spark, data_dir, "app_sessions").select(
        "user_id", "platform", "session_id", "started_at", "ended_at", "landing_url"
    )
    return greatest_per_key(
        sessions, ["user_id", "platform"], ["started_at", "session_id"]
    )


def build_session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's reporting periods and count the period boundaries between its start and its receipt."""
    return read_sessions(spark, data_dir, "started_at", "received_at").select(
        "session_id",
        to_utc_date(period_start("started_at", "week")).alias("week_start"),
        period_last_day("started_at", "month").alias("month_end"),
        period_last_day("started_at", "quarter").alias("quarter_end"),
        add_periods("started_at", "month", 1).alias("month_later"),
        *(
            count_period_boundaries("started_at", "received_at", grain).alias(
                f"{grain}s_crossed"
            )
            for grain in ("hour", "day", "week", "month")
        ),
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrency per UTC day and platform, and the second it was first reached, for capacity planning."""
    sessions = read_sessions(spark, data_dir, "platform", "started_at", "ended_at")
    return daily_peaks(sessions, "started_at", "ended_at", ["platform"])


def compute_session_edge_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between the client and the edge server for each session."""
    distances = [
        great_circle_distance(*COORDINATES, unit).alias(f"distance_{unit}")
        for unit in UNITS_PER_MILE
    ]
    return read_sessions(spark, data_dir, *COORDINATES).select("session_id", *distances)


def extract_session_url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and campaign parameters from each session's landing URL."""
    return read_sessions(spark, data_dir, "landing_url").select(
        "session_id",
        url_host("landing_url").alias("url_host"),
        url_path("landing_url").alias("url_path"),
        *(
            url_parameter("landing_url", name).alias(name)
            for name in CAMPAIGN_PARAMETERS
        ),
    )


def cast_session_props(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse session JSON properties into typed columns. Invalid values become null, or fail the job if `strict`."""
    parsed_df = expand_json(
        read_sessions(spark, data_dir, "props"), "props", SESSION_PROPERTIES, strict
    )
    autoplay_text = col("autoplay").cast("string").alias("autoplay_text")
    return parsed_df.select(
        "session_id", "bitrate", "autoplay", autoplay_text, "trial_end", "stalls"
    )
