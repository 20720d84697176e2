"""Approximate aggregates from bounded-size sketches, for metrics whose exact values would need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

# 2 ** 13 registers take at most 8 KiB per sketch, for a standard error of about 1.2%.
SKETCH_PRECISION = 13

# Limits a percentile's rank error to 1/10,000 of the row count.
RANK_ACCURACY = 10_000

ALL_MONTHS = "all"


def build_audience_sketches(view_facts: DataFrame) -> DataFrame:
    """Aggregate view facts into a row count and a HyperLogLog sketch of users per title and month."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid user IDs.
    audience_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    by_title_month = view_facts.groupBy("content_name", "report_month")
    return by_title_month.agg(
        count("*").alias("view_rows"), audience_sketch.alias("audience")
    )


def estimate_title_audience(sketches: DataFrame) -> DataFrame:
    """Return each title's row count and approximate distinct users, per month and overall, from monthly sketches."""
    monthly = sketches.selectExpr(
        "content_name", "string(report_month) AS period", "view_rows", "audience"
    )
    overall = sketches.groupBy("content_name", lit(ALL_MONTHS).alias("period")).agg(
        F.sum("view_rows").alias("view_rows"),
        hll_union_agg("audience").alias("audience"),
    )
    return (
        monthly.unionByName(overall)
        .withColumn("approx_users", hll_sketch_estimate("audience"))
        .drop("audience")
    )


def estimate_duration_quantiles(
    classified_logs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate duration percentiles and the count of non-null durations for each content type."""
    durations = percentile_approx(
        "total_duration",
        [percentile / 100 for percentile in percentiles],
        RANK_ACCURACY,
    )
    content_type_stats = (
        classified_logs.filter("total_duration IS NOT NULL")
        .groupBy("content_type")
        .agg(
            count("*").alias("log_count"),
            map_from_arrays(lit(list(percentiles)), durations).alias("found"),
        )
    )
    quantiles = content_type_stats.select(
        "content_type", "log_count", explode("found").alias("percentile", "duration")
    )
    return quantiles.select("content_type", "percentile", "log_count", "duration")
