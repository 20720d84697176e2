"""Check query plans for scalability problems that results on small datasets cannot reveal."""

import re

import pytest

from tests.support import get_physical_plan
from watchmart.jobs import JOBS
from watchmart.models import customers
from watchmart.models.staging import Staging
from watchmart.operators.ranking import latest_versions

LAZY_JOBS = [
    *(
        "user_spine",
        "device_summary",
        "loyalty_metrics",
        "lifecycle_segments",
        "categorize_searches",
    ),
    *(
        "daily_active_users",
        "cohort_retention",
        "duration_histogram",
        "user_search_digest",
        "taste_transitions",
    ),
    *(
        "check_cardinality",
        "check_relationships_where",
        "cast_session_props",
        "peak_concurrent_sessions",
    ),
]


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))
    return [set(columns.split(",")) for columns in scans]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_udf(
    spark, sample_dir, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert not re.findall("SinglePartition|Cartesian|Broadcast|EvalPython", plan)


def test_jobs_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(JOBS["monthly_top_search"](spark, sample_dir))
    assert get_scanned_columns(plan) == [{"eventid", "datetime", "user_id", "keyword"}]


def test_loyalty_metrics_scans_each_log_once(spark, sample_dir):
    scans = get_scanned_columns(
        get_physical_plan(JOBS["loyalty_metrics"](spark, sample_dir))
    )
    assert [
        sum(id_column in scan for scan in scans) for id_column in ("eventid", "_id")
    ] == [1, 1]


def test_customer_mart_joins_only_rollups(spark, sample_dir):
    mart_df = customers.customer_360(
        customers.Rollups.of(Staging.of_folder(spark, sample_dir)).materialized()
    )
    assert not [
        scan
        for scan in get_scanned_columns(get_physical_plan(mart_df))
        if scan & {"eventid", "_id", "contentname"}
    ]


@pytest.mark.parametrize(
    "name",
    ["view_summary", "compare_audiences", "check_row_counts", "clean_content_logs"],
)
def test_plan_has_single_shuffle(spark, sample_dir, name):
    assert get_physical_plan(JOBS[name](spark, sample_dir)).count("Exchange") == 1


def test_deduplication_keeps_latest_version_of_skewed_key(spark):
    versions_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS record", "id AS edition"
    )
    latest_df = latest_versions(versions_df)
    assert latest_df.count() == 200_001
    assert latest_df.filter("record IS NULL").collect() == [(None, 299_997)]


def test_skewed_keys_are_reduced_before_shuffle(spark, sample_dir):
    for name, plan_marker in {
        "clean_search_logs": "partial_max",
        "deduplicate_latest_session": "Partial",
    }.items():
        assert (
            plan_marker
            in get_physical_plan(JOBS[name](spark, sample_dir)).partition("Exchange")[2]
        )
