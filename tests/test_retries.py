"""Test that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_df_equal, fail_first_task_attempt
from watchmart.models.customers import Rollups, customer_360
from watchmart.models.staging import Staging
from watchmart.quality.sequences import check_sequential
from watchmart.sinks.run_log import RunLog


@pytest.fixture
def numbers(spark):
    return spark.range(0, 30_000, 1, 3)


def test_retried_writes_do_not_duplicate_rows(spark, numbers, target, tmp_path):
    target.replace(fail_first_task_attempt(numbers))
    target.append(fail_first_task_attempt(numbers))
    assert_df_equal(target.read(), numbers.union(numbers))
    assert_df_equal(
        RunLog(spark, str(tmp_path / "log")).write(
            0, fail_first_task_attempt(numbers), bucket_by="id"
        ),
        numbers,
    )


def test_sequential_check_finds_same_gap_after_task_retries(numbers):
    df_with_gap = fail_first_task_attempt(numbers.filter(col("id") != 12_345))
    assert check_sequential(df_with_gap, "id").collect() == [(12_346, 12_344)]


def test_customer_mart_is_unchanged_by_task_retries(spark, awkward_dir):
    baseline = Staging.of_folder(spark, awkward_dir)
    retried = Staging(lambda table: fail_first_task_attempt(baseline.bronze(table)))
    assert_df_equal(
        *(
            customer_360(Rollups.of(staging).materialized())
            for staging in (retried, baseline)
        )
    )
