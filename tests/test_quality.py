from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows, failing, create_df, get_physical_plan
from watchmart.quality import checks, comparisons, sequences
from watchmart.quality.assertions import (
    Assertion,
    ModelRef,
    SharedScans,
    ModelSubset,
    has_errors,
    run_assertions,
)
from watchmart.sinks.stored import VersionedTable


@pytest.fixture
def numbers(spark):
    return create_df(spark, "v int", (1,), (1,), (2,), (3,), (None,), (None,))


def test_nulls_fail_only_null_sensitive_checks(numbers):
    assert_rows(checks.check_not_null(numbers, "v"), (None,), (None,))
    assert_rows(checks.check_unique(numbers, "v"), (1, 2))
    assert_rows(checks.check_unique_combination(numbers, ["v"]), (1, 2), (None, 2))
    assert_rows(checks.check_accepted_values(numbers, "v", [2, 3]), (1, 2))
    assert_rows(checks.check_expression(numbers, "v < 3"), (3,))
    assert_rows(
        comparisons.check_relationships(
            numbers, "v", numbers.toDF("id"), "id", "v < 3", "id > 1"
        ),
        (1,),
        (1,),
    )


def test_range_bounds_are_optional_and_may_be_exclusive(numbers):
    assert_rows(checks.check_range(numbers, "v", 1, 3))
    assert_rows(checks.check_range(numbers, "v", high=3, inclusive=False), (3,))
    assert_rows(checks.check_range(numbers, "v", low=2), (1,), (1,))


def test_whitespace_is_empty_only_when_trimmed(spark):
    df = create_df(spark, "v string", ("",), ("\xa0",), (None,))
    assert_rows(checks.check_not_empty(df, "v"), ("",), ("\xa0",))
    assert_rows(checks.check_not_empty(df, "v", trim=False), ("",))


def test_group_level_checks(spark):
    mostly_non_null_rows = [("varied", number or None) for number in range(10)]
    df = create_df(
        spark,
        "g string, v int",
        ("same", 1),
        ("same", 1),
        (None, None),
        *mostly_non_null_rows,
    )
    assert_rows(
        checks.check_groups(df, "v", ["g"], at_least=0.9, at_most=0.95),
        ("not_constant", "same", 1, 1.0),
        ("not_null_proportion", "same", 1, 1.0),
        ("at_least_one", None, 0, 0.0),
        ("not_null_proportion", None, 0, 0.0),
    )
    assert_rows(
        checks.check_groups(df.limit(0), "v", tests=["at_least_one"]),
        ("at_least_one", 0, None),
    )
    with pytest.raises(ValueError, match="typo"):
        checks.check_groups(df, "v", tests=["typo"])


def test_table_level_row_counts(numbers):
    assert_rows(
        comparisons.check_row_counts(numbers, numbers), ("fewer_rows_than", 6, 6, 1)
    )
    assert_rows(
        comparisons.check_row_counts(numbers.limit(0), numbers),
        ("equal_rowcount", 0, 6, 6),
    )


def test_equality_ignores_duplicates_and_unlisted_columns(numbers):
    assert_rows(
        comparisons.check_equality(
            numbers.withColumn("extra", lit(1)), numbers.distinct(), ["v"]
        )
    )


def test_recency_by_timestamp_and_by_date(spark):
    df = create_df(spark, "at timestamp", (datetime(2022, 7, 25, 1),))
    now = datetime(2022, 8, 1, 12)
    stale_df = checks.check_recency(df, "at", "week", 1, now=now)
    assert_rows(stale_df, (datetime(2022, 7, 25, 1), datetime(2022, 7, 25, 12)))
    assert_rows(checks.check_recency(df, "at", "week", 1, now=now, date_only=True))
    assert_rows(checks.check_recency(df.limit(0), "at", "week", 1))
    assert checks.check_recency(df, "at", "month", 1).count() == 1


@pytest.mark.parametrize(
    ("options", "failing_starts"),
    [
        ({}, [5, 6]),
        ({"allow_zero_length": True}, [5]),
        ({"gaps": "not_allowed", "allow_zero_length": True}, [2, 5]),
        ({"gaps": "required", "allow_zero_length": True}, [1, 5]),
    ],
)
def test_exclusive_ranges(spark, options, failing_starts):
    ranges_df = create_df(spark, "low int, high int", (1, 2), (2, 3), (5, 7), (6, 6))
    failures_df = sequences.check_exclusive_ranges(ranges_df, "low", "high", **options)
    assert_rows(failures_df.select("low"), *((start,) for start in failing_starts))


def test_sequences_of_numbers_and_months(spark):
    ints_df = create_df(
        spark, "v int", (2,), (4,), (4,), (10,), (None,), (2**31 - 1,), (2**31 - 1,)
    )
    assert_rows(
        sequences.check_sequential(ints_df, "v", 2),
        (4, 4),
        (10, 4),
        (2**31 - 1, 10),
        (2**31 - 1, 2**31 - 1),
    )
    january, february, april = (date(2022, month, 1) for month in (1, 2, 4))
    months_df = create_df(
        spark,
        "g string, m date",
        ("a", january),
        ("a", february),
        (None, february),
        (None, april),
    )
    assert_rows(
        sequences.check_sequential(months_df, "m", part="month", by=["g"]),
        (None, april, february),
    )


def test_assertions_apply_filters_limits_and_thresholds_and_store_failures(
    spark, numbers, tmp_path
):
    assertions = [
        Assertion("numbers", "not_null", "v", warn_above=1, error_above=2),
        Assertion("numbers", "unique", "v", where="v > 1"),
        Assertion(
            "numbers",
            "relationships",
            "v",
            {"parents": ModelRef("none")},
            limit=3,
            error_above=3,
        ),
    ]
    report_df = run_assertions(
        spark, {"numbers": numbers, "none": numbers.limit(0)}, assertions, str(tmp_path)
    )
    assert_rows(
        report_df.drop("model", "column_name"),
        ("not_null", 2, True, False),
        ("unique", 0, False, False),
        ("relationships", 3, True, False),
    )
    assert not has_errors(report_df)
    assert_rows(
        VersionedTable(spark, f"{tmp_path}/numbers.v.not_null").read(), (None,), (None,)
    )


def test_assertion_exceptions_are_reported_as_errors_without_aborting_suite(
    spark, numbers
):
    assertions = [
        Assertion("numbers", "not_null", "missing"),
        Assertion(
            "numbers",
            "explodes",
            "v",
            check=lambda _df, _column: failing(spark.range(3)),
        ),
        Assertion("numbers", "unique", "v", error_above=1),
    ]
    report_df = run_assertions(spark, {"numbers": numbers}, assertions)
    results_df = report_df.select("test", "failures", "should_error")
    assert_rows(
        results_df,
        ("not_null", None, True),
        ("explodes", None, True),
        ("unique", 1, False),
    )
    assert has_errors(report_df)


def test_assertions_on_table_and_its_subsets_share_scans(spark, numbers, target):
    stored_df = target.replace(numbers)
    models = {
        "all": stored_df,
        "large": stored_df.filter("v > 1"),
        "known": create_df(spark, "w int", (2,)),
    }
    subsets = {"large": ModelSubset("all", "v > 1")}
    parent_args = {"parents": ModelRef("known"), "parent_column": "w"}
    test_args = {
        "not_null": {},
        "accepted_range": {"low": 3},
        "unique": {},
        "relationships": parent_args,
    }
    assertions = [
        Assertion(model, test, "v", test_args[test])
        for model in ("all", "large")
        for test in test_args
    ]
    scans = SharedScans(models, subsets)
    assert [
        get_physical_plan(scans.failure_counts(group)).count("FileScan")
        for group in scans.groups(assertions)
    ] == [1, 1]

    invalid_assertion = Assertion(
        "all", "expression_is_true", arguments={"expression": "v / 0 > 1"}
    )
    for suite, expected in (
        (assertions, []),
        ([*assertions, invalid_assertion], [None]),
    ):
        report_df = run_assertions(spark, models, suite, subsets=subsets)
        assert [row.failures for row in report_df.collect()] == [
            2,
            3,
            1,
            3,
            0,
            1,
            0,
            1,
            *expected,
        ]


def test_row_count_assertions_report_summed_difference_as_failures(spark, numbers):
    comparison_args = {"b": ModelRef("one"), "by": ["v"]}
    assertions = [
        Assertion("numbers", "equal_rowcount", arguments=comparison_args),
        Assertion("numbers", "fewer_rows_than", arguments=comparison_args),
        Assertion(
            "numbers",
            "not_accepted_values",
            "v",
            {"values": [1, 2]},
            measure="n_records",
        ),
    ]
    report_df = run_assertions(
        spark, {"numbers": numbers, "one": numbers.filter("v = 2")}, assertions
    )
    assert [row.failures for row in report_df.collect()] == [5, 6, 3]
