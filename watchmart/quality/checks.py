"""Single-table data quality checks. Each returns its violations, so an empty result means the check passed.

Null values pass unless a check explicitly handles them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    try_divide,
    unix_micros,
    when,
)

from watchmart.functions.columns import any_of, exact_column
from watchmart.functions.periods import add_periods, as_timestamp, instant, period_start
from watchmart.functions.text import trim_whitespace
from watchmart.operators.reshape import unpivot

GROUP_TESTS = ("not_constant", "at_least_one", "not_null_proportion")


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(col(column).isNull())


def check_not_empty(rows: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Return rows where the column is an empty string or, with `trim`, contains only whitespace."""
    return rows.filter(is_empty(column, trim))


def check_expression(rows: DataFrame, expression: Column | str) -> DataFrame:
    """Return rows where the expression evaluates to false."""
    return rows.filter(is_false(expression))


def check_range(
    rows: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows with out-of-range values. Each bound is optional and can be a literal or a column."""
    return rows.filter(is_out_of_range(column, low, high, inclusive))


def is_empty(column: str, trim: bool = True) -> Column:
    return (trim_whitespace(column) if trim else col(column)) == ""


def is_false(expression: Column | str) -> Column:
    return ~(expr(expression) if isinstance(expression, str) else expression)


def is_out_of_range(
    column: str, low: object = None, high: object = None, inclusive: bool = True
) -> Column:
    value = col(column)
    conditions = []
    if low is not None:
        conditions.append(value < low if inclusive else value <= low)
    if high is not None:
        conditions.append(value > high if inclusive else value >= high)
    return any_of(conditions)


def check_unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys with their counts in `n_records`. Nulls are treated as equal."""
    return _count_by(rows, *columns).filter("n_records > 1")


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their counts in `n_records`."""
    return check_unique_combination(rows.filter(col(column).isNotNull()), [column])


def check_accepted_values(
    rows: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return values outside the accepted list with their counts in `n_records`."""
    return _count_by(rows.filter(~col(column).isin(*values)), column)


def check_rejected_values(
    rows: DataFrame, rejected_values: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Return the rejected values found in each column with their counts in `n_records`, using a single scan."""
    conditions = {
        name: exact_column(name).isin(*values)
        for name, values in rejected_values.items()
    }
    rejected_df = rows.filter(any_of(conditions.values())).select(
        *(
            when(is_rejected, exact_column(name)).alias(name)
            for name, is_rejected in conditions.items()
        )
    )
    return _count_column_values(rejected_df, "rejected_value")


def check_columns_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check several columns like `check_unique`, in a single scan. Values are cast to strings."""
    return _count_column_values(
        rows.select(*map(exact_column, columns)), "unique_field"
    ).filter("n_records > 1")


def check_columns_not_null(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return columns containing nulls with their null counts in `failures`. Checks all by default, in one scan."""
    counts_df = rows.agg(
        *(
            count_if(exact_column(name).isNull()).alias(name)
            for name in columns or rows.columns
        )
    )
    return unpivot(
        counts_df, [], cast_to="long", field_name="column_name", value_name="failures"
    ).filter("failures > 0")


def check_groups(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    tests: Sequence[str] = GROUP_TESTS,
    at_least: float = 1.0,
    at_most: float = 1.0,
) -> DataFrame:
    """Return one row per group and failed test, with the column's `distinct_values` and `fill_rate` in that group.

    `not_constant` fails if the distinct count is 1, `at_least_one` if it is 0, and `not_null_proportion` if the
    fill rate is not between `at_least` and `at_most`.
    """
    distinct_values = col("distinct_values")
    fill_rate = col("fill_rate")
    failure_conditions = {
        "not_constant": distinct_values == 1,
        "at_least_one": distinct_values == 0,
        "not_null_proportion": ~fill_rate.between(at_least, at_most),
    }
    metrics_df = rows.groupBy(*by).agg(
        count_distinct(column).alias("distinct_values"),
        try_divide(count(column), count("*")).alias("fill_rate"),
    )
    return label_failures(metrics_df, failure_conditions, tests)


def check_recency(
    rows: DataFrame,
    column: str,
    part: str,
    interval: int,
    by: Sequence[str] = (),
    now: datetime | None = None,
    date_only: bool = False,
) -> DataFrame:
    """Return stale groups, whose `most_recent` timestamp is before `threshold` (`now` minus `interval` periods)."""
    most_recent = F.max(as_timestamp(rows, column))
    threshold = add_periods(instant(now), part, -interval)
    if date_only:
        most_recent = period_start(most_recent, "day")
        threshold = period_start(threshold, "day")
    latest_df = rows.groupBy(*by).agg(most_recent.alias("most_recent"))
    return latest_df.withColumn("threshold", threshold).filter(
        "most_recent < threshold"
    )


def source_freshness(
    rows: DataFrame,
    loaded_at_col: str,
    where: Column | str = "true",
    now: datetime | None = None,
) -> DataFrame:
    """Return a single row with the source's latest load timestamp and its age in hours as of `now`."""
    latest_df = rows.filter(where).agg(
        F.max(as_timestamp(rows, loaded_at_col)).alias("max_loaded_at")
    )
    age_micros = unix_micros("snapshotted_at") - unix_micros("max_loaded_at")
    return latest_df.withColumn("snapshotted_at", instant(now)).withColumn(
        "age_hours", age_micros / 3_600_000_000
    )


def label_failures(
    metrics_df: DataFrame,
    failure_conditions: Mapping[str, Column],
    tests: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per selected test it fails, with the test name in a leading `test` column."""
    if not tests or not set(tests) <= failure_conditions.keys():
        raise ValueError(
            f"choose tests from {list(failure_conditions)}, not {list(tests)}"
        )
    failed_tests = array_compact(
        array(*(when(failure_conditions[test], test) for test in tests))
    )
    return metrics_df.select(explode(failed_tests).alias("test"), "*")


def _count_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("n_records"))


def _count_column_values(rows: DataFrame, value_name: str) -> DataFrame:
    unpivoted_df = unpivot(rows, [], field_name="column_name", value_name=value_name)
    return _count_by(
        unpivoted_df.filter(col(value_name).isNotNull()), "column_name", value_name
    )
