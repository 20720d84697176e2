"""Cross-table data quality checks. Each returns its violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from watchmart.operators.joins import lookup_join
from watchmart.operators.unions import compare_group_counts, set_membership
from watchmart.quality.checks import label_failures

ROW_COUNT_TESTS = ("equal_rowcount", "fewer_rows_than")


def check_relationships(
    children: DataFrame,
    column: str,
    parents: DataFrame,
    parent_column: str | None = None,
    where: Column | str = "true",
    parent_where: Column | str = "true",
    costly_rows: bool = False,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent. Either side can be filtered first.

    Set `costly_rows` if `children` is not materialized; see `lookup_join`.
    """
    child_df = children.filter(where).filter(col(column).isNotNull())
    parent_keys_df = (
        parents.filter(parent_where)
        .select(col(parent_column or column).alias(column))
        .distinct()
    )
    return lookup_join(
        child_df, parent_keys_df, [column], "left_anti", costly_rows=costly_rows
    )


def check_equality(
    a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct rows found in only one table, labelled in `which_diff`. The comparison is null-safe."""
    selected_df = a.select(*columns) if columns else a
    diff_df = set_membership(selected_df, b, "a_minus_b", "both", "b_minus_a").filter(
        "membership <> 'both'"
    )
    return diff_df.select(col("membership").alias("which_diff"), "*").drop("membership")


def check_row_counts(
    a: DataFrame,
    b: DataFrame,
    by: Sequence[str] = (),
    tests: Sequence[str] = ROW_COUNT_TESTS,
) -> DataFrame:
    """Return one row per group and failed row count test. A group missing from a table has a count of 0.

    `equal_rowcount` requires equal counts, and `fewer_rows_than` requires fewer rows in `a` than in `b`.
    `failures` is the absolute difference between the counts, with a minimum of 1.
    """
    count_a = col("count_a")
    count_b = col("count_b")
    failure_conditions = {
        "equal_rowcount": count_a != count_b,
        "fewer_rows_than": count_a >= count_b,
    }
    failing_df = label_failures(
        compare_group_counts(a, b, by), failure_conditions, tests
    )
    return failing_df.withColumn("failures", greatest(F.abs(count_a - count_b), lit(1)))


def check_cardinality(
    a: DataFrame,
    column: str,
    b: DataFrame,
    column_in_b: str | None = None,
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return values whose counts (`num_rows`) differ between the tables, with one row per `side` they appear in."""
    counts_df = compare_group_counts(
        a, b.select(col(column_in_b or column).alias(column)), [column]
    )
    count_cols = [
        col(name).alias(side) for name, side in zip(("count_a", "count_b"), sides)
    ]
    mismatches_df = counts_df.filter("count_a <> count_b").unpivot(
        column, count_cols, "side", "num_rows"
    )
    return mismatches_df.filter("num_rows > 0").select("side", column, "num_rows")
