"""Registry of built-in assertion tests. Each takes a DataFrame, a column if applicable, and its own arguments."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from watchmart.quality import checks, comparisons, sequences

# Failure conditions for row-level tests, which evaluate each row independently.
ROW_TESTS: dict[str, Callable[..., Column]] = {
    "not_null": isnull,
    "not_empty_string": checks.is_empty,
    "accepted_range": checks.is_out_of_range,
    "expression_is_true": lambda _column, expression: checks.is_false(expression),
}


def _make_row_test(condition: Callable[..., Column]) -> Callable[..., DataFrame]:
    return lambda rows, column=None, **kwargs: rows.filter(condition(column, **kwargs))


TESTS: dict[str, Callable[..., DataFrame]] = {
    **{test: _make_row_test(condition) for test, condition in ROW_TESTS.items()},
    "unique": checks.check_unique,
    "unique_combination_of_columns": checks.check_unique_combination,
    "accepted_values": checks.check_accepted_values,
    "not_accepted_values": lambda rows, column, values: checks.check_rejected_values(
        rows, {column: values}
    ),
    **{test: partial(checks.check_groups, tests=[test]) for test in checks.GROUP_TESTS},
    "recency": checks.check_recency,
    "relationships": comparisons.check_relationships,
    "relationships_where": comparisons.check_relationships,
    "equality": comparisons.check_equality,
    "cardinality_equality": comparisons.check_cardinality,
    **{
        test: partial(comparisons.check_row_counts, tests=[test])
        for test in comparisons.ROW_COUNT_TESTS
    },
    "mutually_exclusive_ranges": sequences.check_exclusive_ranges,
    "sequential_values": sequences.check_sequential,
}

# Failure count expressions for tests where one failing row can represent multiple failures.
FAILURE_MEASURES = dict.fromkeys(comparisons.ROW_COUNT_TESTS, "failures")
