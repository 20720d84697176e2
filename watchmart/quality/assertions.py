"""Define data quality assertions on named models, run them as a suite and assign a severity to each result."""

from __future__ import annotations

import logging
from collections import ChainMap, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from watchmart.operators.literals import create_literal_df
from watchmart.quality.named_tests import FAILURE_MEASURES, ROW_TESTS, TESTS
from watchmart.sinks.stored import VersionedTable
from watchmart.workspace import run_in_parallel, scratch_scope

logger = logging.getLogger(__name__)

# Tests that can be evaluated from per-key row counts, provided they use only the listed arguments.
_KEY_TESTS = {"unique": set(), "relationships": {"parents", "parent_column"}}


@dataclass(frozen=True)
class ModelRef:
    """A reference to another model in an assertion's arguments."""

    name: str


class ModelSubset(NamedTuple):
    """Defines a model as a SQL filter on a base model, so that both can share one scan."""

    base: str
    where: str = "true"


@dataclass(frozen=True)
class Assertion:
    """A data quality test on a model or one of its columns.

    Attributes:
        test: A key of `TESTS`, or any name if `check` is given.
        arguments: Keyword arguments passed to the check after the DataFrame and the optional column.
        check: A custom check function that returns the failing rows.
        where: SQL filter applied to the model before testing.
        limit: Maximum number of failing rows to count and store.
        measure: SQL expression for the failure count per failing row. Defaults to 1, or to the count difference
            for row count tests.
        warn_above: Failure counts above this threshold are flagged as warnings.
        error_above: Failure counts above this threshold are flagged as errors.
    """

    model: str
    test: str
    column: str | None = None
    arguments: Mapping[str, Any] = field(default_factory=dict)
    check: Callable[..., DataFrame] | None = None
    where: str = "true"
    limit: int | None = None
    measure: str | None = None
    warn_above: int = 0
    error_above: int = 0

    def __post_init__(self) -> None:
        if self.check is None and self.test not in TESTS:
            raise ValueError(
                f"unknown test {self.test!r}; choose from {list(TESTS)} or give a check"
            )

    @property
    def name(self) -> str:
        return ".".join(filter(None, (self.model, self.column, self.test)))

    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        arguments = {
            key: models[value.name] if isinstance(value, ModelRef) else value
            for key, value in self.arguments.items()
        }
        check = self.check or TESTS[self.test]
        failing_df = check(
            models[self.model].filter(self.where),
            *filter(None, [self.column]),
            **arguments,
        )
        return failing_df if self.limit is None else failing_df.limit(self.limit)

    def count_failures(self, failing_df: DataFrame) -> int:
        measure = self.measure or FAILURE_MEASURES.get(self.test, "1")
        return failing_df.selectExpr(f"bigint(coalesce(sum({measure}), 0))").first()[0]


def with_grades(
    counts_df: DataFrame, warn_above: Column | int = 0, error_above: Column | int = 0
) -> DataFrame:
    """Add `should_warn` and `should_error` severity flags based on `failures`. A null count sets both flags."""
    failures = col("failures")
    return counts_df.withColumns(
        {
            "should_warn": failures.isNull() | (failures > warn_above),
            "should_error": failures.isNull() | (failures > error_above),
        }
    )


@scratch_scope()
def run_assertions(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    assertions: Sequence[Assertion],
    failures_folder: str | None = None,
    subsets: Mapping[str, ModelSubset] | None = None,
) -> DataFrame:
    """Run all assertions eagerly and return one row per assertion with its failure count and severity flags.

    Row-level tests on the same table share one scan, and `unique` and `relationships` tests on the same column share
    one aggregation. An assertion that cannot be evaluated is logged and reported as an error with null `failures`;
    the others still run. If `failures_folder` is set, each assertion's failing rows are written there as a
    `VersionedTable`.
    """
    if len({assertion.name for assertion in assertions}) < len(assertions):
        raise ValueError("two assertions have the same model, column and test")
    shared_scans = SharedScans(models, subsets or {})

    def run_single(assertion: Assertion) -> int | None:
        try:
            failing_df = assertion.failing_rows(models)
            if failures_folder is not None:
                failing_df = VersionedTable(
                    spark, f"{failures_folder}/{assertion.name}"
                ).replace(failing_df)
            return assertion.count_failures(failing_df)
        except Exception:
            logger.exception("the assertion %s cannot be evaluated", assertion.name)
            return None

    def run_group(group: Sequence[Assertion]) -> dict[str, int | None]:
        names = [assertion.name for assertion in group]
        if failures_folder is None and shared_scans.scan_of(group[0]):
            try:
                return dict(zip(names, shared_scans.failure_counts(group).first()))
            except Exception:
                logger.exception(
                    "%s cannot be counted together, and are tried one by one",
                    ", ".join(names),
                )
        return dict(zip(names, map(run_single, group)))

    failure_counts = ChainMap(
        *run_in_parallel(spark, run_group, shared_scans.groups(assertions))
    )
    report_df = create_literal_df(
        spark,
        [
            (
                a.model,
                a.test,
                a.column,
                failure_counts[a.name],
                a.warn_above,
                a.error_above,
            )
            for a in assertions
        ],
        "model string, test string, column_name string, failures bigint, warn_above bigint, error_above bigint",
    )
    return with_grades(report_df, col("warn_above"), col("error_above")).drop(
        "warn_above", "error_above"
    )


def has_errors(report_df: DataFrame) -> bool:
    return not report_df.filter("should_error").isEmpty()


class SharedScans:
    """Counts the failures of several assertions on one table in a single query."""

    def __init__(
        self, models: Mapping[str, DataFrame], subsets: Mapping[str, ModelSubset]
    ) -> None:
        self._models = models
        self._subsets = subsets

    def scan_of(self, assertion: Assertion) -> tuple[str, str | None] | None:
        """Return the table to scan and its grouping key, or None if the assertion needs its own query."""
        if (
            assertion.check
            or assertion.limit is not None
            or assertion.measure
            or assertion.model not in self._models
        ):
            return None
        if assertion.test in ROW_TESTS:
            return self._rows_of(assertion).base, None
        if (
            assertion.test in _KEY_TESTS
            and assertion.arguments.keys() <= _KEY_TESTS[assertion.test]
        ):
            return self._rows_of(assertion).base, assertion.column
        return None

    def groups(self, assertions: Sequence[Assertion]) -> list[list[Assertion]]:
        by_scan: dict[Hashable, list[Assertion]] = defaultdict(list)
        for assertion in assertions:
            by_scan[self.scan_of(assertion) or assertion.name].append(assertion)
        return list(by_scan.values())

    def failure_counts(self, group: Sequence[Assertion]) -> DataFrame:
        """Return a single row with one failure count column per assertion in the group."""
        table, key = self.scan_of(group[0])
        df = self._models[table]
        filters = [self._rows_of(assertion).where for assertion in group]
        if key is None:
            violations = (ROW_TESTS[a.test](a.column, **a.arguments) for a in group)
            return df.agg(
                *(
                    count_if(expr(where) & violation)
                    for where, violation in zip(filters, violations)
                )
            )

        count_cols = {
            where: f"rows_{i}" for i, where in enumerate(dict.fromkeys(filters))
        }
        key_counts = df.filter(col(key).isNotNull()).groupBy(col(key).alias("value"))
        key_counts = key_counts.agg(
            *(
                expr(f"count_if({where}) AS {alias}")
                for where, alias in count_cols.items()
            )
        )
        failure_exprs = []
        for i, (assertion, count_col) in enumerate(
            zip(group, map(count_cols.get, filters))
        ):
            if assertion.test == "unique":
                failure_exprs.append(f"count_if({count_col} > 1)")
            else:
                key_counts = key_counts.join(
                    self._known_values(assertion, f"known_{i}"), "value", "left"
                )
                failure_exprs.append(
                    f"coalesce(sum({count_col}) FILTER (WHERE known_{i} IS NULL), 0)"
                )
        return key_counts.selectExpr(*failure_exprs)

    def _known_values(self, assertion: Assertion, flag_col: str) -> DataFrame:
        parents = assertion.arguments["parents"]
        column = assertion.arguments.get("parent_column") or assertion.column
        parents = (
            self._models[parents.name] if isinstance(parents, ModelRef) else parents
        )
        return parents.select(
            col(column).alias("value"), lit(True).alias(flag_col)
        ).distinct()

    def _rows_of(self, assertion: Assertion) -> ModelSubset:
        """Resolve the model and filter to scan. A subset uses its base model only if both have the tested column."""
        subset = self._subsets.get(assertion.model)
        if subset and all(
            assertion.column in self._models[name].columns
            for name in (assertion.model, subset.base)
        ):
            return ModelSubset(subset.base, f"({subset.where}) AND ({assertion.where})")
        return ModelSubset(assertion.model, assertion.where)
