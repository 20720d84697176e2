"""Checks that compare adjacent rows. Execution stays distributed even if one group spans the whole table."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_add

from watchmart.functions.periods import add_periods, as_timestamp
from watchmart.operators.neighbours import with_next_row

# Required comparison between a range's upper bound and the next lower bound, for each gap policy.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def check_exclusive_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    gaps: str = "allowed",
    allow_zero_length: bool = False,
) -> DataFrame:
    """Return rows whose range is invalid (`bad_bounds`) or conflicts with the next in its group (`clashes_with_next`).

    A conflict is an overlap or a violation of the `gaps` policy. Ranges are ordered by their bounds, nulls first,
    and then by `tie_break`. The next range's lower bound is added as `next_<lower>`. A null bound is invalid but
    never causes a conflict.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps are one of {list(GAP_RULES)}, not {gaps!r}")
    start = col(lower)
    end = col(upper)
    next_start = col("_next")[lower]
    has_valid_bounds = start <= end if allow_zero_length else start < end
    flagged_df = with_next_row(
        rows, by, [lower, upper, *tie_break], "_next"
    ).withColumns(
        {
            f"next_{lower}": next_start,
            "bad_bounds": ~coalesce(has_valid_bounds, lit(False)),
            "clashes_with_next": ~coalesce(GAP_RULES[gaps](end, next_start), lit(True)),
        }
    )
    return flagged_df.filter("bad_bounds OR clashes_with_next").drop("_next")


def check_sequential(
    rows: DataFrame,
    column: str,
    step: int = 1,
    part: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null values that are not one `step` after `previous_<column>`, the prior value in the sorted group.

    If `part` is set, values are dates or timestamps and `step` is measured in that unit. Duplicates also fail.
    """
    values_df = rows.select(*by, column).filter(col(column).isNotNull())
    previous_col = f"previous_{column}"
    pairs_df = (
        with_next_row(values_df, by, [column], "_next")
        .filter("_next IS NOT NULL")
        .select(
            *by, col("_next")[column].alias(column), col(column).alias(previous_col)
        )
    )
    if part is None:
        actual = col(column)
        expected = try_add(previous_col, lit(step))
    else:
        actual = as_timestamp(pairs_df, column)
        expected = add_periods(as_timestamp(pairs_df, previous_col), part, step)
    return pairs_df.filter(~actual.eqNullSafe(expected))
