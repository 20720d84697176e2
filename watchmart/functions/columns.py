"""Helpers for referencing columns and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Quote a single identifier so it is safe to use in SQL and `col`, even with special characters."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def exact_column(name: str) -> Column:
    """Return the top-level column with this name, even if the name contains a dot."""
    return col(quote_name(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def equals(left: ColumnOrName, right: ColumnOrName, null_safe: bool = False) -> Column:
    """Compare two columns for equality. With `null_safe`, null equals null and the result is never null."""
    left, right = as_column(left), as_column(right)
    return left.eqNullSafe(right) if null_safe else left == right
