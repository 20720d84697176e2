"""Schema-driven column selection, cleaning, pivoting and unpivoting."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when
from pyspark.sql.types import DataType, StringType

from watchmart.functions.columns import ColumnOrName, as_column, exact_column
from watchmart.functions.text import MISSING_ID_TEXTS, clean_id, empty_to_null, slugify


def columns_except(rows: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names in schema order, omitting those in `exclude` (case-insensitive)."""
    excluded_cols = {name.lower() for name in exclude}
    return [name for name in rows.columns if name.lower() not in excluded_cols]


def select_except(
    rows: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except those in `exclude`, optionally adding a prefix or suffix to their names."""
    selected_cols = columns_except(rows, exclude)
    return rows.select(
        *(exact_column(name).alias(f"{prefix}{name}{suffix}") for name in selected_cols)
    )


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot inline
    generator output, so wrapping the expressions in a single-row generator ensures they are evaluated once.
    """
    aliases = {name: f"_computed_{i}" for i, name in enumerate(columns)}
    result_df = rows.select(
        "*",
        inline(
            array(struct(*(columns[name].alias(aliases[name]) for name in columns)))
        ),
    )
    return result_df.withColumns({name: col(aliases[name]) for name in columns}).drop(
        *aliases.values()
    )


def map_string_columns(
    rows: DataFrame,
    transform: Callable[[Column], Column],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Apply `transform` to the string columns in `columns`, or to all string columns by default."""
    selected_cols = set(rows.columns if columns is None else columns)
    string_cols = [
        f.name
        for f in rows.schema
        if f.name in selected_cols and isinstance(f.dataType, StringType)
    ]
    return rows.withColumns(
        {name: transform(exact_column(name)) for name in string_cols}
    )


def blank_to_null(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null. Whitespace is not trimmed."""
    return map_string_columns(rows, empty_to_null, columns)


def normalize_ids(
    rows: DataFrame,
    columns: Iterable[str],
    null_values: Sequence[str] = MISSING_ID_TEXTS,
) -> DataFrame:
    """Trim ID columns and replace missing-ID placeholders with null."""
    return rows.withColumns(
        {name: clean_id(exact_column(name), null_values) for name in columns}
    )


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    exclude: Sequence[str] = (),
    cast_to: DataType | str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in `id_cols` or `exclude` in a single scan, preserving null values."""
    value_cols = columns_except(rows, [*id_cols, *exclude])
    if not value_cols:
        raise ValueError("no column is left to unpivot")
    values = [exact_column(name).cast(cast_to).alias(name) for name in value_cols]
    return rows.unpivot(
        [exact_column(name) for name in id_cols], values, field_name, value_name
    )


def pivot(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: ColumnOrName,
    values: Sequence[object],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    then: Column | object = 1,
    otherwise: Column | object = 0,
    prefix: str = "",
    suffix: str = "",
    slugify_names: bool = True,
) -> DataFrame:
    """Pivot to one row per key and one column per value in a single aggregation.

    Each cell aggregates `then` over the rows where `compare(pivot_col, value)` is true and `otherwise` over the
    rest, so by default an empty cell is 0. Pass `F.count_distinct` and `otherwise=None` for distinct counts.
    """
    labels = [f"{prefix}{value}{suffix}" for value in values]
    names = [slugify(label) for label in labels] if slugify_names else labels
    if not names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"the values must give one or more distinct column names, not {names}"
        )
    agg_exprs = [
        aggregate(
            when(compare(as_column(pivot_col), value), then).otherwise(otherwise)
        ).alias(name)
        for value, name in zip(values, names)
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
