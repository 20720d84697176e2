"""Unions and set comparisons of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DataType, StructField

from watchmart.functions.columns import exact_column


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Each union re-analyses its entire plan, so a balanced tree is much faster to plan than a linear chain.
    left_dfs = dfs[: len(dfs) // 2]
    right_dfs = dfs[len(dfs) // 2 :]
    return union_by_name(left_dfs, allow_missing).unionByName(
        union_by_name(right_dfs, allow_missing), allow_missing
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, DataType | str] | None = None,
    where: Column | str | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union tables with different schemas, labelling each row with the name of its source table.

    Columns are matched by name (case-insensitive) and ordered by `include`, or else by first occurrence. Each column
    takes the type of its first occurrence unless `types` overrides it. Missing columns are filled with null.
    """
    if include and exclude:
        raise ValueError("give columns to include or columns to exclude, not both")
    fields: dict[str, StructField] = {}
    for relation in relations.values():
        for field in relation.schema:
            fields.setdefault(field.name.lower(), field)
    available_cols = fields.keys() - {name.lower() for name in exclude}
    fields = {
        key: fields[key]
        for key in map(str.lower, include or fields)
        if key in available_cols
    }
    if not fields:
        raise ValueError("there are no columns to stack")
    type_overrides = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }

    def align_schema(name: str, relation: DataFrame) -> DataFrame:
        existing_cols = {
            column.lower(): exact_column(column) for column in relation.columns
        }
        source_label = [lit(name).alias(source_column)] if source_column else []
        aligned_cols = [
            existing_cols.get(key, lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        return (relation if where is None else relation.filter(where)).select(
            *source_label, *aligned_cols
        )

    return union_by_name(
        align_schema(name, relation) for name, relation in relations.items()
    )


def compare_group_counts(
    df_a: DataFrame, df_b: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row counts `count_a` and `count_b` for every group in either table. Key matching is null-safe.

    A single shuffle with partial aggregation yields both set differences and the intersection, avoiding join skew.
    """
    key_cols = [exact_column(name) for name in keys]
    union_df = df_a.select(*key_cols, lit(True).alias("_from_a")).union(
        df_b.select(*key_cols, lit(False))
    )
    from_a = col("_from_a")
    return union_df.groupBy(*key_cols).agg(
        count_if(from_a).alias("count_a"), count_if(~from_a).alias("count_b")
    )


def set_membership(
    df_a: DataFrame, df_b: DataFrame, only_a: str, both: str, only_b: str
) -> DataFrame:
    """Return the distinct rows of two tables, with `membership` set to the `only_a`, `both` or `only_b` label."""
    label = (
        when(col("count_b") == 0, only_a)
        .when(col("count_a") == 0, only_b)
        .otherwise(both)
    )
    return (
        compare_group_counts(df_a, df_b, df_a.columns)
        .withColumn("membership", label)
        .drop("count_a", "count_b")
    )
