"""Copy and clone tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from watchmart.operators.schema_diff import require_schema
from watchmart.operators.unions import union_by_name
from watchmart.sinks.stored import VersionedTable

WRITTEN, SKIPPED = "written", "skipped"


def copy_tables(
    sources: Iterable[DataFrame], target: VersionedTable, append: bool = False
) -> str:
    """Union the sources and overwrite or append to the target. Schemas must match; no columns are cast."""
    first_df, *other_dfs = sources
    for df in [*other_dfs, *([target.read()] if append and target.exists() else [])]:
        require_schema(df.schema, first_df.schema)
    (target.append if append else target.replace)(union_by_name([first_df, *other_dfs]))
    return WRITTEN


def clone_table(source: DataFrame, target: VersionedTable, force: bool = False) -> str:
    """Copy a table, overwriting an existing target only if `force` is set. Return `WRITTEN` or `SKIPPED`."""
    return SKIPPED if target.exists() and not force else copy_tables([source], target)
