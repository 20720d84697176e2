"""Row-level incremental loads. The first batch creates the target, and a `full_refresh` recreates it.

Schema drift between a batch and the target is handled by `on_schema_change`; see `evolve_schema`. Merge and
delete+insert loads stage the new data alongside the current data, so a run that fails while writing changes nothing
and is safe to retry. For a `PartitionedTable` they rewrite only the affected partitions, so prefer that layout for
large targets. A `VersionedTable` is rewritten in full and switches to the new version atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from watchmart.functions.columns import all_of, exact_column
from watchmart.loads.schema_drift import align_schemas
from watchmart.operators.joins import lookup_join
from watchmart.operators.reshape import columns_except
from watchmart.operators.unions import union_by_name
from watchmart.sinks.partitioned import PartitionedTable
from watchmart.sinks.stored import VersionedTable
from watchmart.workspace import materialize, scratch_scope

Target = VersionedTable | PartitionedTable


def load_append(
    target: Target,
    batch: DataFrame,
    on_schema_change: str = "fail",
    full_refresh: bool = False,
) -> None:
    """Append all batch rows to the target.

    Existing files are untouched, even when a column is added; it reads as null for their rows. They are rewritten only
    when a column is dropped or changes type.
    """
    if full_refresh or not target.exists():
        target.replace(batch)
        return
    stored = target.read()
    current, aligned_batch = align_schemas(
        stored, _with_target_partitioning(target, batch), on_schema_change
    )
    if set(stored.dtypes) <= set(current.dtypes):
        target.append(aligned_batch)
    else:
        _rewrite(
            target,
            batch,
            (),
            "true",
            on_schema_change,
            lambda target_df, batch_df: target_df.union(batch_df),
        )


def load_merge(
    target: Target,
    batch: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    target_where: str = "true",
    batch_where: str = "true",
    match_where: str = "true",
    on_schema_change: str = "fail",
    full_refresh: bool = False,
) -> None:
    """Upsert a batch: update matched target rows, even with null values, and insert unmatched batch rows.

    Rows match if their keys are equal and non-null, they satisfy `target_where` and `batch_where` respectively, and
    the pair satisfies `match_where`, e.g. `batch.edited_at > target.edited_at`. An empty key matches nothing. Updates
    set `update_columns` if given, otherwise all columns except `exclude_columns`. If multiple eligible batch rows share
    a key that exists in the target, the load fails and leaves the target unchanged.
    """
    if update_columns and exclude_columns:
        raise ValueError("give columns to update or columns to exclude, not both")
    if unknown := {name.lower() for name in (*update_columns, *exclude_columns)} - set(
        map(str.lower, batch.columns)
    ):
        raise ValueError(f"the batch has no columns {sorted(unknown)}")
    if full_refresh or not key or not target.exists():
        load_append(target, batch, on_schema_change, full_refresh)
        return
    columns_to_update = {
        name.lower()
        for name in update_columns or columns_except(batch, exclude_columns)
    }
    if (
        isinstance(target, PartitionedTable)
        and (target.partitioning.source or "").lower() in columns_to_update
    ):
        columns_to_update.add(target.column.lower())

    def merge_batch(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        # Rows that cannot match bypass the join, which avoids shuffling them and prevents skew from null keys.
        target_eligible = _is_match_eligible(key, target_where)
        batch_eligible = _is_match_eligible(key, batch_where)
        upserted = _upsert(
            target_df.filter(target_eligible),
            batch_df.filter(batch_eligible),
            key,
            columns_to_update,
            match_where,
        )
        return union_by_name(
            [
                upserted,
                target_df.filter(~target_eligible),
                batch_df.filter(~batch_eligible),
            ]
        )

    _rewrite(target, batch, key, target_where, on_schema_change, merge_batch)


def load_delete_insert(
    target: Target,
    batch: DataFrame,
    key: Sequence[str],
    target_where: str = "true",
    on_schema_change: str = "fail",
    full_refresh: bool = False,
) -> None:
    """Delete target rows that satisfy `target_where` and whose non-null key is in the batch, then insert the batch."""
    if full_refresh or not key or not target.exists():
        load_append(target, batch, on_schema_change, full_refresh)
        return

    def delete_and_insert(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        is_eligible = _is_match_eligible(key, target_where)
        unmatched = lookup_join(
            target_df.filter(is_eligible),
            batch_df.select(*key).distinct(),
            key,
            "left_anti",
        )
        return union_by_name([unmatched, target_df.filter(~is_eligible), batch_df])

    _rewrite(target, batch, key, target_where, on_schema_change, delete_and_insert)


def replace_rows_by_key(
    stored: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace the stored rows for the given distinct keys. Keys with no replacement rows are deleted."""
    return replacements.unionByName(
        lookup_join(stored, keys, keys.columns, "left_anti", null_safe=True)
    )


def _with_target_partitioning(target: Target, batch: DataFrame) -> DataFrame:
    return (
        target.partitioning.assign(batch)
        if isinstance(target, PartitionedTable)
        else batch
    )


@scratch_scope()
def _rewrite(
    target: Target,
    batch: DataFrame,
    key: Sequence[str],
    target_where: str,
    on_schema_change: str,
    next_state: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    stored = target.read()
    current, batch = align_schemas(
        stored, _with_target_partitioning(target, batch), on_schema_change
    )
    # Materialize the batch because it is read several times and its actual size determines the join strategy.
    batch = materialize(batch, "batch")
    if isinstance(target, VersionedTable):
        target.replace(next_state(current, batch))
        return
    affected_rows = current
    if current.dtypes == stored.dtypes:
        candidates = current.filter(_is_match_eligible(key, target_where))
        affected_rows = lookup_join(
            candidates, batch.select(*key).distinct(), key, "left_semi"
        )
    affected_partitions = target.partitions_of(affected_rows.union(batch))
    target.restate(
        next_state(current.filter(target.is_among(affected_partitions)), batch),
        affected_partitions,
    )


def _is_match_eligible(key: Sequence[str], condition: str) -> Column:
    return (
        all_of(col(name).isNotNull() for name in key)
        & expr(condition)
        & expr(condition).isNotNull()
    )


def _upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    columns_to_update: set[str],
    match_where: str,
) -> DataFrame:
    """Upsert the batch, aggregating it to one row per key before the join to tolerate hot keys on either side."""
    row = struct(*map(exact_column, target_df.columns))
    batch_by_key = batch_df.groupBy(*key).agg(
        first(row).alias("_new"), count("*").alias("_offers")
    )
    joined = lookup_join(
        target_df.select(*key, row.alias("_old")), batch_by_key, key, "left"
    )
    error_message = concat(
        lit("more than one batch row matches the key "), to_json(struct(*key))
    )
    unique_row = when(col("_offers") > 1, raise_error(error_message)).otherwise(
        col("_new")
    )
    pairs = joined.select(col("_old").alias("target"), unique_row.alias("batch"))

    target, batch = col("target"), col("batch")
    is_match = batch.isNotNull() & expr(match_where)
    matched_keys = (
        pairs.filter(is_match)
        .select(*(target[name].alias(name) for name in key))
        .distinct()
    )
    latest = when(is_match, batch).otherwise(target)
    updated = pairs.select(
        *(
            (latest if name.lower() in columns_to_update else target)[name].alias(name)
            for name in target_df.columns
        )
    )
    return updated.unionByName(
        lookup_join(batch_df, materialize(matched_keys, "matched"), key, "left_anti")
    )
