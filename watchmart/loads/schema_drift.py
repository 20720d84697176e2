"""Schema drift handling between a target table and an incoming batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from watchmart.functions.columns import exact_column
from watchmart.operators.schema_diff import (
    EXTRA,
    MISSING,
    MISTYPED,
    SchemaMismatchError,
    compare_schemas,
)

# The kinds of schema difference that cause each policy to reject a batch.
REJECTED_BY_POLICY = {
    "fail": (MISSING, EXTRA, MISTYPED),
    "ignore": (MISSING,),
    "append_new_columns": (),
    "sync_all_columns": (),
}


def evolve_schema(
    target_schema: StructType, batch_schema: StructType, policy: str
) -> list[StructField]:
    """Return the target's fields after a batch, or raise `SchemaMismatchError` listing the rejected columns.

    `fail` rejects any difference. `ignore` keeps the target schema and rejects a batch with missing columns.
    `append_new_columns` adds columns but never drops them or changes types. `sync_all_columns` adopts the batch schema.
    """
    if policy not in REJECTED_BY_POLICY:
        raise ValueError(
            f"a schema policy is one of {list(REJECTED_BY_POLICY)}, not {policy!r}"
        )
    schema_diff = compare_schemas(target_schema, batch_schema)
    if rejected := {
        name: status
        for name, status in schema_diff.items()
        if status in REJECTED_BY_POLICY[policy]
    }:
        raise SchemaMismatchError(rejected)
    added = [field for field in batch_schema if schema_diff.get(field.name) == EXTRA]
    if policy == "sync_all_columns":
        batch_types = {field.name.lower(): field.dataType for field in batch_schema}
        return [
            StructField(name, batch_types[name.lower()])
            for name in target_schema.names
            if name.lower() in batch_types
        ] + added
    return (
        [*target_schema, *added]
        if policy == "append_new_columns"
        else list(target_schema)
    )


def align_schemas(
    target_df: DataFrame, batch_df: DataFrame, policy: str
) -> tuple[DataFrame, DataFrame]:
    """Conform both the target and the batch to the schema that results from `policy`."""
    fields = evolve_schema(target_df.schema, batch_df.schema, policy)
    return conform_to_schema(target_df, fields), conform_to_schema(batch_df, fields)


def conform_to_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Select and cast exactly the given fields, filling missing columns with null."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in fields]:
        return df
    columns = {name.lower(): exact_column(name) for name in df.columns}
    return df.select(
        *(
            columns.get(f.name.lower(), lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        )
    )
