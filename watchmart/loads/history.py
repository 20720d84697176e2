"""Slowly changing dimension (SCD) Type 2 loads, which keep every version of a record with its validity interval."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from watchmart.functions.columns import any_of, exact_column
from watchmart.functions.keys import surrogate_key
from watchmart.functions.periods import as_timestamp, instant
from watchmart.loads.schema_drift import conform_to_schema, evolve_schema
from watchmart.operators.reshape import columns_except
from watchmart.sinks.history_table import HistoryTable
from watchmart.sources.schemas import INSTANT, TEXT, build_schema

VERSION_COLUMNS = build_schema(
    valid_from=INSTANT, valid_to=INSTANT, scd_id=TEXT, is_deleted=BooleanType()
)
DELETE_MODES = ("ignore", "invalidate", "new_record")
ALL_COLUMNS = "all"


@dataclass(frozen=True)
class SnapshotConfig:
    """Change-tracking settings for an SCD Type 2 snapshot. Set exactly one of `updated_at` and `check`.

    Attributes:
        key: The columns that identify a record, compared with null-safe equality.
        updated_at: The update timestamp column. A value later than the open version's `valid_from` starts a new version.
        check: The columns to compare, or "all". Any difference starts a new version at the time of the run.
            A checked column that is new to the history marks every record as changed.
        deletes: How to handle hard deletes: `ignore` keeps the version open, `invalidate` closes it, and
            `new_record` also inserts a tombstone. With the last two, a record that reappears gets a new version.
        open_until: The `valid_to` value for open versions, instead of null.
        names: Column name overrides for `valid_from`, `valid_to`, `scd_id` and `is_deleted`.
    """

    key: Sequence[str]
    updated_at: str | None = None
    check: Sequence[str] | str = ()
    deletes: str = "ignore"
    open_until: datetime | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.updated_at) == bool(self.check):
            raise ValueError("give either an edit time or columns to check")
        if isinstance(self.check, str) and self.check != ALL_COLUMNS:
            raise ValueError(f"the checked columns are a list or {ALL_COLUMNS!r}")
        if self.deletes not in DELETE_MODES:
            raise ValueError(f"deletes are one of {DELETE_MODES}, not {self.deletes!r}")


def take_snapshot(
    target: HistoryTable,
    source: DataFrame,
    config: SnapshotConfig,
    now: datetime | None = None,
    full_refresh: bool = False,
) -> None:
    """Update a history table from a full snapshot of the source. Runs are idempotent.

    Only open versions are joined and rewritten; the files of closed versions are untouched. Identical rows are
    deduplicated. Conflicting rows for the same key fail the run and leave the history unchanged.
    """
    _validate_source_columns(source, config)
    if target.exists() and not full_refresh:
        default_names = {stored: name for name, stored in config.names.items()}
        current, closed = (
            df.withColumnsRenamed(default_names) for df in target.read_open_and_closed()
        )
    else:
        current = closed = conform_to_schema(
            source.limit(0), [*source.schema, *VERSION_COLUMNS]
        )
    updated = _apply_scd2_changes(
        current, closed, source, config, now
    ).withColumnsRenamed(dict(config.names))
    is_open = exact_column(config.names.get("valid_to", "valid_to")).eqNullSafe(
        _open_valid_to(config)
    )
    target.advance(updated, is_open, afresh=full_refresh)


def _open_valid_to(config: SnapshotConfig) -> Column:
    return (
        instant(config.open_until) if config.open_until else lit(None).cast("timestamp")
    )


def _apply_scd2_changes(
    current: DataFrame,
    closed: DataFrame,
    source: DataFrame,
    config: SnapshotConfig,
    now: datetime | None,
) -> DataFrame:
    """Return the previously open versions, closed where needed, plus the versions opened by this run."""
    stored_schema = current.drop(*VERSION_COLUMNS.names).schema
    data_schema = StructType(
        evolve_schema(stored_schema, source.schema, "append_new_columns")
    )
    has_changed = _has_changed(
        config, source, added=columns_except(source, stored_schema.names)
    )
    joined = _join_source_to_history(
        conform_to_schema(current, [*data_schema, *VERSION_COLUMNS]),
        closed,
        conform_to_schema(source, data_schema),
        config,
    )

    open_valid_to = _open_valid_to(config)
    old, new = col("old"), col("new")
    is_upsert = new.isNotNull() & (old.isNull() | old["is_deleted"] | has_changed)
    is_delete = new.isNull() & ~old["is_deleted"] & lit(config.deletes != "ignore")
    # An update timestamp from before a deletion would make the reinserted version overlap earlier versions.
    use_edited_at = new.isNotNull() & (
        col("deleted_at").isNull() | (col("edited_at") > col("deleted_at"))
    )
    effective_at = when(
        lit(bool(config.updated_at)) & use_edited_at, col("edited_at")
    ).otherwise(instant(now))

    data_columns = [
        when(is_delete, old[name]).otherwise(new[name]).alias(name)
        for name in data_schema.names
    ]
    key_parts = [col("key")[name] for name in config.key]
    version_id = surrogate_key(unix_micros(effective_at), *key_parts)
    new_version = struct(
        *data_columns,
        effective_at.alias("valid_from"),
        open_valid_to.alias("valid_to"),
        version_id.alias("scd_id"),
        new.isNull().alias("is_deleted"),
    )
    versions = array(
        old.withField(
            "valid_to",
            when(is_upsert | is_delete, effective_at).otherwise(open_valid_to),
        ),
        when(
            is_upsert | (is_delete & lit(config.deletes == "new_record")), new_version
        ),
    )
    return (
        joined.select(explode(versions).alias("version"))
        .filter("version IS NOT NULL")
        .select("version.*")
    )


def _validate_source_columns(source: DataFrame, config: SnapshotConfig) -> None:
    source_columns = {name.lower() for name in source.columns}
    required = [
        *config.key,
        config.updated_at,
        *(() if config.check == ALL_COLUMNS else config.check),
    ]
    if missing := [
        name for name in required if name and name.lower() not in source_columns
    ]:
        raise ValueError(f"the source lacks the tracked columns {missing}")
    if reserved := source_columns.intersection(VERSION_COLUMNS.names):
        raise ValueError(
            f"rename the source's columns {sorted(reserved)}, which the history needs for itself"
        )


def _has_changed(
    config: SnapshotConfig, source: DataFrame, added: Sequence[str]
) -> Column:
    if config.updated_at:
        return col("edited_at") > col("old.valid_from")
    check_columns = source.columns if config.check == ALL_COLUMNS else config.check
    if {name.lower() for name in check_columns} & {name.lower() for name in added}:
        return lit(True)
    return any_of(
        ~col("new")[name].eqNullSafe(col("old")[name]) for name in check_columns
    )


def _join_source_to_history(
    open_versions: DataFrame,
    closed: DataFrame,
    source: DataFrame,
    config: SnapshotConfig,
) -> DataFrame:
    """Return, per `key`, the open version (`old`), source row (`new`), `edited_at` and any earlier `deleted_at`."""
    key = struct(*config.key).alias("key")
    edited_at = (
        as_timestamp(source, config.updated_at)
        if config.updated_at
        else lit(None).cast("timestamp")
    )
    row = struct(*map(exact_column, source.columns))
    error_message = concat(
        lit("the source holds different rows for the key "),
        to_json(struct(*config.key)),
    )
    unique_row = when(F.min(row) == F.max(row), F.min(row)).otherwise(
        raise_error(error_message)
    )
    new = source.groupBy(key).agg(
        unique_row.alias("new"), F.max(edited_at).alias("edited_at")
    )

    joined = open_versions.select(key, struct("*").alias("old")).join(
        new, "key", "full"
    )
    if config.updated_at and config.deletes == "invalidate":
        last_closed = closed.groupBy(key).agg(F.max("valid_to").alias("last_end"))
        deleted_at = when(col("old").isNull(), col("last_end"))
        return joined.join(last_closed, "key", "left").withColumn(
            "deleted_at", deleted_at
        )
    return joined.withColumn(
        "deleted_at", when(col("old.is_deleted"), col("old.valid_from"))
    )
