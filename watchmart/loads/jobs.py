"""Jobs that load the source data in a folder batch by batch, in arrival order.

Each job returns the final contents of its target. Targets are written to `folder`, which defaults to a scratch folder
of this application.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last_day, lit

from watchmart.functions.day_masks import truncate_to_month
from watchmart.functions.periods import MICROS_PER_PERIOD, instant
from watchmart.loads.history import SnapshotConfig, take_snapshot
from watchmart.loads.incremental import load_append, load_delete_insert, load_merge
from watchmart.loads.time_slices import load_since_watermark, load_time_batches
from watchmart.models.staging import Staging
from watchmart.operators.literals import collect_values
from watchmart.operators.unions import union_by_name
from watchmart.sinks.history_table import HistoryTable
from watchmart.sinks.partitioned import PartitionedTable, by_day, by_time, by_value
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.schemas import VIEW_TABLES, WHOLE
from watchmart.sources.tables import get_export_times, read_sessions, read_table
from watchmart.workspace import (
    run_in_parallel,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

CONTRACT_VERSION_COLUMNS = (
    "contract",
    "user_id",
    "mac",
    "plan_name",
    "valid_from",
    "valid_to",
)
NEW_PERIOD_COLUMNS = (
    "contract",
    "exported_at AS first_seen_at",
    "exported_at AS last_seen_at",
    "user_id",
    "plan_name AS first_plan",
    "plan_name",
)
MICROS_PER_DAY = MICROS_PER_PERIOD["day"]
BY_EDIT_TIME = SnapshotConfig(["contract"], updated_at="updated_at")
BY_OWNER_AND_PLAN = SnapshotConfig(["contract"], check=["user_id", "plan_name"])

# The inclusive date range of each search backfill run. The second run overlaps the end of the first.
SEARCH_BACKFILL_RUNS = (
    (date(2022, 6, 1), date(2022, 6, 30)),
    (date(2022, 6, 28), date(2022, 7, 31)),
)


def load_append_searches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the raw search archive, appending one batch per arrival month."""
    searches = read_table(spark, data_dir, "log_search").select(
        "eventid",
        "datetime",
        "user_id",
        "keyword",
        "folder_date",
        truncate_to_month("folder_date").alias("load_month"),
    )
    target = VersionedTable(
        spark, folder or create_scratch_folder(spark, "search-archive")
    )
    for index, month in enumerate(
        sorted(collect_values(searches.select("load_month").distinct()))
    ):
        batch = searches.filter(col("folder_date").between(month, last_day(lit(month))))
        load_append(target, batch, full_refresh=index == 0)
    return target.read_or_empty(searches)


def load_merge_contracts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each export to get the latest state of every contract, keeping its first `exported_at`."""
    exports = read_table(spark, data_dir, "contract_exports")
    partitioning = by_time("exported_at", "month")
    target = PartitionedTable(
        spark, folder or create_scratch_folder(spark, "current-contracts"), partitioning
    )
    for index, (_exported_at, export) in enumerate(_split_by_export(exports)):
        load_merge(
            target,
            export.distinct(),
            ["contract"],
            exclude_columns=["exported_at"],
            full_refresh=index == 0,
        )
    return target.read().select(*exports.columns)


def load_subscription_periods(
    spark: SparkSession, data_dir: str, folder: str | None = None, lapse_days: int = 45
) -> DataFrame:
    """Build each contract's continuous billing periods. A gap of more than `lapse_days` between exports ends a period.

    The target is partitioned by the month of `last_seen_at`, so lapsed periods are not rewritten.
    """
    partitioning = by_time("last_seen_at", "month")
    target = PartitionedTable(
        spark,
        folder or create_scratch_folder(spark, "subscription-periods"),
        partitioning,
    )
    for index, (_exported_at, export) in enumerate(
        _split_by_export(read_table(spark, data_dir, "contract_exports"))
    ):
        load_merge(
            target,
            export.selectExpr(*NEW_PERIOD_COLUMNS).distinct(),
            ["contract"],
            exclude_columns=["first_seen_at", "first_plan"],
            match_where=f"unix_micros(batch.last_seen_at) - unix_micros(target.last_seen_at) <= {lapse_days * MICROS_PER_DAY}",
            full_refresh=index == 0,
        )
    return target.read().drop(partitioning.column)


def load_delete_insert_views(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the monthly view reports, keeping the rows from the latest report for each user and title pair."""
    target = PartitionedTable(
        spark,
        folder or create_scratch_folder(spark, "latest-views"),
        by_value("report_month", WHOLE),
    )
    for index, (month, table) in enumerate(VIEW_TABLES.items()):
        report = read_table(spark, data_dir, table).withColumn(
            "report_month", lit(month).cast("long")
        )
        load_delete_insert(
            target, report, ["user_id", "contentname"], full_refresh=index == 0
        )
    return target.read()


def overwrite_content_partitions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cleaned_from: date = date(2022, 4, 24),
    first_listed: date = date(2022, 4, 22),
    last_listed: date = date(2022, 4, 30),
) -> DataFrame:
    """Overwrite recent and undated viewing records with cleaned data, and return daily totals per overwrite mode.

    `dynamic` mode overwrites the partitions present in the batch; `static` mode overwrites a fixed list of dates.
    """
    folder = folder or create_scratch_folder(spark, "restated-content")
    staging = Staging.of_folder(spark, data_dir)
    raw = staging.bronze("log_content")
    should_overwrite = col("log_date").isNull() | (col("log_date") >= cleaned_from)
    batch = materialize(
        staging.content().filter(should_overwrite).withColumnRenamed("log_id", "_id"),
        "restatement",
    )
    static_partitions = [
        first_listed + timedelta(offset)
        for offset in range((last_listed - first_listed).days + 1)
    ]

    def overwrite_partitions(mode: str) -> DataFrame:
        target = PartitionedTable(spark, f"{folder}/{mode}", by_day("log_date"))
        target.replace(raw)
        if mode == "dynamic":
            target.replace_present(batch)
        else:
            target.replace_listed(batch, static_partitions)
        return target.read().withColumn("mode", lit(mode))

    grouped = union_by_name(
        run_in_parallel(spark, overwrite_partitions, ("dynamic", "static"))
    ).groupBy("mode", "log_date")
    return grouped.agg(
        count("*").alias("row_count"), F.sum("total_duration").alias("total_duration")
    )


def load_sessions_since_mark(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_run_at: datetime = datetime(2022, 7, 1, 12),
) -> DataFrame:
    """Load the sessions received before `first_run_at`, then load incrementally from the latest stored date."""
    sessions = read_sessions(spark, data_dir, "user_id", "started_at", "received_at")
    partitioning = by_time("started_at", "day", "session_date")
    target = PartitionedTable(
        spark, folder or create_scratch_folder(spark, "sessions"), partitioning
    )
    for run, source in enumerate(
        (sessions.filter(col("received_at") < instant(first_run_at)), sessions), start=1
    ):
        load_since_watermark(
            target, source.withColumn("loaded_by_run", lit(run)), "started_at"
        )
    return target.read().select(
        "session_id", "user_id", "session_date", "loaded_by_run"
    )


def load_daily_search_batches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill search counts and distinct user counts per day and platform."""
    cleaned = Staging.of_folder(spark, data_dir).searches(through="platform")
    target = PartitionedTable(
        spark,
        folder or create_scratch_folder(spark, "daily-searches"),
        by_day("search_date"),
    )
    with scratch_scope():
        # Deduplicating searches requires the whole log, so clean it once and let each batch read one daily partition.
        searches = PartitionedTable(
            spark,
            create_scratch_folder(spark, "searches"),
            by_time("datetime", "day", "search_date"),
        )
        searches.replace(cleaned.select("datetime", "user_id", "platform"))
        for start_date, end_date in SEARCH_BACKFILL_RUNS:
            load_time_batches(
                target,
                searches.read(),
                "search_date",
                _summarize_day,
                start_date,
                end_date,
            )
    return target.read().select("search_date", "platform", "searches", "users")


def snapshot_by_timestamp(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the contract history, adding a version whenever the billing system's `updated_at` advances."""
    return _build_contract_history(spark, data_dir, BY_EDIT_TIME, folder).select(
        *CONTRACT_VERSION_COLUMNS, "scd_id"
    )


def snapshot_by_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the contract history, adding a version whenever an export changes the owner or plan."""
    return _build_contract_history(spark, data_dir, BY_OWNER_AND_PLAN, folder).select(
        *CONTRACT_VERSION_COLUMNS
    )


def snapshot_with_deletes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the owner and plan history, closing hard-deleted contracts both with and without tombstones."""

    def build_history(mode: str) -> DataFrame:
        tracking = replace(BY_OWNER_AND_PLAN, deletes=mode)
        history = _build_contract_history(
            spark, data_dir, tracking, folder and f"{folder}/{mode}"
        )
        return history.select(
            lit(mode).alias("mode"), *CONTRACT_VERSION_COLUMNS, "is_deleted"
        )

    return union_by_name(
        run_in_parallel(spark, build_history, ("invalidate", "new_record"))
    )


def _build_contract_history(
    spark: SparkSession,
    data_dir: str,
    tracking: SnapshotConfig,
    folder: str | None = None,
) -> DataFrame:
    """Rebuild the SCD Type 2 contract history, taking one snapshot per billing export."""
    exports = read_table(spark, data_dir, "contract_exports")
    target = HistoryTable(
        spark, folder or create_scratch_folder(spark, "contract-history")
    )
    for index, (exported_at, export) in enumerate(_split_by_export(exports)):
        take_snapshot(
            target,
            export.drop("exported_at"),
            tracking,
            exported_at,
            full_refresh=index == 0,
        )
    return target.read()


def _split_by_export(exports: DataFrame) -> list[tuple[datetime | None, DataFrame]]:
    """Return each export's timestamp and rows. Empty input yields one empty batch so the target is still created."""
    batches = [
        (exported_at, exports.filter(col("exported_at") == instant(exported_at)))
        for exported_at in get_export_times(exports)
    ]
    return batches or [(None, exports)]


def _summarize_day(searches: DataFrame) -> DataFrame:
    grouped = searches.groupBy("search_date", "platform")
    return grouped.agg(
        count("*").alias("searches"), count_distinct("user_id").alias("users")
    )
