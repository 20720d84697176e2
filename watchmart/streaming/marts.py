"""Incrementally update marts from streams. Each job stores its result, state and checkpoint under one folder.

Spark's streaming deduplication keeps the first version of a record, but these marts need the highest-ranked version,
which may arrive at any time. The content and top-search marts therefore maintain a `LatestVersionStore`, versioned by
batch ID, to determine which rows to retract.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from watchmart.functions.periods import period_start
from watchmart.functions.text import clean_id
from watchmart.loads.changelog import IncrementalAggregate, LatestVersionStore
from watchmart.loads.incremental import replace_rows_by_key
from watchmart.models import tallies
from watchmart.models.content_balances import (
    add_balances,
    compute_balance_deltas,
    content_stats_of,
    latest_balances,
)
from watchmart.models.search import categorize_searches, keyword_dimension
from watchmart.models.staging import content_versions, search_time
from watchmart.operators.joins import fits_broadcast
from watchmart.sinks.partitioned import PartitionedTable, by_time
from watchmart.sinks.run_log import RUNS_PER_MERGE, RunLog
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.schemas import DAY, INSTANT, TEXT, build_schema
from watchmart.streaming.files import start
from watchmart.workspace import materialize, scratch_scope

TOP_SEARCHES_SCHEMA = build_schema(
    user_id=TEXT, report_month=INSTANT, most_search=TEXT, category=TEXT, month=DAY
)


def get_result_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of the content stats or hourly searches job that uses `folder`."""
    return VersionedTable(spark, f"{folder}/result")


def get_top_search_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table, partitioned by `month`, of the top-search job that uses `folder`."""
    return PartitionedTable(
        spark,
        f"{folder}/result",
        by_time("report_month", "month", "month"),
        schema=TOP_SEARCHES_SCHEMA,
    )


def maintain_content_stats(
    records_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the content mart from a stream of flat viewing records.

    Each micro-batch reads and writes balances only for the affected contracts.
    """
    spark = records_df.sparkSession
    version_store = LatestVersionStore(spark, f"{folder}/state/winners")
    balance_log = RunLog(spark, f"{folder}/state/balances")
    result_table = get_result_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = version_store.apply(batch_id, content_versions(batch_df))
        with scratch_scope():
            balances_df = materialize(
                compute_balance_deltas(changes_df, batch_id), "balance-changes"
            )
            changed_keys_df = balances_df.select("contract")
            if balance_log.folder_count(batch_id - 1):
                balance_log.merge(
                    batch_id - 1, latest_balances, "contract", RUNS_PER_MERGE
                )
                balances_df = add_balances(
                    latest_balances(
                        balance_log.read_matching(batch_id - 1, changed_keys_df)
                    ),
                    balances_df,
                )
            bucket_by = None if fits_broadcast(changes_df) else "contract"
            stats_df = content_stats_of(
                balance_log.write(
                    batch_id, balances_df.repartition("contract"), bucket_by
                )
            )
            result_table.replace(
                replace_rows_by_key(
                    result_table.read_or_empty(stats_df), changed_keys_df, stats_df
                )
            )

    return start(
        records_df.writeStream.foreachBatch(process_batch),
        f"{folder}/checkpoint",
        interval,
    )


def maintain_top_searches(
    searches_df: DataFrame,
    keyword_map_df: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's top monthly keyword and its category from a raw search stream and a static keyword mapping.

    Each micro-batch recomputes only the affected users and overwrites only the affected month partitions.
    """
    aggregate = IncrementalAggregate(
        searches_df.sparkSession, f"{folder}/state", tallies.SEARCHES_BY_MONTH
    )
    result_table = get_top_search_table(searches_df.sparkSession, folder)
    keyword_dim_df = materialize(keyword_dimension(keyword_map_df), "keywords")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = aggregate.apply(batch_id, batch_df)
        with scratch_scope():
            users_df = materialize(changes_df.select("user_id").distinct(), "users")
            months = result_table.partitions_of(changes_df)
            totals_df = aggregate.totals(batch_id, users_df).filter(
                col("month").isin([date.fromisoformat(m) for m in months])
            )
            output_df = result_table.partitioning.assign(
                categorize_searches(
                    tallies.top_searches_from_totals(totals_df), keyword_dim_df
                )
            )
            if result_table.exists():
                output_df = replace_rows_by_key(
                    result_table.read().filter(result_table.is_among(months)),
                    users_df,
                    output_df,
                )
            result_table.restate(output_df, months)

    return start(
        searches_df.writeStream.foreachBatch(process_batch),
        f"{folder}/checkpoint",
        interval,
    )


def hourly_searches(searches_df: DataFrame) -> DataFrame:
    """Count total and anonymous searches per UTC hour and platform.

    Duplicates are included because they contribute to service load.
    """
    return searches_df.groupBy(
        period_start(search_time(), "hour").alias("hour_start"), "platform"
    ).agg(
        count("*").alias("searches"),
        count_if(clean_id("user_id").isNull()).alias("anonymous_searches"),
    )


def maintain_hourly_searches(
    searches_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_searches` using Spark's state store, with one state row per hour and platform.

    The state is small. Its partition count is fixed by `spark.sql.shuffle.partitions` when the query first starts.
    """
    result_table = get_result_table(searches_df.sparkSession, folder)

    def write_batch(counts_df: DataFrame, _batch_id: int) -> None:
        result_table.replace(counts_df)

    writer = (
        hourly_searches(searches_df)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return start(writer, f"{folder}/checkpoint", interval)
