"""Incremental customer mart updates that produce the same result as a full rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from watchmart import folders
from watchmart.loads.changelog import IncrementalAggregate
from watchmart.models import staging, tallies
from watchmart.models.customers import Rollups, customer_360
from watchmart.models.search import keyword_dimension
from watchmart.models.views import merge_view_rollups, view_rollup
from watchmart.operators.joins import fits_broadcast, lookup_join
from watchmart.operators.unions import compare_group_counts, union_by_name
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.sinks.run_log import RUNS_PER_MERGE, RunLog
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.schemas import VIEW_TABLES
from watchmart.workspace import run_in_parallel, materialize, scratch_scope

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Bronze tables that always arrive as full snapshots, mapped to their cleaning functions.
REGISTERS = {
    "user_contracts": staging.clean_contracts,
    "user_registrations": staging.clean_registrations,
    "keyword_mapping": lambda raw_df: keyword_dimension(
        raw_df.select("keyword", "category_std")
    ),
}
_VIEWS = "views"


class IncrementalCustomerMart:
    """A persisted customer mart that recomputes only the users affected by each batch.

    The folder also stores cleaned snapshots and running log aggregates, so earlier batches never need to be reread.
    If the settings change, such as the report date, every user is recomputed from those aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ReportSettings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.mart = VersionedTable(spark, f"{folder}/customer_360")
        self._state = f"{folder}/state"
        self._settings_marker = (
            f"_settings-{sha256(repr(settings).encode()).hexdigest()[:16]}"
        )
        self._registers = {
            table: RunLog(spark, f"{self._state}/{table}") for table in REGISTERS
        }
        self._views = RunLog(spark, f"{self._state}/{_VIEWS}")
        self._logs = {
            "log_search": IncrementalAggregate(
                spark, f"{self._state}/log_search", tallies.SEARCHES_BY_DAY
            ),
            "log_content": IncrementalAggregate(
                spark, f"{self._state}/log_content", tallies.CONTENT_BY_DAY
            ),
        }

    @scratch_scope()
    def apply(self, run_id: int, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Apply bronze DataFrames keyed by table name, and return the mart with each row's `change_kind` for this run.

        Snapshot tables are replaced; logs and view reports are appended. Run IDs must increase. The latest run can
        be retried with the same batch, and must be retried if it was interrupted.
        """
        sources = {
            _VIEWS if table in VIEW_TABLES.values() else table for table in batch
        }
        is_first_run = self._begin(run_id, sources)
        updates = dict(
            zip(
                sources,
                run_in_parallel(
                    self.spark,
                    lambda source: self._record(run_id, source, batch),
                    sources,
                ),
            )
        )

        if not self.mart.exists():
            result_df = self._recompute(run_id, None).withColumn(
                "change_kind", lit(INSERTED)
            )
        elif is_first_run or not folders.exists(
            self.spark, f"{self.mart.location()}/{self._settings_marker}"
        ):
            result_df = _with_change_kind(
                self._recompute(run_id, None), self.mart.read()
            )
        else:
            result_df = self._update_affected(run_id, updates)
        mart_df = self.mart.replace(result_df)
        folders.create_marker_file(
            self.spark, f"{self.mart.location()}/{self._settings_marker}"
        )
        folders.create_marker_file(
            self.spark, folders.numbered_child_path(self._state, "finished", run_id)
        )
        return mart_df

    def _begin(self, run_id: int, sources: set[str]) -> bool:
        """Validate the run, mark it as started and return whether it is the first run.

        Rejects runs that would leave the aggregates and the mart out of sync.
        """
        known_sources = {*REGISTERS, *self._logs, _VIEWS}
        started, finished = (
            folders.list_child_numbers(self.spark, self._state, status)
            for status in ("started", "finished")
        )
        is_first_run = set(started) <= {run_id}
        if sources - known_sources:
            raise ValueError(
                f"there are no bronze tables {sorted(sources - known_sources)}"
            )
        if is_first_run and known_sources - sources:
            raise ValueError(
                f"the first run also needs {sorted(known_sources - sources)}"
            )
        if run_id < max(started, default=run_id):
            raise ValueError(f"run {run_id} comes too late, after run {started[-1]}")
        if set(started) - {*finished, run_id}:
            raise ValueError(
                f"run {started[-1]} was stopped and has to be repeated first"
            )
        folders.create_marker_file(
            self.spark, folders.numbered_child_path(self._state, "started", run_id)
        )
        return is_first_run

    def _update_affected(
        self, run_id: int, updates: Mapping[str, DataFrame]
    ) -> DataFrame:
        previous_df = self.mart.read().withColumn("change_kind", lit(UNCHANGED))
        if not updates:
            return previous_df
        affected_df = union_by_name(
            self._affected_by(run_id, source, df).select("user_id")
            for source, df in updates.items()
        )
        users_df = materialize(affected_df.distinct(), "affected-users")
        recomputed_df = _with_change_kind(
            self._recompute(run_id, users_df), _filter_by_users(previous_df, users_df)
        )
        return recomputed_df.unionByName(
            lookup_join(previous_df, users_df, ["user_id"], "left_anti", null_safe=True)
        )

    def _record(
        self, run_id: int, source: str, batch: Mapping[str, DataFrame]
    ) -> DataFrame:
        if source in self._logs:
            return self._logs[source].apply(run_id, batch[source])
        if source in REGISTERS:
            return self._registers[source].write(
                run_id, REGISTERS[source](batch[source])
            )
        monthly_reports = {
            month: batch[table]
            for month, table in VIEW_TABLES.items()
            if table in batch
        }
        self._views.merge(run_id - 1, merge_view_rollups, "user_id", RUNS_PER_MERGE)
        views_df = staging.stack_monthly_views(monthly_reports)
        return self._views.write(
            run_id,
            view_rollup(views_df),
            bucket_by=None if fits_broadcast(views_df) else "user_id",
        )

    def _register(self, table: str, run_id: int) -> DataFrame:
        return self._registers[table].read_latest(run_id)

    def _affected_by(self, run_id: int, source: str, df: DataFrame) -> DataFrame:
        """Return rows identifying every user whose mart row may change because of the source update `df`.

        Signed aggregate deltas also include the user a record previously belonged to.
        """
        if source == "log_content":
            return self._register("user_contracts", run_id).join(
                df.select("contract").distinct(), "contract"
            )
        if source not in REGISTERS:
            return df
        diff_df = compare_group_counts(
            df, self._register(source, run_id - 1), df.columns
        ).filter("count_a <> count_b")
        if source != "keyword_mapping":
            return diff_df
        search_users_df = self.mart.read().filter("taste_status IS NOT NULL")
        return search_users_df.limit(0) if diff_df.isEmpty() else search_users_df

    def _recompute(self, run_id: int, users_df: DataFrame | None) -> DataFrame:
        contracts_df = _filter_by_users(
            self._register("user_contracts", run_id), users_df
        )
        contract_keys_df = (
            None if users_df is None else contracts_df.select("contract").distinct()
        )
        rollups = Rollups(
            contracts_df,
            _filter_by_users(self._register("user_registrations", run_id), users_df),
            self._register("keyword_mapping", run_id),
            tallies.search_months_from_totals(
                self._logs["log_search"].totals(run_id, users_df)
            ),
            tallies.content_months_from_totals(
                self._logs["log_content"].totals(run_id, contract_keys_df)
            ),
            merge_view_rollups(
                self._views.read(run_id)
                if users_df is None
                else self._views.read_matching(run_id, users_df)
            ),
        )
        return customer_360(rollups.materialized(), self.settings)


def _filter_by_users(df: DataFrame, users_df: DataFrame | None) -> DataFrame:
    return (
        df
        if users_df is None
        else lookup_join(df, users_df, ["user_id"], "left_semi", null_safe=True)
    )


def _with_change_kind(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    lookup_df = previous_df.select(
        col("user_id").alias("earlier_user"), struct(*new_df.columns).alias("earlier")
    )
    is_unchanged = col("earlier") == struct(*new_df.columns)
    change_kind = (
        when(col("earlier").isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined_df = new_df.join(
        lookup_df, col("user_id").eqNullSafe(col("earlier_user")), "left"
    )
    return joined_df.select(*new_df.columns, change_kind.alias("change_kind"))
