"""Incremental aggregation over records that can be corrected by later batches.

Batches are applied in numbered runs. Each run converts its batch into signed deltas and stores their net effect
on each sum. A run reads only the output of earlier runs and overwrites only its own folders, so it is idempotent
and can be retried after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from watchmart.functions.columns import any_of
from watchmart.operators.joins import fits_broadcast
from watchmart.operators.ranking import latest_versions
from watchmart.sinks.run_log import RUNS_PER_MERGE, RunLog


@dataclass(frozen=True)
class AggregateSpec:
    """Defines how the records of a log are aggregated.

    Attributes:
        versions: Maps batch rows to their record id, followed by the columns that rank versions.
        amounts: Maps version deltas with a `weight` to rows of `keys` and signed amounts.
        keys: The grouping columns. The first is also the lookup key.
    """

    versions: Callable[[DataFrame], DataFrame]
    amounts: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]


class LatestVersionStore:
    """Stores the latest version of every record ingested so far.

    Shuffle and write volume are proportional to the batch size. Since any record may be corrected at any time, each
    batch also scans the stored versions. Large runs are bucketed by record id, so they are never shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, runs_per_merge: int = RUNS_PER_MERGE
    ) -> None:
        self._changes = RunLog(spark, folder)
        self._runs_per_merge = runs_per_merge

    def apply(self, run: int, versions: DataFrame) -> DataFrame:
        """Apply a batch of versions, then store and return the deltas from `compute_version_deltas`."""
        record_id = versions.columns[0]
        self._changes.merge(run - 1, latest_versions, record_id, self._runs_per_merge)
        deltas = compute_version_deltas(
            versions, self._rivals(run - 1, versions.select(record_id))
        )
        return self._changes.write(
            run, deltas, bucket_by=None if fits_broadcast(versions) else record_id
        )

    def _rivals(self, through: int, ids: DataFrame) -> DataFrame | None:
        """Return all stored versions of the given ids. The highest-ranked version of each is the current one."""
        if not self._changes.folder_count(through):
            return None
        return self._changes.read_matching(through, ids.distinct()).drop("weight")


class IncrementalAggregate:
    """Maintains the sums of an `AggregateSpec` over the latest version of every record ingested so far.

    Large runs of amounts are bucketed by the first key, so looking up some keys never shuffles the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: AggregateSpec,
        runs_per_merge: int = RUNS_PER_MERGE,
    ) -> None:
        self._tally = spec
        self._runs_per_merge = runs_per_merge
        self._winners = LatestVersionStore(spark, f"{folder}/winners", runs_per_merge)
        self._amounts = RunLog(spark, f"{folder}/amounts")

    def apply(self, run: int, batch: DataFrame) -> DataFrame:
        """Apply a batch and return the keys whose sums changed, with their net deltas."""
        version_deltas = self._winners.apply(run, self._tally.versions(batch))
        lookup_key = self._tally.keys[0]

        def sum_and_rebalance(amounts: DataFrame) -> DataFrame:
            # Rebalancing co-locates each bucket's sums while still splitting a hot key across several write tasks.
            return self._net(amounts).hint("rebalance", lookup_key)

        self._amounts.merge(
            run - 1, sum_and_rebalance, lookup_key, self._runs_per_merge
        )
        amount_deltas = sum_and_rebalance(self._tally.amounts(version_deltas))
        return self._amounts.write(
            run,
            amount_deltas,
            bucket_by=None if fits_broadcast(version_deltas) else lookup_key,
        )

    def totals(self, run: int, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the sums as of a run, optionally limited to `lookup_keys` (distinct values of the first key)."""
        amounts = (
            self._amounts.read(run)
            if lookup_keys is None
            else self._amounts.read_matching(run, lookup_keys)
        )
        return self._net(amounts) if self._amounts.folder_count(run) > 1 else amounts

    def _net(self, amounts: DataFrame) -> DataFrame:
        amount_columns = [
            name for name in amounts.columns if name not in self._tally.keys
        ]
        sums = amounts.groupBy(*self._tally.keys).agg(
            *(F.sum(name).alias(name) for name in amount_columns)
        )
        return sums.filter(any_of(col(name) != 0 for name in amount_columns))


def compute_version_deltas(
    versions: DataFrame, stored_versions: DataFrame | None
) -> DataFrame:
    """Return each new latest version with `weight` 1, and the stored version it supersedes with `weight` -1.

    The first column is the record id, and the remaining columns rank its versions, the greatest being the latest.
    Duplicate and stale versions produce no rows.
    """
    record_id, *order_columns = versions.columns
    candidates = versions.withColumn("_is_earlier", lit(False))
    if stored_versions is not None:
        candidates = candidates.unionByName(
            stored_versions.withColumn("_is_earlier", lit(True))
        )
    version = struct(*order_columns)
    latest_per_record = candidates.groupBy(record_id).agg(
        F.max(version).alias("winner"),
        F.max(when(col("_is_earlier"), version)).alias("ousted"),
    )
    weighted = array(
        col("winner").withField("weight", lit(1)),
        col("ousted").withField("weight", lit(-1)),
    )
    deltas = latest_per_record.filter("NOT (winner <=> ousted)").select(
        record_id, inline(weighted)
    )
    return deltas.filter("weight IS NOT NULL")
