"""Distributed suffix array and longest common prefix (LCP) construction over multiple symbol sequences.

A suffix is a row with `doc_id`, its position `pos`, and the bounds `first` and `end` of its sequence in that document.
Its `rank` is the number of suffixes that sort strictly before it, so equal suffixes share a rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zip_with,
)

from watchmart.llm.arrays import change_mask, run_starts
from watchmart.llm.ordering import lookup_by_slice, scan_in_order
from watchmart.llm.tasks import Batches, Columns, map_groups
from watchmart.workspace import materialize, materialized, get_shuffle_partitions

# Maximum number of suffix array entries a task sweeps at once, and the growth factor of the rank range per pass.
SWEEP_RANKS = 1 << 16
SWEEP_WIDENING = 1 << 10

_SUFFIX_COLUMNS = ("doc_id", "pos", "first", "end")


@materialized
def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Compute full suffix ranks from materialized first-symbol ranks by prefix doubling (Manber and Myers, 1993).

    Each pass sorts by the pair of a suffix's rank and the rank `depth` symbols ahead, which doubles the depth.
    A sequence is finished once the depth exceeds its length. The `shared` column records the depth at which a rank last
    changed: the LCP with the preceding suffix is at least that depth and less than twice that depth.
    """
    length = col("end") - col("first")
    ranked = suffixes.select(*_SUFFIX_COLUMNS, "rank", lit(0).alias("shared"))
    max_length = ranked.agg(F.max(length)).first()[0] or 0
    finished, depth = [], 1
    while depth < max_length:
        finished.append(ranked.filter(length < depth))
        ranked = _run_doubling_step(ranked.filter(length >= depth), depth)
        depth *= 2
    return reduce(DataFrame.unionByName, finished, ranked)


@materialized
def common_prefixes(ranked: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each distinct suffix's `rank`, earliest occurrence, and `lcp` with the preceding suffix.

    `sequences` holds the `symbols` for each `doc_id` and `first`. When consecutive suffixes have consecutive
    predecessors, their matches end at the same position, so only the last pair of each such chain is compared.
    """
    earliest = F.min(struct("doc_id", "pos", "first", "shared")).alias("earliest")
    distinct = (
        ranked.groupBy("rank")
        .agg(earliest, count("*").alias("copies"))
        .select("rank", "copies", "earliest.*")
    )
    distinct = materialize(distinct, "distinct-suffixes")
    predecessors = distinct.selectExpr(
        "rank + copies AS rank", "doc_id other_id", "pos other_pos", "first other_first"
    )
    pairs = (
        distinct.filter("shared > 1")
        .join(predecessors, "rank")
        .withColumn("shift", col("other_pos") - col("pos"))
    )

    alignment_keys = ["doc_id", "first", "other_id", "other_first", "shift"]
    chain_id = col("pos") - row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("pos")
    )
    chains = (
        pairs.repartition("doc_id", "first")
        .withColumn("chain", chain_id)
        .groupBy(*alignment_keys, "chain")
    )
    chains = chains.agg(
        max_by(col("pos") + col("shared"), "pos").alias("unknown_from"),
        max_by("shared", "pos").alias("unknown"),
        collect_list(struct("rank", "pos")).alias("members"),
    )

    def slice_uncompared_symbols(start: Column) -> Column:
        return F.slice("symbols", col("unknown_from") - start + 1, col("unknown"))

    other_sequences = sequences.withColumnsRenamed(
        {"doc_id": "other_id", "first": "other_first"}
    )
    chain_symbols = (
        chains.join(sequences, ["doc_id", "first"])
        .withColumn("own", slice_uncompared_symbols(col("first")))
        .drop("symbols")
    )
    match_mask = zip_with(
        "own",
        slice_uncompared_symbols(col("other_first") - col("shift")),
        lambda a, b: a.eqNullSafe(b),
    )
    match_end = (
        col("unknown_from") + array_position(array_append(match_mask, False), False) - 1
    )
    chain_ends = chain_symbols.join(
        other_sequences, ["other_id", "other_first"]
    ).select("doc_id", "members", match_end.alias("match_end"))
    computed_lcps = chain_ends.select("*", inline("members")).selectExpr(
        "rank", "doc_id", "pos", "int(match_end - pos) AS lcp"
    )
    return computed_lcps.union(
        distinct.filter("shared <= 1").select("rank", "doc_id", "pos", "shared")
    )


@materialized
def longest_earlier_matches(
    prefixes: DataFrame, sweep_ranks: int = SWEEP_RANKS
) -> DataFrame:
    """Return the `length` of the longest prefix that also occurs earlier, for each row of `common_prefixes`.

    This longest previous factor is the depth of the deepest LCP interval in which the suffix is not the earliest. Each
    task sweeps one range of the suffix array. Only the earliest members of intervals that touch a range boundary can
    affect, or be affected by, other ranges, so only those few are swept again in wider ranges.
    """
    max_rank = prefixes.agg(F.max("rank")).first()[0] or 0
    sweep_ranks = min(
        sweep_ranks, 1 + max_rank // (4 * get_shuffle_partitions(prefixes.sparkSession))
    )
    schema = "rank long, doc_id long, pos int, lcp int, length int, at_edge boolean"
    entries = prefixes.withColumn("length", lit(0))
    finished = []
    while True:
        ranges = entries.withColumn("range", expr(f"rank DIV {sweep_ranks}"))
        swept = map_groups(ranges, ["range"], _sweep_lcp_intervals, schema)
        if sweep_ranks > max_rank:
            return reduce(DataFrame.unionByName, finished, swept).select(
                "doc_id", "pos", "length"
            )
        swept = materialize(swept, "sweep")
        finished.append(swept.filter("NOT at_edge"))
        entries = swept.filter("at_edge")
        sweep_ranks = sweep_ranks * SWEEP_WIDENING


def _run_doubling_step(ranked: DataFrame, depth: int) -> DataFrame:
    next_rank = lead("rank", depth, -1).over(
        Window.partitionBy("doc_id", "first").orderBy("pos")
    )
    # Including the position in the sort key avoids skew by letting a frequent rank pair span multiple slices.
    sort_keys = ["rank", "next", "doc_id", "pos"]
    added_fields = "bucket_start long, pair_start long, index long, outermost boolean"
    scanned = scan_in_order(
        ranked.withColumn("next", next_rank),
        sort_keys,
        _mark_group_starts,
        added_fields,
    )

    def resolve_group_start(column: str, slice_offsets: dict[int, int]) -> Column:
        return when(col(column) > 0, col(column)).otherwise(
            -lookup_by_slice(slice_offsets)
        )

    bucket_offsets, pair_offsets = _compute_slice_offsets(scanned)
    rank_delta = resolve_group_start("pair_start", pair_offsets) - resolve_group_start(
        "bucket_start", bucket_offsets
    )
    lcp_lower_bound = when(rank_delta > 0, depth).otherwise(col("shared"))
    return scanned.select(
        *_SUFFIX_COLUMNS,
        (col("rank") + rank_delta).alias("rank"),
        lcp_lower_bound.alias("shared"),
    )


def _mark_group_starts(batches: Batches) -> Iterator[Columns]:
    """Annotate each row of a sorted slice with the local indices at which its rank and its rank pair first appear."""
    row_offset = 0
    last_rank = -1
    last_next_rank = -1
    bucket_start = 0
    pair_start = 0
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        ranks = batch["rank"].to_numpy()
        next_ranks = batch["next"].to_numpy()
        index = row_offset + np.arange(len(batch))
        is_new_bucket = np.diff(ranks, prepend=last_rank) != 0
        is_new_pair = is_new_bucket | (np.diff(next_ranks, prepend=last_next_rank) != 0)
        bucket_starts = np.maximum.accumulate(
            np.where(is_new_bucket, index, bucket_start)
        )
        pair_starts = np.maximum.accumulate(np.where(is_new_pair, index, pair_start))
        yield *batch.columns, bucket_starts, pair_starts, index, (index == 0) | (
            index == index[-1]
        ) & (next_batch is None)
        last_rank = ranks[-1]
        last_next_rank = next_ranks[-1]
        bucket_start = bucket_starts[-1]
        pair_start = pair_starts[-1]
        row_offset = row_offset + len(batch)
        batch = next_batch


def _compute_slice_offsets(scanned: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """For each slice, count the rows in earlier slices that share its first rank and, separately, its first pair."""
    boundary_rows = sorted(
        scanned.filter("outermost").collect(),
        key=lambda row: (row["slice"], row["index"]),
    )
    first_rows = {row["slice"]: row for row in reversed(boundary_rows)}
    last_rows = {row["slice"]: row for row in boundary_rows}

    def compute_offsets(key_columns: list[str], start_column: str) -> dict[int, int]:
        offsets: dict[int, int] = {}
        for (prev_slice_id, last_row), slice_id in zip(
            last_rows.items(), list(last_rows)[1:]
        ):
            if all(
                last_row[name] == first_rows[slice_id][name] for name in key_columns
            ):
                offsets[slice_id] = (
                    last_row["index"]
                    + 1
                    - (last_row[start_column] or -offsets.get(prev_slice_id, 0))
                )
        return offsets

    return compute_offsets(["rank"], "bucket_start"), compute_offsets(
        ["rank", "next"], "pair_start"
    )


def _sweep_lcp_intervals(entries: pa.Table) -> Columns:
    entries = entries.sort_by("rank")
    lcp = entries["lcp"].to_numpy()
    lengths = entries["length"].to_pylist()
    corpus_ranks = np.argsort(
        np.lexsort((entries["pos"].to_numpy(), entries["doc_id"].to_numpy()))
    )
    corpus_rank_list = corpus_ranks.tolist()
    # Open LCP intervals, as (depth, earliest member so far).
    stack: list[tuple[int, int]] = []
    for earliest, next_lcp in enumerate([*lcp[1:].tolist(), 0]):
        while stack and stack[-1][0] >= next_lcp:
            depth, other = stack.pop()
            earliest, later = (
                (earliest, other)
                if corpus_rank_list[earliest] < corpus_rank_list[other]
                else (other, earliest)
            )
            lengths[later] = max(lengths[later], depth)
        stack.append((next_lcp, earliest))

    at_boundary = (
        _mark_earliest_from_boundary(corpus_ranks, lcp[1:])
        | _mark_earliest_from_boundary(corpus_ranks[::-1], lcp[:0:-1])[::-1]
    )
    boundary_indices = np.flatnonzero(at_boundary)
    lcp = lcp.copy()
    lcp[boundary_indices[1:]] = np.minimum.reduceat(lcp, boundary_indices[:-1] + 1)
    return entries["rank"], entries["doc_id"], entries["pos"], lcp, lengths, at_boundary


def _mark_earliest_from_boundary(
    corpus_ranks: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Mark the first entry and the earliest member of every LCP interval that contains it."""
    depths = np.minimum.accumulate(
        np.concatenate([[np.iinfo(np.int32).max], adjacent_lcp, [0]])
    )
    running_argmin = run_starts(change_mask(np.minimum.accumulate(corpus_ranks)))
    mask = np.zeros(len(corpus_ranks), bool)
    mask[running_argmin[depths[:-1] > depths[1:]]] = True
    return mask
