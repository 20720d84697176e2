"""Recommend titles using item-based collaborative filtering on co-views.

Titles are ranked by popularity. Band `n` holds the titles whose rank has a bit length of `n`, and is partitioned into
blocks with a bounded number of co-viewed pairs. Each task trains one block on a subset of its viewers, or scores one
group of users against one block, so no task has to hold all pairs or all users.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from watchmart.analytics import co_viewing
from watchmart.operators.joins import lookup_join
from watchmart.operators.numbering import with_row_number
from watchmart.workspace import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(co_viewing)

# These values control task size and do not affect results. The first band also includes all ranks with fewer bits.
_PAIRS_PER_BLOCK = 1 << 21
_VIEWS_PER_GROUP = 1 << 19
_FIRST_BAND = 7

_TOP_TITLES_TYPE = "array<struct<minus_score: long, title: int>>"


def recommend_titles(views: DataFrame, count: int = 10) -> DataFrame:
    """Return `count` unseen titles per `user_id` (or all, if fewer exist), ranked by 1-based `position`.

    For each title, compute the weighted share of its viewers who watched each other title, down-weighting heavy
    viewers. A candidate's score is the sum of these shares over the titles the user has watched. Popularity breaks
    ties and fills any remaining positions.

    Only titles with a viewer in common are paired, so training cost is quadratic in each user's title count.
    The most popular titles are scored first. A later block is skipped for a user only if none of its titles can
    outscore that user's current top titles.
    """
    history = materialize(views.select("user_id", "content_name").distinct(), "history")
    popularity = with_row_number(
        history.groupBy("content_name").count(),
        [desc("count"), "content_name"],
        "title",
    )
    titles = popularity.select("content_name", col("title").cast("int").alias("title"))
    n_titles, n_views = popularity.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    indexed_views = lookup_join(history, titles, ["content_name"])
    users = materialize(
        indexed_views.groupBy("user_id").agg(collect_list("title").alias("watched")),
        "viewers",
    )
    users = users.withColumn("seen", size("watched"))
    users = users.withColumn(
        "weight", F.round(1 / sqrt("seen") * co_viewing.FIXED_POINT_SCALE).cast("long")
    )

    weighted_views = users.select(
        "user_id", "seen", "weight", explode("watched").alias("title")
    )
    # Additive smoothing: one pseudo-viewer who watched nothing else prevents overconfident shares for rare titles.
    audience = (F.sum("weight") + co_viewing.FIXED_POINT_SCALE).alias("audience")
    audiences = materialize(
        weighted_views.groupBy("title").agg(audience, F.sum("seen").alias("pairs")),
        "audiences",
    )
    blocks = _build_co_viewing_blocks(users, audiences, n_titles)

    user_titles = lookup_join(
        weighted_views.select("user_id", "title"), audiences.drop("pairs"), ["title"]
    )
    viewers = user_titles.groupBy("user_id").agg(
        collect_list(struct("title", "audience")).alias("watched")
    )
    viewers = viewers.withColumn("best", array().cast(_TOP_TITLES_TYPE))
    is_first_band = col("stop") == 1 << _FIRST_BAND
    for band_filter in (is_first_band, ~is_first_band):
        viewers = _update_top_titles(
            materialize(viewers, "scores"),
            blocks.filter(band_filter),
            n_views // _VIEWS_PER_GROUP + 1,
            count,
        )

    # Take enough popular titles to leave `count` after excluding those the user has watched.
    popular = sequence(
        lit(1), least(size("watched") + min(count, n_titles), lit(n_titles))
    )
    unseen = F.slice(
        array_except(concat("best.title", popular), "watched.title"), 1, count
    )
    top_titles = viewers.select("user_id", posexplode(unseen).alias("place", "title"))
    recommendations = lookup_join(top_titles, titles, ["title"], costly_rows=True)
    return recommendations.select(
        "user_id", (col("place") + 1).alias("position"), "content_name"
    )


def _build_co_viewing_blocks(
    users: DataFrame, audiences: DataFrame, n_titles: int
) -> DataFrame:
    """Return one row per title block, defined by `range(start, stop, step)`, with its weighted co-view `pairs`."""
    size_aggs = F.sum(least("pairs", lit(n_titles))), F.sum("pairs"), F.count("*")
    block_counts, partition_counts = {}, {}
    for band, max_distinct_pairs, n_pairs, band_size in (
        audiences.groupBy(_popularity_band(col("title"))).agg(*size_aggs).collect()
    ):
        block_counts[band] = min(max_distinct_pairs // _PAIRS_PER_BLOCK + 1, band_size)
        partition_counts[band] = n_pairs // (block_counts[band] * _PAIRS_PER_BLOCK) + 1

    def assign_block(title: Column) -> Column:
        band = _popularity_band(title)
        step = _lookup_by_band(block_counts, band)
        stop = F.pow(2, band).cast("long")
        band_start = when(band == _FIRST_BAND, 1).otherwise(shiftright(stop, 1))
        return struct(
            (band_start + (title - band_start) % step).alias("start"),
            stop.alias("stop"),
            step.alias("step"),
        )

    def compute_partial_weights(table: pa.Table) -> pa.Table:
        block = range(*(table[name][0].as_py() for name in block_cols))
        pairs = co_viewing.compute_pair_weights(
            block, table["watched"].combine_chunks(), table["weight"].to_numpy()
        )
        return (
            table.select(block_cols)
            .slice(0, 1)
            .append_column("pairs", pa.array([pairs]))
        )

    def merge_weights(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pairs = reduce(
            co_viewing.add_pairs,
            (partial.as_py() for batch in batches for partial in batch["pairs"]),
        )
        yield pa.record_batch(
            [*([bound.as_py()] for bound in key), [pairs]], [*block_cols, "pairs"]
        )

    block_cols = ["start", "stop", "step"]
    schema = "start long, stop long, step long, pairs binary"
    user_blocks = users.select(
        "user_id",
        "watched",
        "weight",
        inline(array_distinct(transform("watched", assign_block))),
    )
    user_blocks = user_blocks.withColumn(
        "part",
        pmod(
            xxhash64("user_id"),
            _lookup_by_band(partition_counts, _popularity_band(col("start"))),
        ),
    )
    partial_weights = (
        user_blocks.drop("user_id")
        .groupBy(*block_cols, "part")
        .applyInArrow(compute_partial_weights, schema)
    )
    return materialize(
        partial_weights.groupBy(*block_cols).applyInArrow(merge_weights, schema),
        "related-titles",
    )


def _update_top_titles(
    viewers: DataFrame, blocks: DataFrame, n_groups: int, count: int
) -> DataFrame:
    """Score `blocks` and merge the results into each viewer's `best`. Existing titles are more popular and win ties."""

    def serialize_group(table: pa.Table) -> pa.Table:
        columns = (
            table[name].combine_chunks() for name in ("user_id", "floor", "watched")
        )
        return pa.table({"viewers": [co_viewing.serialize_viewers(*columns)]})

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                *bounds, pairs, group = (value.as_py() for value in row)
                yield from co_viewing.select_top_titles(
                    range(*bounds), pairs, group, count
                )

    threshold = coalesce(-get("best.minus_score", count - 1), lit(0)).alias("floor")
    grouped = viewers.select(
        "user_id",
        threshold,
        "watched",
        pmod(xxhash64("user_id"), lit(n_groups)).alias("group"),
    )
    serialized_groups = materialize(
        grouped.groupBy("group").applyInArrow(serialize_group, "viewers binary"),
        "viewer-groups",
    )
    # Tasks read both sides from storage. The hint avoids a shuffle or a broadcast, however small the files appear.
    block_groups = blocks.crossJoin(serialized_groups.hint("shuffle_replicate_nl"))
    scored = block_groups.mapInArrow(
        score_batches,
        f"user_id {dict(viewers.dtypes)['user_id']}, best {_TOP_TITLES_TYPE}",
    )
    top_titles = F.slice(sort_array(flatten(collect_list("best"))), 1, count).alias(
        "best"
    )
    candidates = viewers.unionByName(scored, allowMissingColumns=True)
    return candidates.groupBy("user_id").agg(
        first("watched", ignorenulls=True).alias("watched"), top_titles
    )


def _popularity_band(title: Column) -> Column:
    return greatest(length(F.bin(title)), lit(_FIRST_BAND))


def _lookup_by_band(values: Mapping[int, int], band: Column) -> Column:
    return expr(f"array({', '.join(f'{values.get(bits, 1)}L' for bits in range(32))})")[
        band
    ]
