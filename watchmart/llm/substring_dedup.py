"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit on one machine, so the work is first partitioned by content. Every window of
`min_length` bytes is keyed by its *anchor* (minimizer), the minimum hash of its byte n-grams. Identical windows have
the same anchor, and consecutive windows that share an anchor form a *segment*. Then:

1. Segments with a unique anchor cannot contain duplicates and are skipped.
2. The rest are bucketed by anchor and sharded within each bucket. Each shard's BWT is built independently.
3. The BWTs of a bucket are merged. LCP intervals with a common prefix of `min_length` bytes identify duplicate windows,
   and all but the first occurrence are removed.

Hot keys are handled up front to avoid skewed buckets. Identical documents are processed once. Segments with a hot
anchor are re-segmented using n-grams nearly as long as a window. Any that remain hot are deduplicated by aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from watchmart.llm import burrows_wheeler
from watchmart.llm.arrays import (
    change_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    column_to_numpy,
)
from watchmart.llm.corpus import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    prepare_texts,
    find_exact_duplicates,
    split_by_bitmap_filter,
    join_findings,
    exclude_ids,
)
from watchmart.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
    map_texts,
    slice_batches,
)
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize, materialized

MIN_LENGTH = 100
SEGMENT_WINDOWS = 256

# Hashing uses eight bytes of memory per byte of text and is fastest when the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 16
_SEGMENT_ARRAYS_SCHEMA = "n_bytes int, anchor array<long>, start array<int>, windows array<int>, periodic array<boolean>"
_ANCHORED_SCHEMA = (
    f"doc_id long, hash_high long, hash_low long, {_SEGMENT_ARRAYS_SCHEMA}"
)
_SHARD_SCHEMA = "bucket long, transform binary, doc_ids array<long>, starts array<int>, lengths array<int>, held array<boolean>"
# Each row marks `windows` consecutive windows from `start` as duplicates. A row with sign -1 retracts such marks.
_MATCH_SCHEMA = "doc_id long, start int, windows int, sign int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result. An anchor with over `hot_segments` segments is hot."""

    shard_bytes: int = 1 << 16
    shards_per_bucket: int = 4
    hot_segments: int = 2048


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches never cross
    document boundaries, may overlap their earlier occurrence, and are computed on the original input.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets, and the `kept`
    bytes. A span may split a multi-byte character; use `make_valid_utf8` to convert the bytes back to text.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the greatest text, other columns
    are ignored, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = prepare_texts(documents).withColumn("text", col("text").cast("binary"))

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        pairs = zip(batch["text"].to_pylist(), batch["findings"])
        return batch["doc_id"], *rows_to_columns(
            [
                _remove_duplicate_spans(text, matches.values, min_length)
                for text, matches in pairs
            ],
            3,
        )

    return map_texts(
        join_findings(texts, _later_windows(texts, min_length, sharding)),
        deduplicate_batch,
        _RESULT_SCHEMA,
    )


@materialized
def _later_windows(
    texts: DataFrame, min_length: int, sharding: ShardingConfig
) -> DataFrame:
    ngram_size = 1 << max(min_length // 3, 1).bit_length() - 1

    def compute_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=_HASH_BATCH_SIZE):
            yield batch["doc_id"], *(
                batch[name] for name in FINGERPRINT_COLUMNS
            ), *_segment_texts(batch["text"], min_length, ngram_size)

    anchored = materialize(
        map_batches(
            texts.select("*", *fingerprint("text")), compute_anchors, _ANCHORED_SCHEMA
        ),
        "anchors",
    )
    anchored = anchored.filter(col("n_bytes") >= min_length)
    duplicate_docs = find_exact_duplicates(anchored)
    segments = _fetch_segments(
        texts,
        _repeatable_segments(exclude_ids(anchored, duplicate_docs), sharding),
        min_length,
    )

    doc_matches = anchored.join(duplicate_docs, "doc_id").select(
        "doc_id", lit(0), col("n_bytes") - min_length + 1, lit(1)
    )
    hot_segments = segments.filter("hot")
    distinct_hot = materialize(_deduplicate_segments(hot_segments), "hot-segments")
    refined = _cut_again(distinct_hot, min_length, sharding)
    bwt_matches = _merge_transforms(
        segments.unionByName(refined).filter("NOT hot"), min_length, sharding
    )
    matches = (
        bwt_matches.union(doc_matches)
        .union(_subtract_segments(hot_segments, distinct_hot))
        .union(_find_duplicates_by_grouping(refined.filter("hot"), min_length))
    )
    return matches.groupBy("doc_id").agg(
        collect_list(struct("start", "windows", "sign")).alias("findings")
    )


def _segment_texts(texts: pa.Array, min_length: int, ngram_size: int) -> Columns:
    """Return each text's byte length and the anchor, start, window count and periodic flag of each of its segments."""
    data, offsets = column_to_numpy(texts)
    hashes = np.pad(data, (0, min_length)).astype(np.uint64)
    width = 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        prefix_hashes = (
            hashes[:-step] << 8 * width if width < 8 else mix64(hashes[:-step])
        )
        hashes = prefix_hashes + hashes[step:]
        width = width + step
    min_hashes = hashes = mix64(hashes)
    ngrams_per_window = min_length - ngram_size + 1
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    is_boundary = change_mask(min_hashes)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    # A window can only repeat within a segment if the anchor hash recurs while it is still the minimum.
    is_periodic = np.logical_or.reduceat(
        (hashes[ngrams_per_window - 1 :] == min_hashes) & ~is_boundary, boundaries
    )[:-1]
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    segment_counts = np.where(
        boundaries[:-1] < window_ends[text_indices],
        -(-np.diff(boundaries) // SEGMENT_WINDOWS),
        0,
    )
    starts = np.repeat(
        boundaries[:-1], segment_counts
    ) + SEGMENT_WINDOWS * concat_ranges(0, segment_counts)
    segment_columns = (
        min_hashes[starts].view(np.int64),
        starts - np.repeat(offsets[text_indices], segment_counts),
        np.minimum(np.repeat(boundaries[1:], segment_counts) - starts, SEGMENT_WINDOWS),
        np.repeat(is_periodic, segment_counts),
    )
    return np.diff(offsets), *(
        to_list_array(values, starts.searchsorted(offsets))
        for values in segment_columns
    )


def _find_repeated_anchors(anchored: DataFrame, sharding: ShardingConfig) -> DataFrame:
    anchors = anchored.select(inline(arrays_zip("anchor", "periodic")))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum(1 + col("periodic").cast("int")).alias("count")
    )
    repeated_anchors = anchor_counts.filter("count > 1").select(
        "anchor", (col("count") > sharding.hot_segments).alias("hot")
    )
    return materialize(repeated_anchors, "repeated-anchors")


@materialized
def _repeatable_segments(anchored: DataFrame, sharding: ShardingConfig) -> DataFrame:
    repeated_anchors = _find_repeated_anchors(anchored, sharding)
    segments = anchored.select(
        "doc_id", inline(arrays_zip("anchor", "start", "windows"))
    )
    candidates = lookup_join(
        split_by_bitmap_filter(segments, repeated_anchors, "anchor")[0],
        repeated_anchors,
        ["anchor"],
        costly_rows=True,
    )
    return candidates.groupBy("doc_id").agg(
        collect_list(struct("start", "windows", "anchor", "hot")).alias("wanted")
    )


def _fetch_segments(
    texts: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    segments = (
        split_by_bitmap_filter(texts, candidates)[0]
        .join(candidates, "doc_id")
        .select("doc_id", "text", inline(sort_array("wanted")))
    )
    return materialize(_with_segment_text(segments, min_length), "segments")


@materialized
def _cut_again(
    segments: DataFrame, min_length: int, sharding: ShardingConfig
) -> DataFrame:
    """Re-segment with longer n-grams and return the subsegments that may contain duplicates.

    A frequent substring shorter than the new n-grams no longer groups segments under one anchor.
    """

    def compute_anchors(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, *_segment_texts(
            batch["text"], min_length, min_length - min_length // 8
        )

    schema = f"doc_id long, base int, text binary, {_SEGMENT_ARRAYS_SCHEMA}"
    anchored = materialize(
        map_texts(segments.select("doc_id", "start", "text"), compute_anchors, schema),
        "anchors",
    )
    subsegments = anchored.select(
        "doc_id", "base", "text", inline(arrays_zip("anchor", "start", "windows"))
    )
    rebased = (
        _with_segment_text(subsegments, min_length)
        .withColumn("start", col("base") + col("start"))
        .drop("base")
    )
    return lookup_join(rebased, _find_repeated_anchors(anchored, sharding), ["anchor"])


def _with_segment_text(segments: DataFrame, min_length: int) -> DataFrame:
    return segments.withColumn(
        "text", substring("text", col("start") + 1, col("windows") + min_length - 1)
    )


def _merge_transforms(
    segments: DataFrame, min_length: int, sharding: ShardingConfig
) -> DataFrame:
    total_bytes = segments.agg(F.sum(col("windows") + min_length)).first()[0] or 0
    num_buckets = 1 + total_bytes // (sharding.shard_bytes * sharding.shards_per_bucket)
    sharded = segments.select(
        pmod(xxhash64("anchor"), lit(num_buckets)).alias("bucket"),
        pmod(F.hash("doc_id", "start"), lit(sharding.shards_per_bucket)).alias("shard"),
        "doc_id",
        "start",
        "text",
    )
    transforms = map_groups(
        sharded, ["bucket", "shard"], _transform_shard, _SHARD_SCHEMA
    )
    return map_groups(
        transforms,
        ["bucket"],
        lambda shards: _find_bucket_duplicates(shards, min_length),
        _MATCH_SCHEMA,
    )


def _transform_shard(segments: pa.Table) -> Columns:
    """Build the BWT of a shard's distinct segments. `held` flags the first occurrence of each, which the BWT stores."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = segments["text"].combine_chunks().dictionary_encode()
    (data, offsets), dict_indices = (
        column_to_numpy(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    bwt = burrows_wheeler.transform(
        burrows_wheeler.build_terminated_collection(data, offsets)
    )
    is_first = change_mask(np.maximum.accumulate(dict_indices))
    list_offsets = np.array([0, len(segments)])
    segment_columns = (
        segments["doc_id"].to_numpy(),
        segments["start"].to_numpy(),
        np.diff(offsets)[dict_indices],
        is_first,
    )
    return (
        segments["bucket"][:1],
        [bwt.tobytes()],
        *(to_list_array(values, list_offsets) for values in segment_columns),
    )


def _find_bucket_duplicates(shards: pa.Table, min_length: int) -> Columns:
    transforms = [
        np.frombuffer(bwt, np.uint8) for bwt in shards["transform"].to_pylist()
    ]
    doc_ids, starts, lengths, in_bwt = (
        np.asarray(column.combine_chunks().flatten()) for column in shards.columns[2:]
    )
    duplicate_runs = _find_duplicate_runs(
        transforms, doc_ids[in_bwt], starts[in_bwt], lengths[in_bwt], min_length
    )
    duplicate_segments = (
        doc_ids[~in_bwt],
        starts[~in_bwt],
        lengths[~in_bwt] - min_length + 1,
    )
    match_columns = list(map(np.concatenate, zip(duplicate_runs, duplicate_segments)))
    return *match_columns, np.ones(len(match_columns[0]), np.int32)


def _find_duplicate_runs(
    transforms: list[np.ndarray],
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document id, start offset and window count of each run of windows that also occur earlier."""
    # Positions refer to the segments concatenated in corpus order, so a smaller position is an earlier occurrence.
    order = np.lexsort((starts, doc_ids))
    segment_offsets = lengths_to_offsets(lengths[order] + 1)
    segment_counts = [
        np.count_nonzero(bwt == burrows_wheeler.TERMINATOR) for bwt in transforms
    ]
    terminators = np.split(
        (segment_offsets[1:] - 1)[np.argsort(order)], np.cumsum(segment_counts)[:-1]
    )
    positions = np.concatenate(
        list(map(burrows_wheeler.locate, transforms, terminators))
    )

    # A suffix shorter than a window cannot be part of a duplicate interval, so its row is excluded from the merge.
    is_window = np.zeros(len(positions), bool)
    is_window[concat_ranges(segment_offsets[:-1], lengths[order] - min_length + 1)] = (
        True
    )
    interleave, lcp = burrows_wheeler.merge(
        transforms, min_length, np.flatnonzero(is_window[positions])
    )
    duplicate_positions = np.sort(
        burrows_wheeler.later_occurrences(positions[interleave], lcp, min_length)
    )
    run_starts = np.flatnonzero(
        change_mask(duplicate_positions - np.arange(len(duplicate_positions)))
    )
    segment_indices = (
        segment_offsets.searchsorted(duplicate_positions[run_starts], "right") - 1
    )
    first_windows = (
        starts[order[segment_indices]]
        + duplicate_positions[run_starts]
        - segment_offsets[segment_indices]
    )
    return (
        doc_ids[order[segment_indices]],
        first_windows,
        np.diff(run_starts, append=len(duplicate_positions)),
    )


def _find_duplicates_by_grouping(segments: DataFrame, min_length: int) -> DataFrame:
    exploded = _deduplicate_segments(segments).withColumn(
        "step", explode(sequence(lit(0), col("windows") - 1))
    )
    window_text = substring("text", col("step") + 1, min_length)
    windows = exploded.withColumns(
        {"start": col("start") + col("step"), "windows": lit(1), "text": window_text}
    )
    return _subtract_segments(segments, _deduplicate_segments(windows))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    return (
        segments.groupBy("text", "windows")
        .agg(earliest)
        .select("earliest.*", "windows", "text")
    )


def _subtract_segments(segments: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    span_columns = "doc_id", "start", "windows"
    return segments.select(*span_columns, lit(1)).union(
        first_occurrences.select(*span_columns, lit(-1))
    )


def _remove_duplicate_spans(
    text: bytes, matches: pa.StructArray | None, min_length: int
) -> tuple:
    if matches is None:
        return len(text), [], text
    starts, window_counts, signs = (column.to_numpy() for column in matches.flatten())
    size = len(text) + 1
    is_duplicate = (
        np.cumsum(
            np.bincount(starts, signs, size)
            - np.bincount(starts + window_counts, signs, size)
        )
        > 0
    )
    cumulative_duplicates = np.pad(np.cumsum(is_duplicate), (min_length, 0))
    is_removed = (
        cumulative_duplicates[min_length:] > cumulative_duplicates[:-min_length]
    )
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    return (
        len(text),
        list(zip(boundaries[::2], boundaries[1::2])),
        np.frombuffer(text, np.uint8)[~is_removed[:-1]].tobytes(),
    )
