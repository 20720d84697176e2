"""Task-level operations on a single block of the co-viewing matrix.

A block is a `range` of candidate titles. Cell `title * len(block) + column` holds the total weight of the users who
watched both `title` and `block[column]`. Blocks are sparse: only nonzero cells are stored, in ascending index order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Weights are fixed-point integers (millionths), so their sums do not depend on the order of addition.
FIXED_POINT_SCALE = 1_000_000
_ADDITIONS_PER_BATCH = 1 << 16


def compute_pair_weights(
    block: range, watched_titles: pa.ListArray, weights: np.ndarray
) -> bytes:
    """Return the serialized partial pair weights that a group of viewers contributes to a block."""
    titles = watched_titles.flatten().to_numpy().astype(np.int64)
    title_counts = watched_titles.value_lengths().to_numpy()
    in_block_idx, columns = _find_block_columns(block, titles)
    user_idx = np.repeat(np.arange(len(title_counts)), title_counts)[in_block_idx]
    paired_titles = titles[
        _concat_ranges(_start_offsets(title_counts)[user_idx], title_counts[user_idx])
    ]
    values = np.repeat(weights[user_idx], title_counts[user_idx]) * (
        paired_titles != np.repeat(titles[in_block_idx], title_counts[user_idx])
    )
    cells, sums = _sum_by_key(
        paired_titles * len(block) + np.repeat(columns, title_counts[user_idx]), values
    )
    return _serialize_arrays(np.diff(cells, prepend=0), sums)


def add_pairs(one: bytes, other: bytes) -> bytes:
    """Merge two serialized partial aggregates of the same block by summing their pair weights."""
    cell_deltas, weights = zip(_deserialize_arrays(one), _deserialize_arrays(other))
    cells, sums = _sum_by_key(
        np.concatenate([np.cumsum(deltas) for deltas in cell_deltas]),
        np.concatenate(weights),
    )
    return _serialize_arrays(np.diff(cells, prepend=0), sums)


def serialize_viewers(
    user_ids: pa.Array, score_thresholds: pa.Array, watched_titles: pa.ListArray
) -> bytes:
    """Serialize a group of users with their score thresholds, watched titles and each title's audience size."""
    titles, audience_sizes = (
        column.to_numpy().astype(np.int64)
        for column in watched_titles.flatten().flatten()
    )
    titles, first_idx, title_idx = np.unique(
        titles, return_index=True, return_inverse=True
    )
    return _serialize_arrays(
        user_ids,
        score_thresholds,
        watched_titles.value_lengths(),
        title_idx.astype(np.int32),
        titles,
        audience_sizes[first_idx],
    )


def select_top_titles(
    block: range, pair_weights: bytes, viewers: bytes, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each viewer's top `count` unwatched titles in the block that score above that viewer's threshold."""
    cell_deltas, weights = map(np.asarray, _deserialize_arrays(pair_weights))
    user_ids, *numeric_arrays = _deserialize_arrays(viewers)
    score_thresholds, title_counts, title_idx, titles, audience_sizes = map(
        np.asarray, numeric_arrays
    )
    cells = np.cumsum(cell_deltas)
    width = len(block)
    user_offsets = _start_offsets(title_counts)
    row_bounds = cells.searchsorted(
        np.column_stack([titles, titles + 1]).ravel() * width
    )
    lengths = row_bounds[1::2] - row_bounds[::2]

    # Prune users by an upper bound: no score in the block exceeds the sum of their watched titles' maximum shares.
    max_shares = _compute_shares(
        np.maximum.reduceat(np.append(weights, 0), row_bounds)[::2] * (lengths > 0),
        audience_sizes,
    )
    candidate_users = np.flatnonzero(
        np.add.reduceat(max_shares[title_idx], user_offsets) > score_thresholds
    )
    if not len(candidate_users):
        return
    required_title_idx = title_idx[
        _concat_ranges(user_offsets[candidate_users], title_counts[candidate_users])
    ]
    lengths *= np.bincount(required_title_idx, minlength=len(titles)) > 0
    cell_idx = _concat_ranges(row_bounds[::2], lengths)
    row_offsets = _start_offsets(lengths)
    columns = cells[cell_idx] - np.repeat(titles * width, lengths)
    shares = _compute_shares(weights[cell_idx], np.repeat(audience_sizes, lengths))

    batch_ids = (
        _start_offsets(lengths[required_title_idx])[
            _start_offsets(title_counts[candidate_users])
        ]
        // _ADDITIONS_PER_BATCH
    )
    for users in np.split(candidate_users, np.flatnonzero(np.diff(batch_ids)) + 1):
        batch_title_idx = title_idx[
            _concat_ranges(user_offsets[users], title_counts[users])
        ]
        key_offsets = np.repeat(np.arange(len(users)) * width, title_counts[users])
        share_idx = _concat_ranges(
            row_offsets[batch_title_idx], lengths[batch_title_idx]
        )
        keys, scores = _sum_by_key(
            np.repeat(key_offsets, lengths[batch_title_idx]) + columns[share_idx],
            shares[share_idx],
        )
        in_block_idx, watched_columns = _find_block_columns(
            block, titles[batch_title_idx]
        )
        is_eligible = (scores > score_thresholds[users][keys // width]) & ~np.isin(
            keys, key_offsets[in_block_idx] + watched_columns
        )
        if is_eligible.any():
            (user_idx, column_idx), scores = (
                np.divmod(keys[is_eligible], width),
                scores[is_eligible],
            )
            unique_user_idx, group_offsets, group_sizes = np.unique(
                user_idx, return_index=True, return_counts=True
            )
            group_sizes = np.minimum(group_sizes, count)
            top_idx = np.argsort(user_idx * (scores.max() + 1) - scores, kind="stable")[
                _concat_ranges(group_offsets, group_sizes)
            ]
            fields = [
                -scores[top_idx],
                (block.start + block.step * column_idx[top_idx]).astype(np.int32),
            ]
            ranked_titles = pa.StructArray.from_arrays(fields, ["minus_score", "title"])
            top_titles = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(group_sizes)), pa.int32()),
                ranked_titles,
            )
            yield pa.record_batch(
                [user_ids.take(users[unique_user_idx]), top_titles], ["user_id", "best"]
            )


def _compute_shares(weights: np.ndarray, audience_sizes: np.ndarray) -> np.ndarray:
    fractional_part, integer_part = np.modf(
        weights / audience_sizes * FIXED_POINT_SCALE
    )
    return integer_part + (fractional_part >= 0.5)


def _find_block_columns(
    block: range, titles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_range_idx = np.flatnonzero((titles >= block.start) & (titles < block.stop))
    columns, remainders = np.divmod(titles[in_range_idx] - block.start, block.step)
    return in_range_idx[remainders == 0], columns[remainders == 0]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key and return the keys in ascending order with their sums, keeping only positive sums."""
    key_span = keys.max(initial=0) + 1
    unique_keys, group_idx = (
        (np.arange(key_span), keys)
        if key_span <= 4 * len(keys)
        else np.unique(keys, return_inverse=True)
    )
    sums = np.bincount(group_idx, values)
    positive_idx = np.flatnonzero(sums > 0)
    return unique_keys[positive_idx], sums[positive_idx].astype(np.int64)


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths, dtype=np.int64) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - _start_offsets(lengths), lengths
    )


def _serialize_arrays(*arrays: np.ndarray | pa.Array) -> bytes:
    columns = {
        str(i): pa.ListArray.from_arrays([0, len(values)], values)
        for i, values in enumerate(arrays)
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(payload: bytes) -> list[pa.Array]:
    batch = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return [column.flatten() for column in batch.columns]
