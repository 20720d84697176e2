"""Burrows-Wheeler transforms (BWTs) of string collections, merged by iteratively refining an interleave.

A collection is an array of symbols in which every string ends with the terminator 0. Ties between equal suffixes are
broken by position. Row `r` of a BWT holds the symbol preceding the `r`-th smallest suffix.

Merging follows Holt and McMillan (2014), with the longest common prefix (LCP) computation of Egidi and Manzini (2017).
The interleave maps each row of the merged BWT to its source shard. After each iteration it is correct for all suffixes
that differ within the symbols read so far; the rest form blocks that later iterations split. Each split determines
the LCP at that boundary. Row order within a shard is preserved, and the original strings are not needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from watchmart.llm.arrays import change_mask, lengths_to_offsets

TERMINATOR = 0
_FIRST_SORT_SYMBOLS = 5
_SYMBOLS_PER_ITERATION = 8


class MergeResult(NamedTuple):
    """Each merged row's index in the concatenated shard BWTs, and its LCP length with the previous row."""

    interleave: np.ndarray
    common_prefixes: np.ndarray


def build_terminated_collection(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a collection from UTF-8 strings. UTF-8 never uses byte 255, so adding 1 frees 0 for the terminator."""
    return np.insert(data + np.uint8(1), offsets[1:], TERMINATOR)


def transform(collection: np.ndarray) -> np.ndarray:
    return collection[_build_suffix_array(collection) - 1]


def locate(transformed: np.ndarray, terminators: np.ndarray) -> np.ndarray:
    """Recover each row's suffix position by following the LF mapping backward from the given terminator positions."""
    lf_mapping = np.empty(len(transformed), np.intp)
    lf_mapping[np.argsort(transformed, kind="stable")] = np.arange(len(transformed))
    suffix_positions = np.empty(len(transformed), np.int64)
    rows = np.arange(len(terminators))
    positions = terminators
    while len(rows):
        suffix_positions[rows] = positions
        has_previous = transformed[rows] != TERMINATOR
        rows = lf_mapping[rows[has_previous]]
        positions = positions[has_previous] - 1
    return suffix_positions


def merge(
    transforms: Sequence[np.ndarray], depth: int, rows: np.ndarray | None = None
) -> MergeResult:
    """Merge shard BWTs by the first `depth` symbols of each suffix, optionally restricted to `rows` (ascending).

    LCP lengths are capped at `depth`.
    """
    shard_offsets = lengths_to_offsets(list(map(len, transforms)))
    prefixes, next_rows = map(
        np.concatenate, zip(*map(_build_lookup_tables, transforms, shard_offsets))
    )
    interleave = np.arange(len(prefixes)) if rows is None else rows.copy()
    lcp = np.full(len(interleave), depth, np.int32)
    lcp[:1] = 0
    # Track the output slot and suffix read cursor of each row that is still in a non-singleton block.
    slots = np.arange(len(interleave))
    cursors = interleave.copy()
    is_block_start = slots == 0
    for offset in range(0, depth, _SYMBOLS_PER_ITERATION):
        symbols = prefixes.take(cursors)
        targets, sources = _reinterleave(symbols, is_block_start)
        symbols[targets], cursors[targets] = symbols[sources], cursors[sources]
        interleave[slots[targets]] = interleave[slots[sources]]

        splits = np.flatnonzero(
            (change_mask(symbols) | (symbols.astype(np.uint8) == TERMINATOR))
            & ~is_block_start
        )
        lcp[slots[splits]] = np.minimum(
            offset + _common_prefix_lengths(symbols[splits - 1], symbols[splits]), depth
        )
        is_block_start[splits] = True
        tied = _non_singleton_members(is_block_start)
        slots = slots.take(tied)
        is_block_start = is_block_start.take(tied)
        cursors = next_rows.take(cursors.take(tied))
    return MergeResult(interleave, lcp)


def later_occurrences(
    positions: np.ndarray, common_prefixes: np.ndarray, length: int
) -> np.ndarray:
    """Return all positions except the earliest from each interval of rows sharing a prefix of `length` symbols."""
    is_block_start = common_prefixes < length
    members = _non_singleton_members(is_block_start)
    positions = positions[members]
    is_block_start = is_block_start[members]
    earliest = np.minimum.reduceat(positions, np.flatnonzero(is_block_start))
    return positions[positions != earliest[np.cumsum(is_block_start) - 1]]


def _non_singleton_members(is_block_start: np.ndarray) -> np.ndarray:
    """Return the indices of all elements in blocks with more than one member."""
    return np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))


def _build_lookup_tables(
    transformed: np.ndarray, first_row: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each shard row, return its suffix's first eight symbols as a uint64 and the row of the remaining suffix."""
    next_rows = np.argsort(transformed, kind="stable")
    prefixes = transformed.take(next_rows)
    terminator_rows = np.flatnonzero(prefixes == TERMINATOR)
    next_rows[terminator_rows] = terminator_rows
    for dtype in (np.uint16, np.uint32, np.uint64):
        prefixes = prefixes.astype(dtype) << 8 * prefixes.itemsize | prefixes.take(
            next_rows
        )
        next_rows = next_rows.take(next_rows)
    return prefixes, first_row + next_rows


def _reinterleave(
    symbols: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source indices that sort each unsorted block by its next symbols."""
    descents = np.flatnonzero((symbols[1:] < symbols[:-1]) & ~is_block_start[1:])
    if not len(descents):
        return descents, descents
    block_ids = np.cumsum(is_block_start)
    is_unsorted = np.zeros(block_ids[-1] + 1, bool)
    is_unsorted[block_ids[descents]] = True
    targets = np.flatnonzero(is_unsorted[block_ids])
    keys = symbols[targets]
    if block_ids[-1] > 1:
        # Complex numbers sort lexicographically and can hold the block ID and all 64 symbol bits exactly.
        key_parts = (
            block_ids[targets] << 16 | (keys >> 48).view(np.int64),
            keys.view(np.int64) & (1 << 48) - 1,
        )
        keys = np.stack(key_parts, axis=1, dtype=np.float64).view(np.complex128)[:, 0]
    # Each shard's rows are already sorted, and the stable sort merges these existing runs.
    return targets, targets[np.argsort(keys, kind="stable")]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of packed symbols. Each pair must differ or contain a terminator."""
    left, right = (
        values.astype(">u8").view(np.uint8).reshape(-1, 8) for values in (left, right)
    )
    return np.argmax((left != right) | (left == TERMINATOR), axis=1)


def _build_suffix_array(collection: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, depth = len(collection), _FIRST_SORT_SYMBOLS
    terminators = np.flatnonzero(collection == TERMINATOR)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(size)
    prefixes = np.ndarray(size, ">u8", np.pad(collection, (0, 8)), strides=(1,)).astype(
        np.uint64
    )
    keys = (prefixes >> 8 * (8 - depth)).view(np.int64)
    short_suffixes = np.flatnonzero(suffix_lengths < depth)
    keys[short_suffixes] &= -1 << 8 * (depth - suffix_lengths[short_suffixes])

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, sort_indices = _stable_sort(keys)
        suffixes = suffix_array[slots] = suffixes.take(sort_indices)
        is_block_start = change_mask(keys) | (suffix_lengths.take(suffixes) < depth)
        ranks[suffixes] = current_ranks = np.maximum.accumulate(slots * is_block_start)
        tied = _non_singleton_members(is_block_start)
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = current_ranks.take(tied) * size + ranks.take(suffixes + depth)
        depth *= 2
    return suffix_array


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their indices. Packing indices into the low bits is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.sort(keys), np.argsort(keys, kind="stable")
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1
