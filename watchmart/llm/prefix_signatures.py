"""Signatures for shingle sets, such that any two sufficiently similar sets share at least one.

Implements prefix filtering with token combinations (Wang et al., "Local similarity search for unstructured text",
2016). Tokens are sorted by ascending frequency and divided into classes. A rare token is a signature by itself.
Frequent tokens are indexed in pairs and very frequent ones in triples, which few sets share by chance. To limit the
number of combinations, each class is hash-partitioned into groups, and tokens combine only within their group.

A group with `n` prefix tokens and combinations of size `k` can lose `n - k` tokens and still contain a combination.
The prefix is therefore extended until its coverage, the sum of `n - k + 1`, exceeds the number of tokens that can be
missing from a matching set. Each signature also encodes a size tier (the bit length of a set's size), so sets of very
different sizes never become candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchmart.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    mix64,
    concat_ranges,
    run_starts,
)
from watchmart.llm.words import Words

COUNTER_BITS = 22
_LEVELS_PER_DOUBLING = 1024
_MIN_PARITY_BITS = 64
_COUNTERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Shingles are indexed in pairs once their estimated document frequency reaches `pairs_from`, and in triples once it
    reaches `triples_from`. These two thresholds affect only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    pairs_from: int = 64
    triples_from: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage is from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Fewer than `width` words form a single shingle."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    shingles = padded[:-width]
    for shift in range(1, width):
        shingles = (shingles ^ shingles >> 32) * GOLDEN_RATIO_64 + padded[
            shift : shift - width
        ]
    shingles = mix64(shingles)
    for start, n_words in zip(starts.tolist(), word_counts.tolist()):
        tokens = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield tokens[change_mask(tokens)]


def counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> 64 - COUNTER_BITS).view(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Subtract the noise floor from the hashed counters and quantize them to a 16-bit log scale.

    Approximate counts are enough: any token order gives correct results as long as all sets use the same one.
    """
    noise_floor = counts.min()
    batches = np.array_split(counts, 1 + len(counts) // _COUNTERS_PER_BATCH)
    return np.concatenate([_to_log_level(batch - noise_floor) for batch in batches])


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set and the prefix coverage preceding each one.

    The coverage of the first signature two sets share is a lower bound on the tokens missing from the other set.
    """
    required_coverage = min(
        len(tokens) - config.least_overlap(len(tokens)) + 1, len(tokens)
    )
    token_levels = levels[counter_index(tokens)]
    order = np.argsort(token_levels, kind="stable")
    pairs_start, triples_start = token_levels[order].searchsorted(
        _to_log_level(np.array([config.pairs_from, config.triples_from]))
    )
    n_singles = min(pairs_start, required_coverage)
    # Two sets are compared in the smaller set's tier, so emit signatures for every tier a smaller match could be in.
    tiers = range(
        config.least_overlap(len(tokens)).bit_length(), len(tokens).bit_length() + 1
    )
    signatures = [
        (tokens[order[:n_singles]] + tier, np.arange(n_singles)) for tier in tiers
    ]
    if n_singles < required_coverage:
        frequent_tokens = tokens[order[pairs_start:]]
        arities = 2 + (np.arange(pairs_start, len(tokens)) >= triples_start)
        for tier in tiers:
            for keys, coverage in _combinations(
                frequent_tokens,
                arities,
                _group_count(tier, config),
                required_coverage - n_singles,
            ):
                signatures.append((keys + tier, n_singles + coverage))
    keys, coverage = zip(*signatures)
    return np.concatenate(keys), np.concatenate(coverage)


def parity_bits(tokens: np.ndarray) -> bytes:
    """Build a bitmap with one to two bits per token. A bit is set if an odd number of tokens hash to it."""
    n_bits = max(1 << len(tokens).bit_length(), _MIN_PARITY_BITS)
    return np.packbits(
        np.bincount((tokens & n_bits - 1).view(np.int64), minlength=n_bits) & 1,
        bitorder="little",
    ).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two sets, given their `parity_bits`."""
    width, diff_bits = min(len(one), len(other)), 0
    for bitmap in (one, other):
        for start in range(0, len(bitmap), width):
            diff_bits ^= int.from_bytes(bitmap[start : start + width], "little")
    return diff_bits.bit_count()


def _to_log_level(counts: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(1 + counts)).astype(np.uint16)


def _group_count(tier: int, config: SimilarityConfig) -> int:
    """Return the number of hash groups per token class in a tier: about one per two tokens of coverage.

    Each group consumes up to three tokens that add no coverage. Sets too small for this overhead get no groups, and
    their tokens are indexed individually.
    """
    min_size = 1 << tier - 1
    min_overlap = config.least_overlap(min_size)
    return min((min_size - min_overlap + 2) // 2, (min_overlap - 1) // 3)


def _combinations(
    tokens: np.ndarray, arities: np.ndarray, n_groups: int, required_coverage: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not n_groups:
        yield tokens[:required_coverage], np.arange(required_coverage)
        return
    tokens = tokens[: required_coverage + 3 * n_groups]
    arities = arities[: required_coverage + 3 * n_groups]
    group_ids = arities * n_groups + (tokens % n_groups).view(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    tokens = tokens[group_order]
    arities = arities[group_order]
    rank_in_group = np.arange(len(tokens)) - run_starts(
        change_mask(group_ids[group_order])
    )
    adds_coverage = np.zeros(len(tokens), bool)
    adds_coverage[group_order] = rank_in_group >= arities - 1
    coverage = (np.cumsum(adds_coverage) - adds_coverage)[group_order]
    for arity in (2, 3):
        # Build each combination backwards from its last token.
        last_idx = member_idx = np.flatnonzero(
            (arities == arity) & (coverage < required_coverage)
        )
        keys = tokens[member_idx]
        for _ in range(arity - 1):
            n_choices = rank_in_group[member_idx]
            last_idx = np.repeat(last_idx, n_choices)
            member_idx = concat_ranges(member_idx - n_choices, n_choices)
            keys = mix64(np.repeat(keys, n_choices)) + tokens[member_idx]
        yield keys, coverage[last_idx]
