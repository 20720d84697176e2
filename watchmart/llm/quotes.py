"""Exact-match detection of benchmark quotes: a long n-gram from an item, or a short item in full.

Every n-gram of every text is looked up by hash, so detection does not depend on the recall of a similarity search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchmart.llm.arrays import GOLDEN_RATIO_64, change_mask, concat_ranges
from watchmart.llm.leak_checks import Leak, LeakCheck
from watchmart.llm.words import Words, letters_and_digits

_FILTER_BITS = 22
# Code point ranges as [start, end) pairs: Thai through Myanmar, Khmer, kana and Han, and their variant forms.
_UNSPACED_SCRIPT_RANGES = np.array(
    [0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000, 0xF900, 0xFB00, 0xFF00, 0xFFF0]
)
_FULL_WIDTH_PUNCTUATION_RANGES = np.array(
    [0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66]
)


@dataclass(frozen=True)
class _Terms:
    """Hashed words of a text batch. In unspaced scripts a quote can start anywhere, so each character is a term."""

    hashes: np.ndarray
    offsets: np.ndarray
    word_numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Terms:
        words = Words.of(pc.utf8_lower(texts), letters_and_digits)
        terms = _split_unspaced_scripts(words)
        word_numbers = concat_ranges(0, np.diff(words.offsets))
        if terms is not words:
            word_numbers = word_numbers[
                words.starts.searchsorted(terms.starts, "right") - 1
            ]
        return cls(terms.hashes(), terms.offsets, word_numbers)

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def windows(self, widths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the hashes of all n-grams of that width, ignoring text boundaries."""
        hashes, prev_width = np.zeros_like(self.hashes), 0
        for width in sorted(widths):
            for shift in range(prev_width, width):
                shifted = self.hashes[shift:]
                hashes = hashes[: len(shifted)] * GOLDEN_RATIO_64 + shifted
            prev_width = width
            yield width, hashes


@dataclass(frozen=True)
class QuoteIndex:
    """An n-gram index of benchmark items. Stores sorted hashes, item indices and in-item positions for each width."""

    items: _Terms
    answers: _Terms
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    present: np.ndarray
    check: LeakCheck

    @classmethod
    def of(cls, texts: pa.Array, answers: pa.Array, check: LeakCheck) -> QuoteIndex:
        items = _Terms.of(texts)
        windows = {}
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        lengths = np.diff(items.offsets)
        widths = np.minimum(lengths, check.min_run_words)
        for width, all_hashes in items.windows(set(widths.tolist()) - {0}):
            selected = np.flatnonzero(widths == width)
            counts = lengths[selected] - width + 1
            hashes = all_hashes[concat_ranges(items.offsets[selected], counts)]
            order = hashes.argsort(kind="stable")
            hashes = hashes[order]
            item_indices = np.repeat(selected, counts)[order]
            positions = concat_ranges(0, counts)[order]
            is_distinct = change_mask(hashes) | change_mask(item_indices)
            windows[width] = (
                hashes[is_distinct],
                item_indices[is_distinct],
                positions[is_distinct],
            )
            prefilter[hashes >> 64 - _FILTER_BITS] = True
        return cls(items, _Terms.of(answers), windows, prefilter, check)

    def search(
        self, texts: pa.Array, known_pairs: Iterable[tuple[int, int]] = ()
    ) -> Iterator[tuple[int, int, Leak, int]]:
        """Find the first quote for each (text, item) pair that is not in `known_pairs`.

        Yields the text index, the item index, the leak, and the index of the excerpt's first word within the item.
        """
        terms = _Terms.of(texts)
        matched_pairs = set(known_pairs)
        for text_idx, text_pos, item_idx, item_pos, width in self._hits(terms):
            if (text_idx, item_idx) in matched_pairs:
                continue
            text_terms = terms.of_text(text_idx)
            item_terms = self.items.of_text(item_idx)
            if not np.array_equal(
                text_terms[text_pos : text_pos + width],
                item_terms[item_pos : item_pos + width],
            ):
                continue
            excerpt_start = self.check.excerpt_around(
                item_pos + self.check.excerpt_words // 2, len(item_terms)
            )
            excerpt = item_terms[
                excerpt_start : excerpt_start + self.check.excerpt_words
            ]
            answer = self.answers.of_text(item_idx)
            if leak := self.check.judge_quote(
                excerpt.tolist(),
                answer.tolist(),
                text_terms,
                text_pos - item_pos + excerpt_start,
            ):
                matched_pairs.add((text_idx, item_idx))
                word_numbers = terms.word_numbers[terms.offsets[text_idx] :]
                leak = leak._replace(
                    first_word=word_numbers[leak.first_word],
                    end_word=word_numbers[leak.end_word - 1] + 1,
                )
                yield text_idx, item_idx, leak, self.items.word_numbers[
                    self.items.offsets[item_idx] + excerpt_start
                ]

    def _hits(self, terms: _Terms) -> Iterator[tuple[int, int, int, int, int]]:
        for width, text_hashes in terms.windows(self.windows):
            item_hashes, item_indices, positions = self.windows[width]
            starts = np.flatnonzero(self.present[text_hashes >> 64 - _FILTER_BITS])
            lefts = item_hashes.searchsorted(text_hashes[starts])
            rights = item_hashes.searchsorted(text_hashes[starts], "right")
            text_indices = terms.offsets.searchsorted(starts, "right") - 1
            matches = np.column_stack(
                [text_indices, starts - terms.offsets[text_indices], lefts, rights]
            )[lefts < rights]
            for text_idx, text_pos, left, right in matches.tolist():
                for item_idx, item_pos in zip(
                    item_indices[left:right].tolist(), positions[left:right].tolist()
                ):
                    yield text_idx, text_pos, item_idx, item_pos, width


def _split_unspaced_scripts(words: Words) -> Words:
    """Split words around each unspaced-script character and each four-byte UTF-8 character, such as rare Han."""
    data = words.data
    lead_idx = np.flatnonzero(data >= 0xE0)
    high, middle, low = (
        data[lead_idx + offset].astype(np.int32) for offset in range(3)
    )
    code_points = (high & 0x1F) << 12 | (middle & 0x3F) << 6 | low & 0x3F
    is_four_byte = high >= 0xF0
    is_standalone = is_four_byte | (
        _UNSPACED_SCRIPT_RANGES.searchsorted(code_points, "right") % 2 == 1
    )
    if not is_standalone.any():
        return words
    is_word_byte = letters_and_digits(data)
    is_word_byte[
        lead_idx[
            _FULL_WIDTH_PUNCTUATION_RANGES.searchsorted(code_points, "right") % 2 == 1,
            None,
        ]
        + np.arange(3)
    ] = False
    is_boundary = np.diff(is_word_byte, prepend=False)
    is_boundary[lead_idx[is_standalone]] = is_boundary[
        (lead_idx + 3 + is_four_byte)[is_standalone]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(is_word_byte[boundaries])
    starts = boundaries[start_idx]
    text_starts = np.append(words.starts, len(data))[words.offsets]
    return Words(
        data,
        starts,
        boundaries[start_idx + 1] - starts,
        starts.searchsorted(text_starts),
    )
