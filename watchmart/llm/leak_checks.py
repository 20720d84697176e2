"""Contamination checks that decide whether a span of a document leaks a benchmark item."""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_ANSWER_MARKER_PATTERN = re.compile(r"\banswer\s*[:=]|####", re.IGNORECASE)
_FALLBACK_ANSWER_WORDS = 5
_ANSWER_WINDOW_WORDS = 32

WordList = Sequence[Hashable]


class Leak(NamedTuple):
    """The fraction of an item's words matched in order, whether its answer was found, and the word span searched."""

    overlap: float
    answer_found: bool
    first_word: int
    end_word: int


@dataclass(frozen=True)
class LeakCheck:
    """Thresholds and matching rules for detecting a leaked benchmark item.

    A window leaks an item if it contains at least `min_overlap` of the item's words in order, or
    `min_overlap_with_answer` when the exact answer is nearby. Windows are 1.5 times the item length to allow for
    inserted words. Items longer than `excerpt_words` are checked in overlapping excerpts, so a paragraph quoted from a
    long reading passage is also detected. An exact run of `min_run_words` is a leak regardless of overlap. For items
    shorter than `min_item_words`, a partial match is indistinguishable from chance, so both the full item and its
    answer must be present.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 8
    excerpt_words: int = 64
    min_run_words: int = 16

    def excerpt_around(self, center: int, item_length: int) -> int:
        """Return the start offset of the excerpt centered on word `center`, clamped to the item's bounds."""
        return max(
            min(center - self.excerpt_words // 2, item_length - self.excerpt_words), 0
        )

    def find(self, item: WordList, answer: WordList, words: WordList) -> Leak | None:
        """Return the leaking window with the highest overlap, if any. Ties prefer an answer match, then the earliest."""
        masks = _build_position_masks(item)
        if _bit_parallel_lcs_length(masks, len(item), words) / len(item) < min(
            self.min_overlap, self.min_overlap_with_answer
        ):
            return None
        window_size = len(item) * 3 // 2
        stride = max(len(item) // 8, 1)
        leaks = []
        for start in range(0, max(len(words) - window_size, 0) + stride, stride):
            overlap = _bit_parallel_lcs_length(
                masks, len(item), words[start : start + window_size]
            ) / len(item)
            answer_found = _contains_phrase(
                words[start : start + window_size + _ANSWER_WINDOW_WORDS], answer
            )
            if overlap >= (
                self.min_overlap_with_answer if answer_found else self.min_overlap
            ):
                leaks.append(
                    Leak(
                        overlap,
                        answer_found,
                        start,
                        min(start + window_size, len(words)),
                    )
                )
        return max(leaks, key=lambda leak: leak[:2], default=None)

    def judge_quote(
        self, item: WordList, answer: WordList, words: WordList, item_offset: int
    ) -> Leak | None:
        """Return the leak, if any, for an exact match of an item or a long run of it, aligned at `item_offset`."""
        start = max(item_offset, 0)
        end = min(item_offset + len(item), len(words))
        answer_found = _contains_phrase(
            list(words[start : end + _ANSWER_WINDOW_WORDS]), answer
        )
        if len(item) < self.min_item_words and answer and not answer_found:
            return None
        return Leak(
            common_subsequence_length(item, words[start:end]) / len(item),
            answer_found,
            start,
            end,
        )


def extract_answer(item: str) -> str:
    """Infer a missing answer from the text after the item's last answer marker, falling back to its final words."""
    *before, after = _ANSWER_MARKER_PATTERN.split(item)
    return after if before else " ".join(item.split()[-_FALLBACK_ANSWER_WORDS:])


def common_subsequence_length(left: WordList, right: WordList) -> int:
    return _bit_parallel_lcs_length(_build_position_masks(left), len(left), right)


def _build_position_masks(words: WordList) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _bit_parallel_lcs_length(
    masks: dict[Hashable, int], length: int, words: WordList
) -> int:
    """Compute the LCS length with the bit-parallel method of Crochemore et al. (2001), one integer per DP table row."""
    row = full_mask = (1 << length) - 1
    for word in words:
        if matched := row & masks.get(word, 0):
            row = (row + matched | row - matched) & full_mask
    return length - row.bit_count()


def _contains_phrase(words: WordList, phrase: WordList) -> bool:
    starts = (
        position for position, word in enumerate(words) if phrase and word == phrase[0]
    )
    return any(words[start : start + len(phrase)] == phrase for start in starts)
