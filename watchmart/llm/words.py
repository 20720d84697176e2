"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    column_to_numpy,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Padding keeps a 16-byte read from the start of the last word in bounds.
_PADDING = np.zeros(16, np.uint8)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of lowercase ASCII letters, digits and non-ASCII characters other than common punctuation."""
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    latin1_punct = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    three_byte_starts = np.flatnonzero(data >> 1 == 0xE2 >> 1)
    three_byte_punct = three_byte_starts[
        data[three_byte_starts + 1] == 0x80
    ]  # U+2000 to U+203F and U+3000 to U+303F
    mask[latin1_punct[:, None] + np.arange(2)] = False
    mask[three_byte_punct[:, None] + np.arange(3)] = False
    return mask


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as spans of a UTF-8 buffer. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ) -> Words:
        """Split texts into maximal runs of word bytes. A newline is appended to each text."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_offsets = column_to_numpy(
            pc.binary_join_element_wise(texts, empty, newline, null_handling="replace")
        )
        bounds = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = bounds[::2].copy()
        return cls(
            np.concatenate([data, _PADDING]),
            starts,
            bounds[1::2] - starts,
            starts.searchsorted(text_offsets),
        )

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.eight_bytes(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = mix64(
            self.eight_bytes(
                self.starts[word_idx] + byte_offsets,
                self.lengths[word_idx] - byte_offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(block_hashes + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        lengths = self.lengths[indices]
        return pack(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.large_string())
