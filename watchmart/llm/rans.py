"""Entropy coding with a static range asymmetric numeral system (rANS; Duda, 2013), interleaved as in Giesen (2014).

The id at index `i` of a stream belongs to lane `i mod n_lanes`. Each lane has a 64-bit state, and all lanes share one
sequence of 32-bit words, so advancing every lane takes only a few vectorized operations. Periodic checkpoints record
the states and the word position. Decoding can start at any checkpoint and is verified against a CRC-32 of the ids.

Stream layout (little-endian): id count (64 bits), lane count (32 bits), steps between checkpoints (32 bits),
checkpoints, words.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

MAX_LANES = 2048
# Each lane adds eight bytes per checkpoint, so short streams use fewer lanes.
IDS_PER_LANE = 1024
CHECKPOINT_STEPS = 512

_MIN_STATE = 1 << 32
_STREAM_HEADER = struct.Struct("<QII")


class CorruptTokensError(ValueError):
    """Raised when stored token ids are truncated or fail checksum verification."""


class FrequencyTable:
    """Token id frequencies, normalized to sum to a power of two."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table from raw counts, giving every observed id a frequency of at least one."""
        total = 1 << max(len(counts).bit_length() + 4, 12)
        is_observed = counts > 0
        frequencies = is_observed + (
            counts / max(counts.sum(), 1) * (total - is_observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    @cached_property
    def id_by_slot(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies))
        return np.repeat(
            ids.astype(np.min_scalar_type(ids[-1])), self.frequencies.view(np.int64)
        )


def encode(
    ids: np.ndarray, table: FrequencyTable, checkpoint_steps: int = CHECKPOINT_STEPS
) -> bytes:
    n_lanes = min(max(len(ids) // IDS_PER_LANE, 1), MAX_LANES)
    section_size = n_lanes * checkpoint_steps
    checkpoints = np.zeros(-(-len(ids) // section_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _MIN_STATE, np.uint64)
    words: list[np.ndarray] = []
    # rANS is last-in, first-out, so encode the ids in reverse order.
    for section_idx in reversed(range(len(checkpoints))):
        section = ids[section_idx * section_size : (section_idx + 1) * section_size]
        for start in reversed(range(0, len(section), n_lanes)):
            symbols = section[start : start + n_lanes].astype(np.intp)
            frequency = table.frequencies.take(symbols)
            state = states[: len(symbols)]
            if not frequency.all():
                raise ValueError("an id is missing from the frequency table")
            (renorm_lanes,) = (state >> 64 - table.precision >= frequency).nonzero()
            renorm_states = state.take(renorm_lanes)
            words.append(renorm_states.astype("<u4"))
            state[renorm_lanes] = renorm_states >> 32
            state += state // frequency * (
                (1 << table.precision) - frequency
            ) + table.starts.take(symbols)
        checkpoints[section_idx] = (
            sum(map(len, words)),
            zlib.crc32(section.astype("<u4")),
            states,
        )
    header = _STREAM_HEADER.pack(len(ids), n_lanes, checkpoint_steps)
    return b"".join([header, checkpoints.tobytes(), *reversed(words)])


def decode(
    stream: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return ids `start:end` of a stream, decoding only the checkpointed sections that overlap that range."""
    n_ids, n_lanes, checkpoint_steps = _STREAM_HEADER.unpack_from(stream)
    section_size, end = n_lanes * checkpoint_steps, n_ids if end is None else end
    checkpoints = np.frombuffer(
        stream,
        _checkpoint_dtype(n_lanes),
        -(-n_ids // section_size),
        _STREAM_HEADER.size,
    )
    words = np.frombuffer(
        stream, "<u4", offset=_STREAM_HEADER.size + checkpoints.nbytes
    )
    sections = [
        _decode_section(
            checkpoints[section_idx],
            words,
            min(section_size, n_ids - section_idx * section_size),
            table,
        )
        for section_idx in range(start // section_size, -(-end // section_size))
    ]
    return np.concatenate([np.empty(0, "<u4"), *sections])[start % section_size :][
        : end - start
    ]


def _decode_section(
    checkpoint: np.void, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    position = len(words) - int(checkpoint["words_left"])
    ids = np.empty(n_ids, "<u4")
    for start in range(0, n_ids, len(states)):
        state = states[: n_ids - start]
        slot = state & (1 << table.precision) - 1
        symbols = ids[start : start + len(state)] = table.id_by_slot.take(
            slot.view(np.int64)
        ).astype(np.intp)
        state[:] = (
            table.frequencies.take(symbols) * (state >> table.precision)
            + slot
            - table.starts.take(symbols)
        )
        (renorm_lanes,) = (state < _MIN_STATE).nonzero()
        if position + len(renorm_lanes) > len(words):
            raise CorruptTokensError("a stream ends early")
        state[renorm_lanes] = (
            state.take(renorm_lanes) << 32
            | words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["crc32"]:
        raise CorruptTokensError("decoded ids do not match their checksum")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("words_left", "<u4"), ("crc32", "<u4"), ("states", "<u8", (n_lanes,))]
    )
