"""Tokenize text into token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from watchmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
)
from watchmart.llm.corpus import prepare_texts
from watchmart.llm.tasks import Columns, map_texts
from watchmart.llm.words import Words
from watchmart.workspace import materialize

MAX_TOKENIZER_BYTES = 64 << 20

_SENTENCE_END = re.compile(r"[.!?](?=\s)|\S(?=[\r\n])")
# Word-level encoding is only used if the tokenizer produces the same ids for this text and for these words.
_PROBE_TEXT = "It's,  So.\n\n(42) don't\tstop: é ~ ΟΔΟΣ 東京! 'll"
_PROBE_WORDS = ["it's", ",", "so", ".", *_PROBE_TEXT.split()[2:]]


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with per-text offsets and sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition with its vocabulary size and end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str, end_id: int) -> Vocabulary:
        """Load a tokenizer from a file on the driver and broadcast it. Executors do not need the file."""
        if os.path.getsize(tokenizer_file) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{tokenizer_file} is too large for a tokenizer")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), size, end_id)

    @property
    def id_type(self) -> str:
        return "<u2" if self.size <= 1 << 16 else "<u4"


def tokenize(
    documents_df: DataFrame, vocabulary: Vocabulary, sentences: bool = False
) -> DataFrame:
    """Tokenize each document once and materialize the result. The only special token added is `end_id`.

    Returns `doc_id`, `n_tokens` and `ids` (packed as `vocabulary.id_type`). If `sentences` is set, also returns
    `sentence_ends`, the token offset of each sentence boundary or line break within the text.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets, ends = _get_encoder(
            vocabulary.definition.value, vocabulary.id_type
        ).encode(batch["text"])
        ends = ends[offsets[offsets.searchsorted(ends)] != ends]
        end_offsets = ends.searchsorted(offsets)
        offsets_with_end_id = offsets + np.arange(len(offsets))
        return (
            batch["doc_id"],
            np.diff(offsets_with_end_id),
            pack(np.insert(ids, offsets[1:], vocabulary.end_id), offsets_with_end_id),
            to_list_array(
                ends - offsets[segment_ids(np.diff(end_offsets))], end_offsets
            ),
        )

    schema = "doc_id long, n_tokens long, ids binary, sentence_ends array<int>"
    tokens_df = map_texts(prepare_texts(documents_df), encode_batch, schema)
    return materialize(
        tokens_df if sentences else tokens_df.drop("sentence_ends"),
        "tokens",
        compression="zstd",
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> EncodedBatch:
        texts = texts.to_pylist()
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        offsets = lengths_to_offsets(list(map(len, encodings)))
        sentence_ends = []
        for text, encoding, offset in zip(texts, encodings, offsets):
            boundaries = [match.end() for match in _SENTENCE_END.finditer(text)]
            sentence_ends.append(
                offset
                + np.searchsorted([start for start, _ in encoding.offsets], boundaries)
            )
        return EncodedBatch(ids, offsets, np.concatenate(sentence_ends))


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word, for uncased tokenizers that treat words independently across whitespace.

    The cache is direct-mapped with a fixed size (64 MiB for 16-bit ids), and each slot stores the word's exact bytes.
    Before lookup, the first letter is lowercased and a trailing period or comma is split off as a separate token.
    """

    SLOT_BITS = 21
    LONGEST_WORD = 15
    MOST_IDS = 7
    WORDS_PER_TEXT = 48
    SEPARATOR = "~"

    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        super().__init__(tokenizer, id_type)
        self._spellings = np.zeros((1 << self.SLOT_BITS, 2), np.uint64)
        self._counts_and_ids = np.zeros(
            (1 << self.SLOT_BITS, 1 + self.MOST_IDS), id_type
        )
        self._full_stop, self._comma, self._separator = (
            ids[0] for ids in self._ids([".", ",", self.SEPARATOR])
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        words = Words.of(texts)
        data = words.data
        starts = words.starts
        ends = words.starts + words.lengths
        # Skip an uppercase letter followed by a combining mark, as its lowercase form may normalize differently.
        data[
            starts[(data[starts] - np.uint8(ord("A")) < 26) & (data[starts + 1] < 0x80)]
        ] |= 0x20
        last_byte, next_byte = data[ends - 1], data[ends]
        has_period = last_byte == ord(".")
        has_punct = (has_period | (last_byte == ord(","))) & (
            data[ends - 2] - np.uint8(ord("a")) < 26
        )

        id_buffer, id_starts, counts = self._look_up(
            replace(words, lengths=words.lengths - has_punct)
        )
        counts += has_punct
        ids = id_buffer[concat_ranges(id_starts, counts)]
        word_offsets = lengths_to_offsets(counts)
        ids[word_offsets[1:][has_punct] - 1] = np.where(
            has_period[has_punct], self._full_stop, self._comma
        )
        ends_sentence = (
            has_period
            | (last_byte == ord("!"))
            | (last_byte == ord("?"))
            | (next_byte == ord("\n"))
            | (next_byte == ord("\r"))
        )
        return EncodedBatch(
            ids, word_offsets[words.offsets], word_offsets[1:][ends_sentence]
        )

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer with each word's start offset and token count, encoding any cache misses."""
        head = words.eight_bytes(words.starts, words.lengths)
        tail = (
            words.eight_bytes(words.starts + 8, words.lengths - 8)
            | words.lengths.view(np.uint64) << 56
        )
        slots = (
            ((head * GOLDEN_RATIO_64 ^ head >> 29) + tail) * GOLDEN_RATIO_64
            >> 64 - self.SLOT_BITS
        ).view(np.int64)
        cached_keys = self._spellings.take(slots, axis=0)
        entries = self._counts_and_ids.take(slots, axis=0)
        too_long = words.lengths > self.LONGEST_WORD
        misses = np.flatnonzero(
            (cached_keys[:, 0] != head) | (cached_keys[:, 1] != tail) | too_long
        )

        new_words = pc.dictionary_encode(words.spelled(misses))
        new_ids, new_offsets = self._encode_each(new_words.dictionary.to_pylist())
        dict_indices = new_words.indices.to_numpy()
        id_buffer = np.concatenate(
            [entries.ravel(), new_ids, np.zeros(self.MOST_IDS, self._id_type)]
        )
        id_starts = np.arange(1, entries.size, 1 + self.MOST_IDS)
        counts = entries[:, 0].astype(np.int64)
        id_starts[misses], counts[misses] = (
            entries.size + new_offsets[dict_indices],
            np.diff(new_offsets)[dict_indices],
        )

        cacheable = misses[~too_long[misses] & (counts[misses] <= self.MOST_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._spellings[target_slots] = np.column_stack(
            [head[to_cache], tail[to_cache]]
        )
        self._counts_and_ids[target_slots, 0] = counts[to_cache]
        self._counts_and_ids[target_slots, 1:] = id_buffer[
            id_starts[to_cache, None] + np.arange(self.MOST_IDS)
        ]
        return id_buffer, id_starts, counts

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Words are joined with a separator to amortize per-text overhead."""
        batches = [
            words[start : start + self.WORDS_PER_TEXT]
            for start in range(0, len(words), self.WORDS_PER_TEXT)
        ]
        all_ids: list[int] = []
        for batch in batches:
            (ids,) = self._ids([f" {self.SEPARATOR} ".join([*batch, ""])])
            if ids.count(self._separator) != len(batch):
                # A word contains the separator token. Temporarily escape those occurrences as -1.
                escaped = (
                    [-1 if token == self._separator else token for token in word_ids]
                    for word_ids in self._ids(batch)
                )
                ids = [
                    token
                    for word_ids in escaped
                    for token in (*word_ids, self._separator)
                ]
            all_ids += ids
        flat_ids = np.array(all_ids, np.int64)
        separators = np.flatnonzero(flat_ids == self._separator)
        flat_ids[flat_ids < 0] = self._separator
        return np.delete(flat_ids, separators).astype(
            self._id_type
        ), lengths_to_offsets(np.diff(separators, prepend=-1) - 1)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: str) -> _TextEncoder:
    """Return the encoder, cached per worker process so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    full_text, *per_word = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_WORDS], add_special_tokens=False
    )
    use_word_cache = (
        full_text.ids == [token for word in per_word for token in word.ids]
        and len(per_word[1]) == len(per_word[3]) == 1
    )
    return (_WordEncoder if use_word_cache else _TextEncoder)(tokenizer, id_type)
