"""Order-preserving packing of documents into training sequences with a fixed context window.

All document tokens form one stream, which can be cut at document boundaries, at sentence boundaries and every few
tokens within a long sentence. Dynamic programming selects the cuts that minimize padding plus truncation penalties.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from watchmart.llm.arrays import (
    change_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    column_to_numpy,
)
from watchmart.llm.corpus import concat_binary
from watchmart.llm.ordering import with_running_total
from watchmart.llm.tasks import Batches, Columns, map_batches, map_groups, slice_batches
from watchmart.llm.tokenization import Vocabulary, tokenize
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize

_PLAN_SCHEMA = "doc_id long, shard long, lengths array<long>, sequences array<long>, offsets array<long>"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Context window size and cut penalties, measured in padding tokens. Cuts between documents have no penalty.

    Packing is solved exactly within shards of whole documents, each with about `shard_tokens` tokens. Sharding adds at
    most one sequence per shard and is independent of the input partitioning.
    """

    window: int = 4096
    sentence_cut_penalty: int = 32
    mid_sentence_penalty: int = 160
    shard_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.window, self.shard_tokens) < 1:
            raise ValueError("a window and a shard hold at least one token")

    @property
    def mid_sentence_step(self) -> int:
        return max(self.window // 64, 1)


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence. Every token belongs to exactly one piece.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`, `sequence_id` (zero-based,
    in `doc_id` order), `offset` within the sequence, and `ids` as little-endian unsigned 32-bit integers.

    A null or empty text produces only the end-of-text token, and a long text spans as many sequences as needed. Ties
    are broken in favor of later cuts. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the
    maximum text, and other columns are ignored. Empty input produces an empty result.
    """
    tokens_df = tokenize(documents_df, vocabulary, sentences=True)
    id_type = vocabulary.id_type
    positions_df = with_running_total(
        tokens_df.drop("ids"), ["doc_id"], "n_tokens", "position"
    )
    sharded_df = positions_df.withColumn(
        "shard", expr(f"position DIV {config.shard_tokens}")
    )
    plans_df = materialize(
        map_groups(
            sharded_df,
            ["shard"],
            lambda shard: _plan_shard(shard, config),
            _PLAN_SCHEMA,
        ),
        "plans",
    )
    counts_df = plans_df.groupBy("shard").agg(
        (F.max(array_max("sequences")) + 1).alias("n_sequences")
    )
    numbered_df = lookup_join(
        plans_df,
        with_running_total(counts_df, ["shard"], "n_sequences", "first_sequence"),
        ["shard"],
    )

    def split_into_pieces(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            ids, doc_offsets = column_to_numpy(batch["ids"], id_type)
            lengths, sequence_ids = (
                batch[name].flatten().to_numpy() for name in ("lengths", "sequences")
            )
            doc_idx = segment_ids(batch["lengths"].value_lengths().to_numpy())
            piece_offsets = lengths_to_offsets(lengths)
            yield (
                batch["doc_id"].take(doc_idx),
                piece_offsets[:-1] - doc_offsets[doc_idx],
                lengths,
                np.diff(doc_offsets)[doc_idx],
                batch["first_sequence"].to_numpy()[doc_idx] + sequence_ids,
                batch["offsets"].flatten(),
                pack(ids.astype("<u4"), piece_offsets),
            )

    return map_batches(
        tokens_df.select("doc_id", "ids").join(numbered_df, "doc_id"),
        split_into_pieces,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens`, `doc_ids` and `ids`.

    Sequences are padded to `window` unless their length is a power of two, since those already batch efficiently.
    """
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padded_ids = concat_binary(
        concat(
            "pieces.ids", array_repeat(lit(pad_id.to_bytes(4, "little")), pad_length)
        )
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost subsequence of `positions` that includes both ends and has gaps of at most `window`.

    A sequence from `i` to `j` costs `window - (positions[j] - positions[i]) + penalties[j]`. The best start for `j`
    therefore minimizes `cost[i] + positions[i]` within the window. A monotonic deque tracks this sliding minimum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + window + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _plan_shard(shard: pa.Table, config: PackingConfig) -> Columns:
    shard = shard.sort_by("doc_id")
    doc_offsets = lengths_to_offsets(shard["n_tokens"].to_numpy())
    relative_ends = shard["sentence_ends"].combine_chunks()
    sentence_ends = (
        relative_ends.flatten().to_numpy()
        + doc_offsets[segment_ids(relative_ends.value_lengths().to_numpy())]
    )
    positions, penalties = _find_candidate_cuts(doc_offsets, sentence_ends, config)
    cuts = np.array(choose_cuts(positions.tolist(), penalties.tolist(), config.window))

    piece_offsets = np.union1d(doc_offsets, cuts)
    sequence_ids = cuts.searchsorted(piece_offsets[:-1], "right") - 1
    list_offsets = piece_offsets.searchsorted(doc_offsets)
    piece_columns = (
        np.diff(piece_offsets),
        sequence_ids,
        piece_offsets[:-1] - cuts[sequence_ids],
    )
    return (
        shard["doc_id"],
        shard["shard"],
        *(to_list_array(values, list_offsets) for values in piece_columns),
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = config.mid_sentence_step
    n_steps = np.maximum(np.diff(boundaries) - 1, 0) // step
    cuts_by_type = (
        doc_offsets,
        sentence_ends,
        np.repeat(boundaries[:-1], n_steps) + step * concat_ranges(1, n_steps),
    )
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(
        [0, config.sentence_cut_penalty, config.mid_sentence_penalty],
        list(map(len, cuts_by_type)),
    )
    order = np.argsort(positions, kind="stable")
    order = order[change_mask(positions[order])]
    return positions[order], penalties[order]
