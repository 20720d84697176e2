"""Read and write a corpus as blocks of compressed token ids that can be decoded independently and in parallel.

A token folder has the following layout. All numbers are little-endian.

- `frequencies.bin`: the frequency table shared by all blocks, with 32 bits per vocabulary id.
- `part-<n>.rans`: blocks of whole documents, in ascending `doc_id` order within and across files. A block contains the
  magic bytes `RANS`, the table's CRC-32, the document count (64 bits), the document ids and token counts (64 bits
  each), a `rans` stream, and the CRC-32 of all preceding bytes in the block.
- `index`: a Parquet table with one row per block. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchmart import folders
from watchmart.llm import files, rans
from watchmart.llm.arrays import lengths_to_offsets, pack, column_to_numpy
from watchmart.llm.ordering import with_running_total
from watchmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sum_vectors,
)
from watchmart.llm.tokenization import Vocabulary, tokenize
from watchmart.workspace import materialize, scratch_scope, get_shuffle_partitions

BLOCK_TOKENS = 1 << 21

_BLOCK_MAGIC = b"RANS"
_BLOCK_HEADER = struct.Struct("<4sIQ")
_CHECKSUM = struct.Struct("<I")
_BLOCK_INDEX_SCHEMA = (
    "file string, offset long, bytes long, first_id long, last_id long, n_tokens long"
)
_LEAST_ID = -(1 << 63)
_GREATEST_ID = (1 << 63) - 1


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize all documents and write them to a new folder, rANS-encoded with corpus-wide token frequencies.

    A block ends at the first document boundary after about `block_tokens` tokens, so a very long text produces a larger
    block with more checkpoints. Null or empty text is encoded as just the end token. Rows with a null id are dropped,
    duplicate ids keep the greatest text, other columns are ignored, and empty input produces a folder with no blocks.
    """
    folder, id_type = (
        files.create_empty_folder(documents.sparkSession, folder),
        vocabulary.id_type,
    )

    def count_token_ids(counts: np.ndarray, batches: Batches) -> None:
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                column_to_numpy(batch["ids"], id_type)[0], minlength=len(counts)
            )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        blocks = _group_into_blocks(batches, block_tokens)
        if (first_block := next(blocks, None)) is None:
            return
        freq_table = _read_frequency_table(folder)
        file_name = f"part-{TaskContext.get().partitionId():06d}.rans"
        file_offset = 0
        with files.create_file(f"{folder}/{file_name}") as stream:
            for block in chain([first_block], blocks):
                doc_ids, (token_ids, offsets) = block[
                    "doc_id"
                ].to_numpy(), column_to_numpy(block["ids"], id_type)
                block_bytes = stream.write(
                    _serialize_block(
                        doc_ids,
                        np.diff(offsets),
                        rans.encode(token_ids, freq_table),
                        freq_table,
                    )
                )
                yield [file_name], [file_offset], [block_bytes], doc_ids[:1], doc_ids[
                    -1:
                ], [len(token_ids)]
                file_offset += block_bytes

    with scratch_scope():
        tokenized = tokenize(documents, vocabulary)
        counts = sum_vectors(tokenized.select("ids"), count_token_ids, vocabulary.size)
        with files.create_file(f"{folder}/frequencies.bin") as table_file:
            table_file.write(rans.FrequencyTable.from_counts(counts).to_bytes())
        sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        block_index = materialize(
            map_batches(sorted_docs, write_partition, _BLOCK_INDEX_SCHEMA), "blocks"
        )
        with_running_total(
            block_index, ["first_id"], "n_tokens", "start"
        ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_id: int = _LEAST_ID,
    last_id: int = _GREATEST_ID,
) -> DataFrame:
    """Decode all documents, or those in an inclusive id range, failing on any block checksum mismatch.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` as little-endian
    unsigned 32-bit integers. A range read fetches only the overlapping blocks and decodes from the nearest checkpoint.
    """
    folder = folders.qualify_path(spark, folder)

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        freq_table = _read_frequency_table(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(f"{folder}/{entry['file']}") as file:
                doc_ids, lengths, stream = _parse_block(
                    file.read_at(entry["bytes"], entry["offset"]), freq_table
                )
            start = doc_ids.searchsorted(first_id)
            end = doc_ids.searchsorted(last_id, "right")
            offsets = lengths_to_offsets(lengths)[start : end + 1]
            token_ids = rans.decode(stream, freq_table, offsets[0], offsets[-1])
            yield doc_ids[start:end], entry["start"] + offsets[:-1], lengths[
                start:end
            ], pack(token_ids, offsets - offsets[0])

    block_index = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )
    matching_blocks = block_index.filter(
        (col("last_id") >= first_id)
        & (col("first_id") <= last_id)
        & lit(first_id <= last_id)
    )
    # Set the partition count explicitly: index rows are tiny, but each one represents a whole block to decode.
    repartitioned = matching_blocks.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(
        repartitioned, read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _group_into_blocks(batches: Batches, block_tokens: int) -> Iterator[pa.Table]:
    buffer, num_tokens = [], 0
    for batch in slice_batches(batches, "ids", max(block_tokens // 8, 1)):
        buffer.append(batch)
        num_tokens += batch["n_tokens"].to_numpy().sum()
        if num_tokens >= block_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _read_frequency_table(folder: str) -> rans.FrequencyTable:
    with files.open_file(f"{folder}/frequencies.bin") as file:
        return rans.FrequencyTable(np.frombuffer(file.read(), "<u4"))


def _serialize_block(
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    stream: bytes,
    freq_table: rans.FrequencyTable,
) -> bytes:
    header = _BLOCK_HEADER.pack(_BLOCK_MAGIC, freq_table.checksum, len(doc_ids))
    content = b"".join([header, doc_ids.astype("<i8"), lengths.astype("<i8"), stream])
    return content + _CHECKSUM.pack(zlib.crc32(content))


def _parse_block(
    block: bytes, freq_table: rans.FrequencyTable
) -> tuple[np.ndarray, np.ndarray, bytes]:
    content = block[: -_CHECKSUM.size]
    if not block.startswith(_BLOCK_MAGIC) or not block.endswith(
        _CHECKSUM.pack(zlib.crc32(content))
    ):
        raise rans.CorruptTokensError("a block does not match its checksum")
    _, table_checksum, num_docs = _BLOCK_HEADER.unpack_from(content)
    if table_checksum != freq_table.checksum:
        raise rans.CorruptTokensError("a block was coded with another frequency table")
    doc_metadata = np.frombuffer(content, "<i8", 2 * num_docs, _BLOCK_HEADER.size)
    return (
        doc_metadata[:num_docs],
        doc_metadata[num_docs:],
        content[_BLOCK_HEADER.size + doc_metadata.nbytes :],
    )
