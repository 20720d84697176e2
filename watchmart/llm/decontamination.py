"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Count term frequencies over the whole corpus.
2. Fit a latent space with a randomised SVD of the benchmark passages and the full text of all documents.
3. Project every document passage into that space and compare it with the benchmark passages by cosine similarity.
4. Verify each candidate's context by its longest common subsequence with the item excerpt and a search for the answer.
5. Hash every sliding window to find any remaining exact quotes of a long word sequence or an entire short item.

Documents are never shuffled. The benchmark is broadcast in blocks of bounded size; each block takes one scan to fit
its latent space and one to search it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, struct

from watchmart.llm.arrays import pack
from watchmart.llm.corpus import (
    prepare_texts,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from watchmart.llm.latent_space import (
    PASSAGE_WORDS,
    Passages,
    randomised_svd,
    compute_term_weights,
)
from watchmart.llm.leak_checks import LeakCheck, extract_answer
from watchmart.llm.ordering import collect_in_blocks
from watchmart.llm.quotes import QuoteIndex
from watchmart.llm.tasks import Columns, rows_to_columns, map_texts
from watchmart.workspace import materialize, materialized

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, overlap double, answer_found boolean, first_word long, end_word long, "
    "first_item_word long, cosine double"
)
_SCORES_PER_BATCH = 1 << 18
_PASSAGES_PER_TASK = 2048
# Each fitting task returns a matrix of about 10 MB, so small partitions are coalesced to about this much text.
_FITTED_BYTES_PER_TASK = 128 << 20
# A neighbour in the latent space must also share at least this fraction of the benchmark passage's term weight.
_MIN_SHARED_WEIGHT = 0.15


@dataclass(frozen=True)
class RetrievalConfig:
    """Configuration for fitting and searching the latent space.

    The space is fitted on the full text of all documents, whose total weight equals that of the benchmark. Every
    passage of every document is searched. Each benchmark block holds `block_bytes` of text; its index takes about ten
    times that, plus 10 MB for the latent space.
    """

    rank: int = 160
    min_cosine: float = 0.35
    block_bytes: int = 1 << 20


@dataclass(frozen=True)
class _BenchmarkIndex:
    item_ids: list[int]
    items: Passages
    answers: Passages
    basis: np.ndarray
    vectors: np.ndarray
    quotes: QuoteIndex


@materialized
def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    check: LeakCheck = LeakCheck(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, ignoring case and punctuation.

    `benchmark` has an integer `item_id`, a `text` and an optional `answer` column. The result has `doc_id`, `item_id`,
    the fields of the best `Leak`, the `first_item_word` of the matched excerpt, and the candidate's `cosine`
    similarity. A leak found only as an exact quote reports the document's first such quote and has a null `cosine`.

    Null or empty text on either side never matches. Duplicate benchmark rows count once, while identical items with
    different IDs are reported separately. Documents with a null ID are dropped, and the rest are deduplicated by ID,
    keeping the greatest text. Extra columns are ignored, and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts = prepare_texts(documents)
    weights = spark.sparkContext.broadcast(compute_term_weights(texts))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    corpus = texts.coalesce(
        max(text_bytes // _FITTED_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text(), answer
    )

    def find_block_leaks(block: Sequence[Row]) -> DataFrame:
        index = spark.sparkContext.broadcast(
            _build_index(block, corpus, weights, retrieval, check)
        )
        leaks = map_texts(
            texts,
            lambda batch: _find_batch_leaks(
                batch, index.value, weights.value, retrieval, check
            ),
            _LEAKS_SCHEMA,
        )
        materialized_leaks = materialize(leaks, "leaks")
        index.destroy()
        return materialized_leaks

    blocks = collect_in_blocks(
        items, octet_length(concat("text", "answer")), retrieval.block_bytes
    )
    all_leaks = reduce(
        DataFrame.unionByName,
        map(find_block_leaks, blocks),
        spark.createDataFrame([], _LEAKS_SCHEMA).limit(0),
    )
    weights.destroy()
    best_leak = F.max(struct(*all_leaks.columns[2:])).alias("best")
    return (
        all_leaks.groupBy("doc_id", "item_id")
        .agg(best_leak)
        .select("doc_id", "item_id", "best.*")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    check: LeakCheck = LeakCheck(),
) -> DataFrame:
    """Remove documents flagged by `find_leaks`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, find_leaks(documents, benchmark, retrieval, check))


def _encode_matrix_rows(cells: np.ndarray, scale: float) -> list[pa.Array]:
    packed = pack(cells.ravel(), np.arange(len(cells) + 1) * PASSAGE_WORDS)
    return [packed.cast(pa.binary()), pa.array(np.full(len(cells), scale, np.float32))]


def _build_index(
    block: Sequence[Row],
    corpus: DataFrame,
    weights: Broadcast,
    retrieval: RetrievalConfig,
    check: LeakCheck,
) -> _BenchmarkIndex:
    texts = pa.array([item.text for item in block])
    answer_texts = pa.array(
        [item.answer or extract_answer(item.text) for item in block]
    )
    items = Passages.of(texts)
    answers = Passages.of(answer_texts)
    quotes = QuoteIndex.of(texts, answer_texts, check)
    item_table = pa.table(
        _encode_matrix_rows(items.cells(), max(len(items.firsts), 1) ** -0.5),
        names=["cells", "scale"],
    )
    num_partitions = 1 + len(item_table) // _PASSAGES_PER_TASK
    matrix = corpus.sparkSession.createDataFrame(
        item_table, "cells binary, scale float"
    ).repartition(num_partitions)
    singular_values, singular_vectors = randomised_svd(
        matrix, weights, retrieval.rank, corpus=corpus
    )
    # With fewer passages than dimensions, the remaining singular vectors are arbitrary.
    basis = np.ascontiguousarray(
        singular_vectors[:, singular_values > 1e-3 * singular_values[0]]
    )
    # The SVD retains more of common terms than rare ones. Normalize term vectors so only TF-IDF sets their weight.
    basis /= np.maximum(np.linalg.norm(basis, axis=1, keepdims=True), 1e-4)
    return _BenchmarkIndex(
        [item.item_id for item in block],
        items,
        answers,
        basis,
        items.embed(weights.value, basis),
        quotes,
    )


def _find_batch_leaks(
    batch: pa.RecordBatch,
    index: _BenchmarkIndex,
    weights: np.ndarray,
    retrieval: RetrievalConfig,
    check: LeakCheck,
) -> Columns:
    passages = Passages.of(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    # For each pair of similar passages, estimate where the item excerpt starts in the document.
    alignments: dict[tuple[int, int, int, int], float] = {}
    for doc_passage, item_passage, cosine in _find_candidates(
        passages, index, weights, retrieval.min_cosine
    ):
        item_idx = index.items.texts[item_passage]
        item_offset = index.items.starts[item_passage]
        excerpt_start = check.excerpt_around(
            item_offset + PASSAGE_WORDS // 2, len(index.items.words_of(item_idx))
        )
        key = (
            passages.texts[doc_passage],
            item_idx,
            excerpt_start,
            passages.starts[doc_passage] - item_offset + excerpt_start,
        )
        alignments[key] = max(round(float(cosine), 3), alignments.get(key, 0.0))

    rows, matched_pairs = [], set()
    for (doc_idx, item_idx, excerpt_start, doc_offset), cosine in alignments.items():
        excerpt = index.items.words_of(item_idx)[
            excerpt_start : excerpt_start + check.excerpt_words
        ].tolist()
        if len(excerpt) < check.min_item_words:
            continue
        margin = PASSAGE_WORDS + len(excerpt) // 2
        context_start = max(doc_offset - margin, 0)
        context = passages.words_of(doc_idx)[
            context_start : doc_offset + len(excerpt) + 2 * margin
        ].tolist()
        if leak := check.find(
            excerpt, index.answers.words_of(item_idx).tolist(), context
        ):
            leak = leak._replace(
                first_word=context_start + leak.first_word,
                end_word=context_start + leak.end_word,
            )
            rows.append(
                (
                    doc_ids[doc_idx],
                    index.item_ids[item_idx],
                    *leak,
                    excerpt_start,
                    cosine,
                )
            )
            matched_pairs.add((doc_idx, item_idx))
    for doc_idx, item_idx, leak, excerpt_start in index.quotes.search(
        batch["text"], matched_pairs
    ):
        rows.append(
            (doc_ids[doc_idx], index.item_ids[item_idx], *leak, excerpt_start, None)
        )
    return rows_to_columns(rows, 8)


def _find_candidates(
    passages: Passages, index: _BenchmarkIndex, weights: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    if not len(index.vectors):
        return
    vectors = passages.embed(weights, index.basis)
    batch_size = max(_SCORES_PER_BATCH // len(index.vectors), 64)
    for start in range(0, len(vectors), batch_size):
        cosines = (vectors[start : start + batch_size] @ index.vectors.T).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine)
        doc_rows, item_rows = np.divmod(candidates, len(index.vectors))
        has_overlap = (
            _shared_weight(
                passages.cells(start + doc_rows), index.items.cells(item_rows), weights
            )
            >= _MIN_SHARED_WEIGHT
        )
        yield from zip(
            start + doc_rows[has_overlap],
            item_rows[has_overlap],
            cosines[candidates[has_overlap]],
        )


def _shared_weight(
    doc_cells: np.ndarray, item_cells: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each pair, return the fraction of the benchmark passage's term weight that the document passage shares."""
    merged = np.sort(np.hstack([2 * doc_cells, 2 * item_cells + 1]), axis=1)
    pair_indices, positions = np.nonzero(merged[:, 1:] ^ merged[:, :-1] == 1)
    shared_weights = np.bincount(
        pair_indices, weights[merged[pair_indices, positions] // 2] ** 2, len(doc_cells)
    )
    return shared_weights / np.square(weights[item_cells]).sum(axis=1)
