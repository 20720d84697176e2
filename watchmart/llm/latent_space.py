"""TF-IDF passage vectors and latent semantic analysis (LSA) using a distributed randomized SVD.

A passage is two adjacent 16-word blocks, so consecutive passages overlap by half. Each term is counted once per block,
which prevents a heavily repeated word from dominating. Terms are feature-hashed into buckets (`cells`) for frequency
counting, and the buckets are then mapped with a random sign to the columns of the matrix being decomposed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from watchmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    column_to_numpy,
)
from watchmart.llm.tasks import Batches, slice_batches, sum_vectors
from watchmart.llm.words import Words, letters_and_digits

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
CELL_BITS = 20
N_COLUMNS = 1 << 14
OVERSAMPLING = 8
# Sentinel bucket used to pad blocks. Its weight is zero.
NO_TERM = 1 << CELL_BITS

_TERMS_IN_CACHE = 1024
_UPCAST_BATCH_ROWS = 512


@dataclass(frozen=True)
class Passages:
    """Passages of a batch of texts. Passage `i` belongs to text `texts[i]` and spans block `firsts[i]` and the next."""

    words: np.ndarray
    word_offsets: np.ndarray
    blocks: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split texts into passages of lowercased alphanumeric words. A text without words has no passages."""
        tokenized = Words.of(pc.utf8_lower(texts), letters_and_digits)
        word_hashes = tokenized.hashes()
        word_counts = np.diff(tokenized.offsets)
        n_blocks = np.where(
            word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0
        )
        block_offsets = lengths_to_offsets(n_blocks)
        n_passages = np.maximum(n_blocks - 1, 0)
        blocks = np.full((block_offsets[-1], BLOCK_WORDS), NO_TERM, np.int32)
        blocks.ravel()[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, word_counts)] = (
            word_hashes >> 64 - CELL_BITS
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = NO_TERM
        first_blocks = concat_ranges(block_offsets[:-1], n_passages)
        starts = BLOCK_WORDS * concat_ranges(0, n_passages)
        return cls(
            word_hashes,
            tokenized.offsets,
            blocks,
            first_blocks,
            segment_ids(n_passages),
            starts,
        )

    def cells(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.hstack(
            [self.blocks[self.firsts[indices]], self.blocks[self.firsts[indices] + 1]]
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text index, hash bucket and the number of the text's blocks with that bucket."""
        text_ids = np.empty(len(self.blocks), np.int64)
        text_ids[self.firsts] = text_ids[self.firsts + 1] = self.texts
        pairs, counts = np.unique(
            (text_ids[:, None] * NO_TERM + self.blocks)[self.blocks != NO_TERM],
            return_counts=True,
        )
        return pairs >> CELL_BITS, pairs & NO_TERM - 1, counts

    def words_of(self, text_index: int) -> np.ndarray:
        return self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def embed(self, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Return the L2-normalized embedding of each passage in the latent space."""
        projected = project(self.blocks, weights[self.blocks], basis)
        vectors = projected[self.firsts] + projected[self.firsts + 1]
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[
            :, None
        ] + np.float32(1e-12)
        return vectors


def compute_term_weights(texts: DataFrame) -> np.ndarray:
    """Compute the signed IDF weight of each hash bucket, treating every block as a document."""

    def count_terms(counts: np.ndarray, batches: Batches) -> None:
        n_blocks = 0
        for batch in slice_batches(batches):
            blocks = Passages.of(batch["text"]).blocks
            np.add.at(counts, blocks.ravel(), 1)
            n_blocks += len(blocks)
        counts[NO_TERM] = n_blocks

    counts = sum_vectors(texts.select("text"), count_terms, NO_TERM + 1)
    weights = 1 + np.log((1 + counts[NO_TERM]) / (1 + counts))
    weights[np.arange(len(weights)) // N_COLUMNS % 2 == 1] *= -1
    weights[NO_TERM] = 0
    return weights.astype(np.float32)


def project(buckets: np.ndarray, values: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply sparse rows, given as hash buckets and their values, by a dense matrix."""
    return _weighted_sum((buckets % N_COLUMNS).astype(np.intp), values, basis)


def randomised_svd(
    passages: DataFrame,
    weights: Broadcast,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
    corpus: DataFrame | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of the TF-IDF matrix `A` of passages and documents.

    Each row of `passages` holds its packed hash buckets (`cells`) and the `scale` to which its vector is normalized.
    Each `text` in `corpus` with at least one word adds another row, using sublinear term frequency based on the number
    of blocks containing the term. These document rows have equal norms, and their squared norms sum to one.

    Following Halko, Martinsson and Tropp (2011), a pass multiplies a random matrix by `A'A` to find the dominant row
    space. The Nystrom approximation of `A'A` then gives the decomposition in that subspace without rescanning the rows.
    Executors return only one `N_COLUMNS` by `rank + OVERSAMPLING` matrix per partition.
    """
    product = np.random.default_rng(seed).standard_normal(
        (N_COLUMNS, rank + OVERSAMPLING), np.float32
    )
    for iteration in range(power_iterations + 1):
        basis = np.ascontiguousarray(np.linalg.qr(product)[0]) if iteration else product
        product = _gram_product(passages, corpus, weights, basis)
    eigvals, eigvecs = np.linalg.eigh(_inner_products(basis, product))
    # Smaller eigenvalues are rounding noise, which the division would amplify.
    is_significant = eigvals > 1e-6 * eigvals[-1]
    factor = product @ (
        eigvecs / np.sqrt(np.where(is_significant, eigvals, np.inf))
    ).astype(np.float32)
    eigvals, eigvecs = np.linalg.eigh(_inner_products(factor, factor))
    top_indices = np.argsort(-eigvals)[:rank]
    sigma = np.sqrt(np.maximum(eigvals[top_indices], 0))
    return sigma, factor @ (
        eigvecs[:, top_indices] / np.where(sigma > 0, sigma, np.inf)
    ).astype(np.float32)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in double precision, upcasting one batch of rows at a time."""
    row_slices = (
        slice(start, start + _UPCAST_BATCH_ROWS)
        for start in range(0, len(left), _UPCAST_BATCH_ROWS)
    )
    return sum(left[rows].T.astype(np.float64) @ right[rows] for rows in row_slices)


def _gram_product(
    passages: DataFrame, corpus: DataFrame | None, weights: Broadcast, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix `A'A` by `basis`."""
    broadcast_basis = passages.sparkSession.sparkContext.broadcast(basis)
    shape = basis.shape

    def add_rows(
        acc: np.ndarray, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray
    ) -> None:
        columns = (buckets % N_COLUMNS).astype(np.uint16)
        values = values.astype(np.float32)
        projected = np.zeros((rows.max(initial=0) + 1, shape[1]), np.float32)
        _add_sparse_dense_product(
            projected, rows, columns, values, broadcast_basis.value
        )
        _add_sparse_dense_product(acc.reshape(shape), columns, rows, values, projected)

    def add_passages(acc: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            buckets = column_to_numpy(batch["cells"], np.int32)[0]
            values = weights.value[buckets].reshape(-1, PASSAGE_WORDS)
            values *= (batch["scale"].to_numpy() / np.linalg.norm(values, axis=1))[
                :, None
            ]
            add_rows(
                acc, np.arange(len(buckets)) // PASSAGE_WORDS, buckets, values.ravel()
            )

    def add_texts(acc: np.ndarray, batches: Batches) -> None:
        for batch in slice_batches(batches):
            text_ids, buckets, counts = Passages.of(batch["text"]).term_counts()
            values = (1 + np.log(counts)) * weights.value[buckets]
            norms = np.sqrt(np.bincount(text_ids, values**2))
            add_rows(acc[:-1], text_ids, buckets, values / norms[text_ids])
            acc[-1] += np.count_nonzero(norms)

    product = sum_vectors(passages, add_passages, basis.size, np.float32)
    if corpus is not None:
        corpus_totals = sum_vectors(
            corpus.select("text"), add_texts, basis.size + 1, np.float32
        )
        product += corpus_totals[:-1] / max(corpus_totals[-1], 1)
    broadcast_basis.destroy()
    return product.reshape(shape)


def _add_sparse_dense_product(
    acc: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add the product of a sparse matrix in COO format and a dense matrix to `acc` in place."""
    order = np.argsort(rows, kind="stable")
    counts = np.bincount(rows)
    row_offsets = lengths_to_offsets(counts)
    # Batch rows with the same number of entries into a single vectorized multiplication.
    for count in np.unique(counts[counts > 0]):
        row_indices = np.flatnonzero(counts == count)
        entries = order[row_offsets[row_indices, None] + np.arange(count)]
        acc[row_indices] += _weighted_sum(
            columns[entries].astype(np.intp), values[entries], dense
        )


def _weighted_sum(
    indices: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the vectors selected by each row of `indices`."""
    sums = np.empty((len(indices), 1, vectors.shape[1]), np.float32)
    step = max(_TERMS_IN_CACHE // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        rows = slice(start, start + step)
        np.matmul(
            weights[rows, None, :], vectors.take(indices[rows], axis=0), out=sums[rows]
        )
    return sums[:, 0]
