"""Document quality scoring with multiple-instance learning over passages.

Labels are available only at the document level. The network in `passage_attention` learns which passages matter, so a
short low-quality span can determine the score of a long document. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, octet_length, xxhash64

from watchmart.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    segment_ids,
    pack,
    concat_ranges,
    column_to_numpy,
)
from watchmart.llm.corpus import (
    select_id_and_text,
    prepare_texts,
    split_by_bitmap_filter,
)
from watchmart.llm.ordering import with_running_total
from watchmart.llm.passage_attention import (
    Activations,
    TrainingConfig,
    Weights,
    forward,
    train,
)
from watchmart.llm.tasks import Columns, map_texts
from watchmart.llm.words import Words

PASSAGE_WORDS = 64
MAX_TRAINING_BYTES = 16 << 20

# Each ASCII byte has its own class; all other bytes are bucketed into eight classes.
_BYTE_TO_CLASS = np.concatenate([np.arange(128), 128 + np.arange(128) // 16])
_N_BYTE_CLASSES = 136
_N_WORD_BUCKETS = 64
_N_SHAPE_FEATURES = 4
N_FEATURES = _N_BYTE_CLASSES + _N_WORD_BUCKETS + _N_SHAPE_FEATURES
# Per-document overhead counted against the training budget, since even an empty text has one passage.
_PASSAGE_BYTES = 256


@dataclass(frozen=True)
class QualityModel:
    """Network weights, with the mean (`centre`) and scale (`spread`) used to standardize the input features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def read(self, texts: pa.Array) -> tuple[Activations, np.ndarray]:
        """Run inference and return the activations and the passage count of each text."""
        features, passage_counts = extract_passage_features(texts)
        return (
            forward(
                self.weights, (features - self.centre) / self.spread, passage_counts
            ),
            passage_counts,
        )


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on whole documents that have a `label` of 0 or 1 in `labels_df`.

    Documents are sampled deterministically, ordered by id hash, until their total size would exceed
    `max_training_bytes`. Any document that exceeds the budget by itself is skipped. Features are extracted on the
    executors, so the texts are never collected to the driver.

    Null and invalid labels are ignored, and conflicting labels are averaged. Rows with a null id are dropped, and the
    rest are deduplicated by id. With fewer than two distinct labels, the model always predicts their smoothed mean.
    """
    texts_df = prepare_texts(documents_df)
    label = col("label").cast("double")
    valid_labels_df = (
        labels_df.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    size = octet_length("text").cast("long") + _PASSAGE_BYTES
    sized_df = texts_df.select(
        "doc_id", xxhash64("doc_id").alias("lot"), size.alias("size")
    ).join(valid_labels_df, "doc_id")
    cumulative_df = with_running_total(
        sized_df.filter(col("size") <= max_training_bytes),
        ["lot", "doc_id"],
        "size",
        "before",
    )
    sampled_df = cumulative_df.filter(
        col("before") + col("size") <= max_training_bytes
    ).select("doc_id", "label")

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features, passage_counts = extract_passage_features(batch["text"])
        return (
            batch["doc_id"],
            batch["label"],
            pack(
                features.astype("<f2").ravel(),
                lengths_to_offsets(passage_counts) * N_FEATURES,
            ),
        )

    train_df = split_by_bitmap_filter(texts_df, sampled_df)[0].join(
        sampled_df, "doc_id"
    )
    train_table = (
        map_texts(
            train_df, featurize_batch, "doc_id long, label double, features binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    values, offsets = column_to_numpy(train_table["features"], "<f2")
    features = values.reshape(-1, N_FEATURES).astype(np.float32)
    mean = features.sum(axis=0, dtype=float) / max(len(features), 1)
    features -= mean
    # The floor keeps a feature with near-zero variance in the sample from blowing up on unseen texts.
    scale = (
        np.sqrt(
            np.einsum("ij,ij->j", features, features, dtype=float)
            / max(len(features), 1)
        )
        + 0.05
    )
    features /= scale
    weights = train(
        features,
        np.diff(offsets) // N_FEATURES,
        train_table["label"].to_numpy(),
        training,
    )
    return QualityModel(weights, mean, scale)


def score_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Score every row using all of its passages, without a shuffle.

    Returns `doc_id`, `score` (the probability of label 1), `n_passages`, and the zero-based index and weight of the
    highest-attention passage (`top_passage`, `top_attention`). Ties go to the first passage. A null or empty text is
    treated as one empty passage. Rows with null or duplicate ids are scored as usual, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        activations, passage_counts = model.read(batch["text"])
        doc_starts = lengths_to_offsets(passage_counts)[:-1]
        attention = activations.attention.round(9)
        top_idx = np.lexsort((-attention, segment_ids(passage_counts)))[doc_starts]
        return (
            batch["doc_id"],
            activations.scores.round(9),
            passage_counts,
            top_idx - doc_starts,
            attention[top_idx],
        )

    schema = "doc_id long, score double, n_passages long, top_passage long, top_attention double"
    return map_texts(select_id_and_text(documents_df), score_batch, schema)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most `PASSAGE_WORDS` words; return features and per-text passage counts.

    The features are the square-rooted relative frequencies of byte classes and hashed words, plus four measures of
    length and repetition.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_idx = segment_ids(word_counts)
    n_passages = passage_counts.sum()
    passage_idx = (
        lengths_to_offsets(passage_counts)[text_idx]
        + concat_ranges(0, word_counts)
        * passage_counts[text_idx]
        // word_counts[text_idx]
    )
    passage_lengths = np.bincount(passage_idx, minlength=n_passages)

    def compute_sqrt_frequencies(
        passages: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * n_classes + classes, minlength=n_passages * n_classes
        ).reshape(n_passages, n_classes)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def average_per_word(
        passages: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(passages, values, n_passages) / np.maximum(
            passage_lengths, 1
        )

    hashes = (words.hashes() >> 32).view(np.int64)
    passage_word_keys = passage_idx << 32 | hashes
    byte_classes = _BYTE_TO_CLASS[
        words.data[concat_ranges(words.starts, words.lengths)]
    ]
    columns = [
        compute_sqrt_frequencies(
            np.repeat(passage_idx, words.lengths), byte_classes, _N_BYTE_CLASSES
        ),
        compute_sqrt_frequencies(
            passage_idx, hashes % _N_WORD_BUCKETS, _N_WORD_BUCKETS
        ),
        passage_lengths / PASSAGE_WORDS,
        np.log1p(average_per_word(passage_idx, words.lengths)),
        average_per_word(passage_idx[~change_mask(passage_word_keys)]),
        average_per_word(passage_idx[~change_mask(np.sort(passage_word_keys))]),
    ]
    return np.column_stack(columns), passage_counts
