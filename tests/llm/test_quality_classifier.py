import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    create_edge_case_df,
    collect_by_id,
    create_df,
    generate_spam,
    generate_prose,
)
from watchmart.llm import jobs
from watchmart.llm.passage_attention import (
    TrainingConfig,
    Weights,
    forward,
    compute_gradients,
)
from watchmart.llm.quality_classifier import (
    PASSAGE_WORDS,
    extract_passage_features,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=20)


def test_gradients_match_finite_differences():
    np_rng = np.random.default_rng(0)
    weights = Weights(
        *(np_rng.normal(size=shape) for shape in [(3, 4), 4, (4, 2), (4, 2), 2, 4, 1])
    )
    features = np_rng.normal(size=(8, 3))
    passage_counts = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        scores = forward(weights, features, passage_counts).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weight, gradient in zip(
        weights, compute_gradients(weights, features, passage_counts, labels)
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_passages_cover_all_words():
    _, passage_counts = extract_passage_features(
        pa.array(["", "a " * PASSAGE_WORDS, "a " * (PASSAGE_WORDS + 1), "a " * 64_001])
    )
    assert passage_counts.tolist() == [1, 1, 2, 1001]


def test_attention_identifies_spam_passage_from_document_level_labels(spark, rng):
    def generate_document(spam_index):
        spam = generate_spam(rng, rng.choice([0, 2]), 64)
        return " ".join(
            spam if index == spam_index else generate_prose(rng, 64)
            for index in range(10)
        )

    spam_indices = {
        doc_id: rng.randrange(10) if doc_id % 2 else None for doc_id in range(300)
    }
    documents_df = create_df(
        spark,
        [
            (doc_id, generate_document(spam_index))
            for doc_id, spam_index in spam_indices.items()
        ],
    )
    model = fit_quality_model(
        documents_df,
        create_df(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
        ),
    )
    held_out_rows = score_quality(documents_df, model).filter("doc_id >= 200").collect()
    assert (
        sum((row.score < 0.5) == (row.doc_id % 2 == 1) for row in held_out_rows) >= 98
    )
    assert (
        sum(
            row.top_passage == spam_indices[row.doc_id] and row.top_attention > 0.5
            for row in held_out_rows
        )
        >= 48
    )


def test_scores_all_edge_case_rows_using_text_only(spark, odd_texts):
    documents_df = create_edge_case_df(spark, odd_texts)
    labels_df = create_df(
        spark,
        [
            (-5, 1),
            (-5, 1),
            (0, 0),
            (3, 0),
            (3, 1),
            (4, None),
            (None, 1),
            (99, 0),
            (7, 5),
        ],
        LABELS_SCHEMA,
    )
    scored_rows = score_quality(
        documents_df,
        fit_quality_model(documents_df, labels_df, training=FAST_TRAINING_CONFIG),
    ).collect()
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (0, 1, 2)}) == 1


def test_training_respects_text_size_limit(spark):
    documents_df = create_df(
        spark, [(doc_id, "x" * 744) for doc_id in range(50)] + [(50, "x" * 10_000)]
    )
    model = fit_quality_model(
        documents_df,
        create_df(spark, [(doc_id, 1) for doc_id in range(51)], LABELS_SCHEMA),
        8_500,
        FAST_TRAINING_CONFIG,
    )
    # Eight documents fit within the limit, all labelled 1, so the smoothed score is 9/10.
    assert {row.score for row in score_quality(documents_df, model).collect()} == {0.9}


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert score_quality(create_df(spark, []), model).collect() == []
    assert (
        score_quality(create_df(spark, [(1, "any text")]), model).first().score == 0.5
    )


def test_job_is_accurate_on_held_out_labels(spark, sample_dir, sample_texts):
    rows = collect_by_id(jobs.quality_scores(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        doc_id: not zlib.crc32(b"%d" % doc_id) % 5 for doc_id in sample_texts
    }
    labels = jobs.read_corpus_table(spark, sample_dir, "labels").collect()
    is_correct = [
        rows[label.doc_id].predicted == label.quality
        for label in labels
        if rows[label.doc_id].held_out
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97
