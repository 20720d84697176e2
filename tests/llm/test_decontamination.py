import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    create_edge_case_df,
    collect_by_id,
    apply_random_edits,
    create_df,
    generate_prose,
)
from watchmart.llm import decontamination, jobs, latent_space
from watchmart.llm.decontamination import RetrievalConfig, decontaminate, find_leaks
from watchmart.llm.leak_checks import (
    LeakCheck,
    extract_answer,
    common_subsequence_length,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def wrap_in_prose(rng, passage):
    return f"{generate_prose(rng, rng.randint(0, 90))} {passage} {generate_prose(rng, rng.randint(0, 90))}"


def collect_leak_pairs(leaks_df):
    return {(leak.doc_id, leak.item_id) for leak in leaks_df.collect()}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_reference_implementation(left, right):
    assert common_subsequence_length(
        left, right
    ) == brute_force.common_subsequence_length(left, right)


def test_extracts_answer_from_marker_or_trailing_words():
    assert extract_answer("What is two and two? Answer: four") == " four"
    assert (
        extract_answer("one two three four five six seven")
        == "three four five six seven"
    )


def test_randomised_svd_approximates_exact_svd(spark, rng):
    topics = [generate_prose(rng, 32) for _ in range(5)]
    texts = [
        apply_random_edits(rng, topic, 1)
        for index, topic in enumerate(topics)
        for _ in range(8 * (index + 1))
    ]
    weights = latent_space.compute_term_weights(create_df(spark, enumerate(texts)))
    cells = latent_space.Passages.of(pa.array(texts)).cells()
    matrix = np.zeros((len(cells), latent_space.N_COLUMNS))
    for row, passage in zip(matrix, cells):
        np.add.at(
            row,
            passage % latent_space.N_COLUMNS,
            weights[passage] / np.linalg.norm(weights[passage]),
        )
    passages_df = create_df(
        spark,
        [(passage.tobytes(), 1.0) for passage in cells],
        "cells binary, scale float",
    )
    broadcast_weights = spark.sparkContext.broadcast(weights)
    values, vectors = latent_space.randomised_svd(
        passages_df, broadcast_weights, 5, power_iterations=2
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert values == pytest.approx(exact_values[:5], rel=0.01)
    assert abs(exact_vectors[0] @ vectors[:, 0]) > 0.99


def test_latent_space_is_fitted_on_full_text_of_all_documents(spark, rng, monkeypatch):
    svd_results = []

    def record_svd(*args, **kwargs):
        svd_results.append(latent_space.randomised_svd(*args, **kwargs))
        return svd_results[-1]

    monkeypatch.setattr(decontamination, "randomised_svd", record_svd)
    item = generate_prose(rng, 16)
    text_counts = {
        generate_prose(rng, 20): 5000,
        **{generate_prose(rng, 200): count for count in range(1, 6)},
    }
    docs_df = create_df(
        spark,
        enumerate(text for text, count in text_counts.items() for _ in range(count)),
    )
    find_leaks(docs_df, create_df(spark, [(1, item)], ITEMS_SCHEMA))

    weights = latent_space.compute_term_weights(docs_df)
    row_weights = {item: 1} | {
        text: count / sum(text_counts.values()) for text, count in text_counts.items()
    }
    matrix = np.zeros((len(row_weights), latent_space.N_COLUMNS))
    for row, (text, row_weight) in zip(matrix, row_weights.items()):
        cells, counts = map(
            np.array,
            zip(
                *Counter(latent_space.Passages.of(pa.array([text])).blocks.flat).items()
            ),
        )
        tf_idf = (1 + np.log(counts)) * weights[cells]
        np.add.at(
            row,
            cells % latent_space.N_COLUMNS,
            row_weight**0.5 * tf_idf / np.linalg.norm(tf_idf),
        )
    [(values, _)] = svd_results
    assert values[: len(matrix)] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False), rel=0.01
    )


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(rank=64, block_bytes=15_000)]
)
def test_recall_against_exhaustive_search(spark, rng, retrieval):
    items = {
        item_id: generate_prose(rng, rng.choice([9, 15, 30, 60, 150]))
        for item_id in range(60)
    }
    variants = [
        apply_random_edits(rng, item, len(item.split()) * tenths // 10)
        for item in items.values()
        for tenths in (0, 3)
    ]
    texts = dict(
        enumerate(
            [wrap_in_prose(rng, variant) for variant in variants]
            + [generate_prose(rng, 200) for _ in range(60)]
        )
    )
    tokenized_items = {
        item_id: (words_of(item), words_of(extract_answer(item)))
        for item_id, item in items.items()
    }
    expected = {
        (doc_id, item_id)
        for doc_id, words in zip(texts, map(words_of, texts.values()))
        for item_id, (item, answer) in tokenized_items.items()
        if LeakCheck().find(item, answer, words)
    }
    actual = collect_leak_pairs(
        find_leaks(
            create_df(spark, texts.items()),
            create_df(spark, items.items(), ITEMS_SCHEMA),
            retrieval,
        )
    )
    assert len(expected) > 110 and len(actual & expected) >= 0.97 * len(expected)
    assert (
        {(2 * item_id, item_id) for item_id in items}
        <= actual
        <= {(doc_id, doc_id // 2) for doc_id in range(120)}
    )


def test_recall_holds_with_far_more_items_than_dimensions(spark, rng):
    items = {
        item_id: generate_prose(rng, rng.randint(12, 50)) for item_id in range(4000)
    }
    docs_df = create_df(
        spark,
        [
            (item_id, wrap_in_prose(rng, items[item_id]))
            for item_id in range(0, 4000, 10)
        ],
    )
    assert collect_leak_pairs(
        find_leaks(docs_df, create_df(spark, items.items(), ITEMS_SCHEMA))
    ) == {(k, k) for k in range(0, 4000, 10)}


def test_loose_paraphrase_is_flagged_only_with_answer(spark, rng):
    # Synthetic benchmark item.
    question = "Which river flows through the old harbour town of Velmora before it finally reaches the Tarsic sea?"
    paraphrase = "One river runs through that old port town called Velmora until it at last reaches Tarsic sea:"
    texts = [
        f"{paraphrase} the blue Osk",
        f"{paraphrase} nobody knows",
        f"“{question.upper()}”",
        "The blue Osk",
    ]
    docs_df = create_df(spark, enumerate(wrap_in_prose(rng, text) for text in texts))
    benchmark_df = create_df(
        spark, [(5, question, "the blue Osk")], f"{ITEMS_SCHEMA}, answer string"
    )
    leaks = collect_by_id(find_leaks(docs_df, benchmark_df))
    assert {
        doc_id: (leak.overlap == 1, leak.answer_found) for doc_id, leak in leaks.items()
    } == {0: (0, 1), 2: (1, 0)}


def test_any_paragraph_of_long_item_is_flagged_as_leak(spark, rng):
    item = generate_prose(rng, 20_000)
    words = item.split()
    starts = [0, 19_950, *range(7_000, 7_016)]
    paragraphs = {
        start: wrap_in_prose(rng, " ".join(words[start : start + 50]))
        for start in starts
    }
    texts = paragraphs | {
        -1: apply_random_edits(rng, item, 2_000),
        -2: wrap_in_prose(rng, " ".join(words[900:915])),
        -3: generate_prose(rng, 900),
    }
    leaks = collect_by_id(
        find_leaks(
            create_df(spark, texts.items()), create_df(spark, [(1, item)], ITEMS_SCHEMA)
        )
    )
    assert leaks.keys() == {-1, *starts}
    assert all(abs(leaks[start].first_item_word - start) <= 16 for start in starts)


def test_flags_long_exact_matches_and_complete_short_items(spark, rng):
    # The benchmark items and the texts that quote them are synthetic.
    words = generate_prose(rng, 59).split()
    items = [
        (1, " ".join(words), None),
        (2, "Who founded Velmora?", "Queen Osk"),
        (3, "谁建立了青港？", "蓝王"),
    ]
    texts = [
        " ".join(words[5:45]),
        " ".join(words[20:36]),
        "WHO founded Velmora: it was queen Osk",
        "请问谁建立了青港?答案是蓝王啊",
        "Who founded Velmora? Nobody knows.",
        "Who left Velmora? Queen Osk.",
        "请问谁建立了红港？答案是蓝王啊",
        " ".join(words[20:30]),
    ]
    docs_df = create_df(spark, enumerate(wrap_in_prose(rng, text) for text in texts))
    leaks_df = find_leaks(
        docs_df, create_df(spark, items, f"{ITEMS_SCHEMA}, answer string")
    )
    assert collect_leak_pairs(leaks_df) == {(0, 1), (1, 1), (2, 2), (3, 3)}


def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, rng, odd_texts, in_small_pieces
):
    item = generate_prose(rng, 15)
    texts = odd_texts | {
        20: item,
        21: f"{generate_prose(rng, 30_000)} {item}",
        22: f"{'la ' * 50}{item}{' la' * 50}",
    }
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "two words"),
        (6, "?!"),
    ]
    docs_df = create_edge_case_df(spark, texts)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    assert collect_leak_pairs(find_leaks(docs_df, benchmark_df)) == {
        *product((20, 21, 22), (1, 2, None)),
        (4, 5),
        (7, 5),
    }
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    uncontaminated_texts = {
        doc_id: text for doc_id, text in odd_texts.items() if doc_id not in (4, 7)
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(clean_df).items()
    } == uncontaminated_texts


@pytest.mark.parametrize("documents, items", [(0, 1), (1, 0)])
def test_finds_no_leaks_when_either_input_is_empty(spark, rng, documents, items):
    rows = [(1, generate_prose(rng, 30))]
    assert (
        find_leaks(
            create_df(spark, rows[:documents]),
            create_df(spark, rows[:items], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_finds_no_leaks_when_all_texts_are_null(spark):
    assert (
        find_leaks(
            create_df(spark, [(1, None)]), create_df(spark, [(1, None)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_flags_exactly_the_contaminated_documents(spark, sample_dir, sample_texts):
    items = [
        " ".join(words_of(text))
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    normalized_texts = {
        doc_id: " ".join(words_of(text)) for doc_id, text in sample_texts.items()
    }
    flags = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(
            jobs.benchmark_leaks(spark, sample_dir)
        ).items()
    }
    assert flags == {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    assert any(flags.values())
