import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, concat_ws, lit

from tests.llm import brute_force
from tests.llm.samples import (
    create_edge_case_df,
    collect_by_id,
    apply_random_edits,
    create_df,
    generate_prose,
)
from watchmart.llm import jaccard_join as join_module
from watchmart.llm import jobs
from watchmart.llm import prefix_signatures as prefixes
from watchmart.llm.jaccard_join import jaccard_join, near_duplicate_groups
from watchmart.llm.prefix_signatures import SimilarityConfig

FREQUENCY_LEVELS = prefixes.frequency_levels(
    np.random.default_rng(0).integers(100, size=1 << prefixes.COUNTER_BITS)
)


def generate_near_duplicates(rng):
    """Generate variants of an omitted base text, edit chains, exact duplicates, and texts from a four-word vocabulary."""
    texts = []
    for n_words in (4, 12, 33, 64, 130, 260):
        base = chained = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 1 + n_words // 40))
            for _ in range(12)
        ]
        texts += [
            chained := apply_random_edits(rng, f"{chained} on", 1) for _ in range(10)
        ]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 150))) for _ in range(50)]
    texts += [text.swapcase() for text in texts[::9]] + [texts[70]] * 40
    rng.shuffle(texts)
    return dict(enumerate(texts))


def assert_groups_match(groups_df, texts, similarity):
    width = similarity.shingle_words
    components = brute_force.jaccard_components(texts, width, similarity.percent)
    expected = {
        doc_id: (doc_id, len(brute_force.shingles(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    }
    assert collect_by_id(groups_df) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 600),
    st.integers(30, 100),
    st.sampled_from([0, 3, 30]),
    st.sampled_from([0, 8, 60]),
    st.integers(0),
)
def test_sets_at_threshold_share_signature_that_passes_filters(
    n_shared, percent, pairs_from, triples_offset, seed
):
    rng = np.random.default_rng(seed)
    union = rng.integers(1 << 64, size=100 * n_shared // percent, dtype=np.uint64)
    # Worst case: the tokens unique to one set are the rarest.
    union = (
        union[np.argsort(FREQUENCY_LEVELS[prefixes.counter_index(union)])]
        if seed % 2
        else union
    )
    symmetric_diff = union[:-n_shared]
    intersection = union[-n_shared:]
    left_mask = rng.random(len(symmetric_diff)) < rng.choice([0, 0.5, 1])
    sets = [
        np.sort(np.concatenate([intersection, symmetric_diff[mask]]))
        for mask in (left_mask, ~left_mask)
    ]
    similarity = SimilarityConfig(3, percent, pairs_from, pairs_from + triples_offset)
    left, right = (
        dict(zip(*prefixes.compute_signatures(tokens, FREQUENCY_LEVELS, similarity)))
        for tokens in sets
    )
    assert any(
        min(len(sets[0]) - left[signature], len(sets[1]) - right[signature]) >= n_shared
        for signature in left.keys() & right.keys()
    )
    assert prefixes.least_difference(*map(prefixes.parity_bits, sets)) <= len(
        symmetric_diff
    )


def test_signature_count_is_linear_in_set_size():
    tokens = np.sort(
        np.random.default_rng(1).integers(1 << 64, size=200_000, dtype=np.uint64)
    )
    signatures, _ = prefixes.compute_signatures(
        tokens, FREQUENCY_LEVELS, SimilarityConfig(3, 90, pairs_from=0, triples_from=0)
    )
    assert not np.isin(signatures, tokens).any()
    assert len(signatures) < 2 * len(tokens)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(2, 70, pairs_from=1, triples_from=12)],
)
def test_groups_match_brute_force(spark, rng, similarity, monkeypatch, in_small_pieces):
    monkeypatch.setattr(join_module, "TILE_DOCUMENTS", 4)
    texts = generate_near_duplicates(rng)
    assert_groups_match(
        near_duplicate_groups(create_df(spark, texts.items()), similarity),
        texts,
        similarity,
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark, rng, monkeypatch):
    monkeypatch.setattr(join_module, "TILE_DOCUMENTS", 5)
    texts = generate_near_duplicates(rng)
    join_result = jaccard_join(
        create_df(spark, texts.items()),
        SimilarityConfig(3, 75, pairs_from=3, triples_from=15),
    )
    first_id_by_shingles = {
        brute_force.shingles(text, 3): doc_id
        for doc_id, text in reversed(texts.items())
    }
    representatives = {
        doc_id: first_id_by_shingles[brute_force.shingles(text, 3)]
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row.representative
        for doc_id, row in collect_by_id(join_result.members).items()
    } == representatives
    expected = brute_force.jaccard_links(
        {doc_id: texts[doc_id] for doc_id in representatives.values()}, 3, 75
    )
    assert sorted(join_result.links.collect()) == sorted(
        (*pair, *sizes) for pair, sizes in expected.items()
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark, odd_texts):
    words = [f"w{index}" for index in range(12)]
    texts = odd_texts | {
        20: " ".join(words),
        21: " ".join(words[:11]),
        22: " ".join(words[:10]),
    }
    groups_df = near_duplicate_groups(
        create_edge_case_df(spark, texts), SimilarityConfig(3, 90)
    )
    assert_groups_match(groups_df, texts, SimilarityConfig(3, 90))
    assert [
        collect_by_id(groups_df)[doc_id].component_id for doc_id in (0, 1, 7, 21, 22)
    ] == [0, 1, 4, 20, 22]


@pytest.mark.parametrize(("own_words", "components"), [(2, 1), (8, 20_000)])
def test_avoids_all_pairs_comparison_of_templated_documents(
    spark, rng, own_words, components
):
    unique_suffix = concat_ws(
        " ", *(concat(lit(f"w{index}-"), "id") for index in range(own_words))
    )
    docs_df = spark.range(20_000).select(
        col("id"), concat(lit(f"{generate_prose(rng, 100)} "), unique_suffix)
    )
    groups_df = near_duplicate_groups(
        docs_df.toDF("doc_id", "text"), SimilarityConfig(3, 90)
    )
    assert groups_df.select("component_id").distinct().count() == components


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert_groups_match(
        jobs.jaccard_components(spark, sample_dir),
        sample_texts,
        SimilarityConfig(3, 90),
    )
