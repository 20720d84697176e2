import hashlib
import os

import numpy as np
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
from watchmart.llm import burrows_wheeler, jobs
from watchmart.llm.arrays import lengths_to_offsets
from watchmart.llm.substring_dedup import ShardingConfig, remove_repeated_substrings

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"abababab", b"a" * 11]), max_size=7
).map(b"".join)


def assert_matches_brute_force(deduplicated_df, texts, min_length):
    actual = {
        doc_id: (row.spans, row.kept)
        for doc_id, row in collect_by_id(deduplicated_df).items()
    }
    assert actual == brute_force.remove_repeated_bytes(texts, min_length)


def test_bwt_matches_known_example():
    collection = burrows_wheeler.build_terminated_collection(
        np.frombuffer(b"banana", np.uint8), np.array([0, 6])
    )
    assert (
        "".join(
            chr(symbol - 1) if symbol else "$"
            for symbol in burrows_wheeler.transform(collection)
        )
        == "annb$aa"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.sampled_from([5, 16, 100]),
)
def test_merged_shard_bwts_match_unsharded_bwt(shards, depth):
    collections = [
        burrows_wheeler.build_terminated_collection(
            np.frombuffer(b"".join(shard), np.uint8),
            lengths_to_offsets(list(map(len, shard))),
        )
        for shard in shards
    ]
    combined = np.concatenate(collections)
    suffixes = sorted(
        (combined[pos:].tobytes().partition(b"\0")[0], pos)
        for pos in range(len(combined))
    )
    shard_bwts = list(map(burrows_wheeler.transform, collections))
    interleave, lcp = burrows_wheeler.merge(shard_bwts, depth)

    expected_lcp = [
        len(os.path.commonprefix([left, right]))
        for (left, _), (right, _) in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [min(length, depth) for length in [0, *expected_lcp]]
    if depth == 100:
        shard_offsets = lengths_to_offsets(list(map(len, collections)))
        terminators = [
            offset + np.flatnonzero(collection == 0)
            for offset, collection in zip(shard_offsets, collections)
        ]
        positions = np.concatenate(
            list(map(burrows_wheeler.locate, shard_bwts, terminators))
        )
        assert positions[interleave].tolist() == [pos for _, pos in suffixes]
        assert (
            np.concatenate(shard_bwts)[interleave].tolist()
            == burrows_wheeler.transform(combined).tolist()
        )


@pytest.mark.parametrize(
    "length, hot_segments", [(100, 2048), (100, 6), (13, 40), (1, 500)]
)
def test_deduplication_matches_brute_force(
    spark, rng, length, hot_segments, in_small_pieces
):
    base_text = generate_prose(rng, 150)
    passage = generate_prose(rng, 30)
    texts = [apply_random_edits(rng, base_text, 3) for _ in range(6)] + [base_text] * 10
    texts += [
        f"{generate_prose(rng, 8)}{passage[rng.randrange(90) :]}{generate_prose(rng, 8)}"
        for _ in range(15)
    ]
    texts += [
        (generate_prose(rng, 20)[:period] * 700)[:size]
        for period in (1, 2, 7, 68, 69, 70)
        for size in (101, 175, 700)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(4)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    deduplicated_df = remove_repeated_substrings(
        create_df(spark, texts.items()), length, ShardingConfig(2000, 3, hot_segments)
    )
    assert_matches_brute_force(deduplicated_df, texts, length)


def test_handles_edge_case_rows_and_min_length_boundary(spark, rng, odd_texts):
    digits = "".join(rng.choices("0123456789", k=200))
    edge_cases = [
        digits,
        f"({digits[:99]})",
        f"<{digits[:100]}>",
        digits[:60],
        digits[60:120],
        digits[:60],
    ]
    texts = odd_texts | dict(enumerate(edge_cases, 20))
    deduplicated_df = remove_repeated_substrings(create_edge_case_df(spark, texts))
    assert_matches_brute_force(deduplicated_df, texts, 100)
    rows = collect_by_id(deduplicated_df)
    assert [rows[doc_id].spans for doc_id in range(20, 26)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
    ]
    assert (rows[1 << 40].kept, rows[0]) == (b"z", (0, 0, [], b""))


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_bytes(
        sample_texts, 100
    ).items():
        original_size = len(sample_texts[doc_id].encode())
        expected[doc_id] = (
            doc_id,
            original_size,
            original_size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    assert collect_by_id(jobs.deduplicated_substrings(spark, sample_dir)) == expected
