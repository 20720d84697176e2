from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import ids_crc32, packed_ids
from tests.llm.samples import create_edge_case_df, create_df, generate_prose
from watchmart.llm import jobs
from watchmart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from watchmart.llm.tokenization import Vocabulary


def validate_and_get_sequence_lengths(
    pieces, ids_by_document, window, column, digest_fn
):
    """Assert that the packed pieces reconstruct the documents in ID order and return the sequence lengths."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    documents = iter(ids_by_document.items())
    lengths = []
    doc_id, ids, doc_offset = None, [], 0
    for expected_sequence_id, (sequence_id, sequence_pieces) in enumerate(
        groupby(pieces, lambda piece: piece.sequence_id)
    ):
        lengths.append(0)
        for piece in sequence_pieces:
            if doc_offset == len(ids):
                (doc_id, ids), doc_offset = next(documents), 0
            assert (sequence_id, piece.offset, piece.length > 0) == (
                expected_sequence_id,
                lengths[-1],
                True,
            )
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                doc_offset,
                len(ids),
            )
            assert piece[column] == digest_fn(
                ids[doc_offset : doc_offset + piece.length]
            )
            doc_offset, lengths[-1] = (
                doc_offset + piece.length,
                lengths[-1] + piece.length,
            )
    assert (
        doc_offset == len(ids)
        and next(documents, None) is None
        and max(lengths) <= window
    )
    return lengths


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 9])), max_size=40),
    st.integers(10, 30),
)
def test_choose_cuts_minimises_total_cost(candidates, window):
    positions = list(accumulate((gap for gap, _ in candidates), initial=0))
    penalties = dict(zip(positions, [0, *(cost for _, cost in candidates)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        valid_starts = (start for start in list(min_cost) if end - start <= window)
        min_cost[end] = penalties[end] + min(
            min_cost[start] + window - (end - start) for start in valid_starts
        )
    cuts = choose_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and all(
        0 < b - a <= window for a, b in zip(cuts, cuts[1:])
    )
    assert (
        sum(window - (b - a) + penalties[b] for a, b in zip(cuts, cuts[1:]))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_prefers_document_boundaries_over_sentence_boundaries(
    spark, tokenizer_dir, name
):
    # Each word, full stop and end-of-document marker is a single token.
    texts = ["a b c. d e.", "a b.", "a b c d. e f g. h i j k."]
    vocabulary = Vocabulary.load(spark, str(tokenizer_dir / name), end_id=2)
    pieces_df = pack_documents(
        create_df(spark, enumerate(texts)), vocabulary, PackingConfig(10, 1, 20)
    )
    placements = sorted(
        pieces_df.select("sequence_id", "offset", "doc_id", "length").collect()
    )
    assert placements == [(0, 0, 0, 8), (1, 0, 1, 4), (1, 4, 2, 5), (2, 0, 2, 10)]


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, rng, odd_texts, token_ids, in_small_pieces
):
    texts = odd_texts | {
        doc_id: generate_prose(rng, rng.randint(1, 200)) for doc_id in range(100, 200)
    }
    vocabulary = jobs.load_vocabulary(spark, 2)
    config = PackingConfig(window=500, shard_tokens=5_000)
    pieces = pack_documents(
        create_edge_case_df(spark, texts), vocabulary, config
    ).collect()
    validate_and_get_sequence_lengths(
        pieces, token_ids(texts, 2), 500, "ids", packed_ids
    )
    single_partition_df = pack_documents(
        create_df(spark, texts.items()).coalesce(1), vocabulary, config
    )
    assert sorted(single_partition_df.collect()) == sorted(pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [
        (0, 2, 8, 1, packed_ids([255])),
        (0, 0, 7, 2, packed_ids([1, 2])),
        (1, 0, 8, 2, packed_ids([4, 5])),
    ]
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    sequences = sorted(
        assemble_sequences(
            create_df(spark, pieces, schema), window=5, pad_id=9
        ).collect()
    )
    assert sequences == [
        (0, 3, [7, 8], packed_ids([1, 2, 255, 9, 9])),
        (1, 2, [8], packed_ids([4, 5])),
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(create_df(spark, []), jobs.load_vocabulary(spark, 2)).collect()
        == []
    )


def test_job_packs_all_tokens_with_under_one_percent_padding(
    spark, sample_dir, sample_texts, token_ids
):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    lengths = validate_and_get_sequence_lengths(
        pieces, token_ids(sample_texts, 2), 4096, "ids_crc32", ids_crc32
    )
    assert sum(lengths) > 0.99 * 4096 * len(lengths)
