from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.brute_force import ids_crc32, packed_ids
from tests.llm.samples import create_edge_case_df, create_df, generate_prose
from watchmart.llm import jobs, rans
from watchmart.llm.token_files import read_token_files, write_token_files
from watchmart.llm.tokenization import Vocabulary, tokenize


def expected_rows(ids_by_document, digest_fn=packed_ids):
    offsets = accumulate(map(len, ids_by_document.values()), initial=0)
    return [
        (doc_id, offset, len(ids), digest_fn(ids))
        for (doc_id, ids), offset in zip(ids_by_document.items(), offsets)
    ]


def rans_encode(ids, vocabulary_size, **options):
    frequency_table = rans.FrequencyTable.from_counts(
        np.bincount(ids, minlength=vocabulary_size)
    )
    return rans.encode(ids, frequency_table, **options), frequency_table


@pytest.mark.parametrize("count", [0, 1, 1023, 2049, 70_001])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 100_000])
def test_rans_round_trips_token_ranges(count, vocabulary_size):
    ids = np.random.default_rng(count).zipf(1.3, count) % vocabulary_size
    stream, frequency_table = rans_encode(ids, vocabulary_size, checkpoint_steps=50)
    for start, end in [(0, count), (count // 3, count // 2), (count, count)]:
        assert (
            rans.decode(stream, frequency_table, start, end).tolist()
            == ids[start:end].tolist()
        )


def test_encoded_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        8 * len(rans_encode(ids, 50_000)[0])
        < 1.03 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )


def test_corruption_is_detected_and_isolated_to_its_section():
    ids = np.random.default_rng(0).integers(500, size=20_000)
    stream, frequency_table = rans_encode(ids, 500, checkpoint_steps=100)
    corrupt_stream = (
        stream[:-200] + bytes(4) + stream[-196:]
    )  # Intentionally corrupted.
    assert (
        rans.decode(corrupt_stream, frequency_table, 5_000, 15_000).tolist()
        == ids[5_000:15_000].tolist()
    )
    with pytest.raises(rans.CorruptTokensError):
        rans.decode(corrupt_stream, frequency_table)
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([1]), rans.FrequencyTable.from_counts(np.array([5, 0])))


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(
    spark, rng, odd_texts, tokenizer_dir, token_ids, name, tmp_path, in_small_pieces
):
    texts = odd_texts | {doc_id: generate_prose(rng, 90) for doc_id in range(100, 160)}
    output_dir = str(tmp_path / "some tokens")
    vocabulary = Vocabulary.load(
        spark, str(tokenizer_dir / name), end_id=70_000 if "byte" in name else 1
    )
    write_token_files(
        create_edge_case_df(spark, texts), output_dir, vocabulary, block_tokens=1000
    )
    expected = expected_rows(token_ids(texts, vocabulary.end_id, name))
    assert sorted(read_token_files(spark, output_dir).collect()) == expected
    assert sorted(read_token_files(spark, output_dir, 103, 141).collect()) == [
        row for row in expected if 103 <= row[0] <= 141
    ]
    blocks = (
        spark.read.parquet(f"{output_dir}/index").orderBy("file", "offset").collect()
    )
    assert len(blocks) > 10 and all(
        block.last_id < next_block.first_id
        for block, next_block in zip(blocks, blocks[1:])
    )


def test_tokenize_matches_reference_tokenizer_in_any_context(
    spark, rng, token_ids, in_small_pieces
):
    fragments = [
        *"aJjIé.,~'s1!",
        "\u030c",
        "\u0307",
        "\x00",
        "\xa0",
        "<|endoftext|>",
        "abcdefg",
        " ",
        " ",
        " ",
        "\n",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=60)) for doc_id in range(1500)}
    token_rows = tokenize(
        create_df(spark, texts.items()), jobs.load_vocabulary(spark, 1)
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u2").tolist() for row in token_rows
    } == token_ids(texts, 1)


def test_write_rejects_existing_output_and_read_rejects_corrupt_file(
    spark, rng, tmp_path
):
    documents_df = create_df(spark, [(1, generate_prose(rng, 300))])
    vocabulary = jobs.load_vocabulary(spark, 1)
    write_token_files(documents_df, str(tmp_path), vocabulary)
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), vocabulary)
    (part_file,) = tmp_path.glob("*.rans")
    part_file.write_bytes(
        part_file.read_bytes()[:-9] + bytes(9)
    )  # Intentionally corrupted.
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_df(spark, []), str(tmp_path), jobs.load_vocabulary(spark, 1)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer(spark, sample_dir, sample_texts, token_ids):
    expected = expected_rows(token_ids(sample_texts, 1), ids_crc32)
    assert sorted(jobs.stored_tokens(spark, sample_dir).collect()) == expected
