from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.samples import generate_prose
from watchmart.llm.jobs import TOKENIZER_NAME
from watchmart.session import configured


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def odd_texts(rng: random.Random) -> dict[int, str | None]:
    # Synthetic edge cases: blank, tiny, special-character and very long texts, with IDs that include boundary values.
    texts = [
        generate_prose(rng, 80),
        generate_prose(rng, 60).replace("\n", "\r\n"),
        None,
        "",
        " \t\n\x0b\x0c\r\n",
        "one",
        "Two  WORDS",
        "two words",
        "a b　c \x00 \x1c\x85 é ́ ΟΔΟΣ İß 🙂🙂 東京。 it's <|endoftext|>x 'll 12,5%",
        "z" * 30_000,
        "la " * 5_000,
        generate_prose(rng, 40_000),
    ]
    return dict(
        zip(
            [
                -(1 << 63),
                -5,
                0,
                1,
                2,
                3,
                4,
                7,
                1 << 26,
                1 << 40,
                1 << 41,
                (1 << 63) - 1,
            ],
            texts,
            strict=True,
        )
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def token_ids(tokenizer_dir: Path) -> Callable[..., dict[int, list[int]]]:
    """Return a function that computes reference token IDs with the tokenizer library, ordered by document ID."""

    def encode(
        texts: dict[int, str | None], end_id: int, name: str = TOKENIZER_NAME
    ) -> dict[int, list[int]]:
        tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
        doc_ids = sorted(texts)
        encodings = tokenizer.encode_batch(
            [texts[doc_id] or "" for doc_id in doc_ids], add_special_tokens=False
        )
        return {
            doc_id: [*encoding.ids, end_id]
            for doc_id, encoding in zip(doc_ids, encodings)
        }

    return encode


@pytest.fixture
def in_small_pieces(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    """Use many partitions and tiny Arrow batches so that groups span partition and batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
