"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
FUNCTION_WORDS = "the of and to in is it a was for".split()
SYLLABLES = "ka lo mir ten su vé ra nök shi pel do ung".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row place key page words field_0 slice rank pos first end size signature label count start length ids shard "
    "runs findings outcome votes kept probability document signals score host path rule verdict match hash_high _salt"
).split() + ["odd.name"]


def generate_prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    sentences = []
    while n_words:
        length = min(rng.randint(3, 14), n_words)
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize()
            + "."
            + rng.choice("   \n")
        )
        n_words -= length
    return "".join(sentences).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = [
            f"x{rng.randrange(10**6)}"
        ] * n_inserted
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_edge_case_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Return the documents plus rows that must be ignored: exact duplicates, duplicate IDs with null text, and a null ID."""
    rows = list(texts.items())
    noise_rows = [
        *rows[:3],
        *((doc_id, None) for doc_id in list(texts)[:2]),
        (None, rows[0][1]),
    ]
    return with_conflicting_columns(create_df(spark, rows + noise_rows))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_spam(rng: random.Random, spam_type: int, n_words: int) -> str:
    """Generate one of three types of synthetic spam: symbol-heavy text, a keyword list or all-caps text."""
    words = generate_prose(rng, n_words).split()
    return [
        " ".join(word + rng.choice("#$%*") * 3 for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(f"{word.upper()}!!" for word in words),
    ][spam_type % 3]
