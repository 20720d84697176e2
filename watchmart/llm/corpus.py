"""Helpers for selecting documents from a corpus without shuffling the text of unrelated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    floor,
    get,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from watchmart.functions.columns import quote_name
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize

# A prime just below 2^26. Caps the bitmap filter at 8 MiB regardless of the number of keys.
BITMAP_FILTER_BITS = 67_108_859
_PAGE_WORDS = 8
FINGERPRINT_COLUMNS = ("hash_high", "hash_low")


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def fingerprint(column: str) -> list[Column]:
    """Return a 128-bit hash as the two `FINGERPRINT_COLUMNS`. A 64-bit hash would collide on billions of values."""
    return [
        xxhash64(lit(seed), column).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Spark only joins string arrays, but the round-trip cast is lossless."""
    return concat_ws("", parts.cast("array<string>")).cast("binary")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by ID."""
    return deduplicate_by_id(select_id_and_text(documents))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `order_by` value for each ID.

    IDs are counted first so that full rows are shuffled only when duplicates exist.
    """
    df = df.filter(col(key).isNotNull())
    if df.agg(count(key) == count_distinct(key)).first()[0]:
        return df
    row = col("row")
    rank = row_number().over(
        Window.partitionBy(row[key]).orderBy(
            row[order_by].desc(), xxhash64(to_json(row))
        )
    )
    return (
        df.select(struct("*").alias("row"))
        .withColumn("place", rank)
        .filter("place = 1")
        .select("row.*")
    )


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return each duplicate's `doc_id`, with the lowest ID that shares its fingerprint as `original`.

    `df` must have the `FINGERPRINT_COLUMNS` and should be materialized.
    """
    df = df.select("doc_id", *FINGERPRINT_COLUMNS)
    groups = df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    originals = materialize(groups.filter("copies > 1").drop("copies"), "originals")
    duplicates = lookup_join(df, originals, FINGERPRINT_COLUMNS).filter(
        "doc_id <> original"
    )
    return materialize(duplicates.select("doc_id", "original"), "copies")


def split_by_bitmap_filter(
    df: DataFrame, keys: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer key may be in `keys` and rows whose key is not.

    The filter is a broadcast bitmap of bounded size. False positives increase as it fills up, but there are no false
    negatives.
    """

    def locate_bit(value: Column) -> tuple[Column, Column, Column]:
        bit = pmod(value.cast("long"), lit(BITMAP_FILTER_BITS)).cast("int")
        word = shiftright(bit, 6)
        mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
        return floor(word / _PAGE_WORDS), word % _PAGE_WORDS, mask

    page, word, mask = locate_bit(col(key))
    words = [
        bit_or(when(word == index, mask).otherwise(0)) for index in range(_PAGE_WORDS)
    ]
    bitmap = keys.groupBy(page.alias("page")).agg(array(*words).alias("words"))

    page, word, mask = locate_bit(col("key"))
    fields = {f"field_{index}": name for index, name in enumerate(df.columns)}
    renamed = df.select(
        col(key).alias("key"),
        *(col(quote_name(old)).alias(new) for new, old in fields.items()),
    )
    joined = renamed.join(broadcast(bitmap), page == col("page"), "left")
    is_hit = coalesce(get("words", word).bitwiseAND(mask), lit(0)) != 0
    candidates, unmatched = (
        joined.filter(cond).select(*fields).toDF(*fields.values())
        for cond in (is_hit, ~is_hit)
    )
    return candidates, unmatched


def exclude_ids(
    df: DataFrame, excluded_ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Anti-join `df` against `excluded_ids`, which is read multiple times and should be materialized."""
    candidates, unmatched = split_by_bitmap_filter(df, excluded_ids, key)
    return unmatched.unionByName(
        candidates.join(excluded_ids.select(key), key, "left_anti")
    )


def join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join materialized findings (at most one row per `doc_id`) to the documents.

    Findings contain arrays whose size the planner cannot estimate, so they are never broadcast. A shuffle hash join
    avoids sorting the texts.
    """
    candidates, unmatched = split_by_bitmap_filter(texts, findings)
    return candidates.join(findings.hint("shuffle_hash"), "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
