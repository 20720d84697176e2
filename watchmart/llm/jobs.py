"""Jobs that run each operator with its production settings on the full tables in a data folder."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, octet_length, sha2, size, struct

from watchmart.llm.decontamination import find_leaks
from watchmart.llm.jaccard_join import near_duplicate_groups
from watchmart.llm.line_dedup import remove_repeated_lines
from watchmart.llm.packing import pack_documents
from watchmart.llm.prefix_signatures import SimilarityConfig
from watchmart.llm.quality_classifier import fit_quality_model, score_quality
from watchmart.llm.quality_rules import classify_quality
from watchmart.llm.substring_dedup import remove_repeated_substrings
from watchmart.llm.token_files import read_token_files, write_token_files
from watchmart.llm.tokenization import Vocabulary
from watchmart.llm.url_filters import apply_url_rules
from watchmart.llm.warc_reader import list_captures, read_archives
from watchmart.llm.warc_writer import write_archives
from watchmart.sources.tables import table_location
from watchmart.workspace import create_scratch_folder

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_QUALITY_SCORE = 0.3
FOLDS = 5
TOKENIZER_NAME = "word_bpe_49k.json"
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table_name))


def load_vocabulary(
    spark: SparkSession, end_id: int, tokenizer_file: str | None = None
) -> Vocabulary:
    """Load `tokenizer_file`, or the default tokenizer from the folder in the `TOKENIZER_DIR` environment variable."""
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_NAME}"
        )
    return Vocabulary.load(
        spark,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        end_id,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best-matching item."""
    documents = read_corpus_table(spark, data_dir)
    leaks = find_leaks(
        documents,
        read_corpus_table(spark, data_dir, "benchmark").select("item_id", "text"),
    )
    best_match = F.max(struct("overlap", "answer_found", "item_id")).alias("best")
    leak_stats = leaks.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    report = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_stats, "doc_id", "left")
        .fillna(0, "n_items")
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir),
        load_vocabulary(spark, PACKING_END_ID, tokenizer_file),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token files (to a scratch folder by default), then read them back and summarize them."""
    folder = folder or create_scratch_folder(spark, "token-files")
    vocabulary = load_vocabulary(spark, TOKEN_FILE_END_ID, tokenizer_file)
    write_token_files(read_corpus_table(spark, data_dir), folder, vocabulary)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes. Return per-document counts and a hash of the remaining text."""
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the rule that matched."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. One fifth of the documents are held out from training."""
    documents = read_corpus_table(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    model = fit_quality_model(
        documents, train_labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(documents, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
        "top_attention",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with its basic text statistics."""
    verdicts = classify_quality(
        read_corpus_table(spark, data_dir), carry=["doc_id"]
    ).verdicts
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "document.doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files (to a scratch folder by default), then read them back and list the captures."""
    folder = folder or create_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return list_captures(read_archives(spark, folder)).drop("url")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


JOBS = (
    url_verdicts,
    archived_pages,
    quality_verdicts,
    quality_scores,
    deduplicated_lines,
    deduplicated_substrings,
    jaccard_components,
    benchmark_leaks,
    packed_pieces,
    stored_tokens,
)
