"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns, regardless of
column names. Null or empty texts are filtered out by the first stage and pass through the others unchanged. From the
second stage on, rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`, keeping the row with
the maximum text. Every stage returns an empty table for empty input.

Run with `python corpus_pipeline.py --data FOLDER --output FOLDER`. Rerun the same command to resume.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchmart.llm.decontamination import decontaminate
from watchmart.llm.jaccard_join import drop_near_duplicates
from watchmart.llm.jobs import PACKING_END_ID, load_vocabulary, read_corpus_table
from watchmart.llm.line_dedup import drop_repeated_lines
from watchmart.llm.packing import pack_documents
from watchmart.llm.prefix_signatures import SimilarityConfig
from watchmart.llm.quality_rules import classify_quality
from watchmart.session import build_session
from watchmart.sinks.stored import VersionedTable
from watchmart.workspace import materialized, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or classified as low quality by rule voting."""
    return classify_quality(docs).kept()


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become empty."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table in `sf_dir`."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark").select("item_id", "text")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into chunks packed into 4096-token sequences."""
    return pack_documents(docs, load_vocabulary(spark, PACKING_END_ID))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next output is written.
    """

    @materialized
    def run_stage(index: int) -> DataFrame:
        docs = run_stage(index - 1) if index else read_corpus_table(spark, sf_dir)
        _, stage = STAGES[index]
        return stage(spark, docs, sf_dir)

    return run_stage(len(STAGES) - 1)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage to a `VersionedTable` in `folder` and return the outputs by stage name.

    Completed stages are skipped, so an interrupted application loses only the stage in progress.
    Input changes are not detected; use a new folder when the input changes.
    """
    docs = read_corpus_table(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{folder}/{name}")
        if not table.exists():
            with scratch_scope():
                table.replace(stage(spark, docs, sf_dir))
        docs = results[name] = table.read()
    return results


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = ArgumentParser(
        "corpus_pipeline",
        description="Turn raw documents into packed training sequences.",
    )
    parser.add_argument(
        "--data", required=True, metavar="LOCATION", help="a folder of <table>.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="LOCATION",
        help="a folder for the result of each stage",
    )
    args = parser.parse_args(arguments)
    for name, result_df in run_with_checkpoints(
        spark or build_session("corpus-pipeline"), args.data, args.output
    ).items():
        print(f"{name}: {result_df.select('doc_id').distinct().count()} documents")


if __name__ == "__main__":
    main()
