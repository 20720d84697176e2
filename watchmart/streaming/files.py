"""Read incoming files as a stream and ingest them exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from watchmart import folders
from watchmart.operators.joins import lookup_join
from watchmart.operators.reshape import blank_to_null
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.content_files import flatten_records, parse_lines
from watchmart.sources.ingest import add_lineage_columns
from watchmart.workspace import create_scratch_folder

ROW_NUMBER_COLUMN = "source_row_number"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read a folder as a file stream. Use the `maxBytesPerTrigger` option to limit micro-batch size."""
    return spark.readStream.load(
        folder, file_format, schema, recursiveFileLookup=True, **(options or {})
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or use the `availableNow` trigger if no interval is given."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


def start_append_stream(
    stream_df: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Append a file stream to a Parquet table partitioned by `batch`, applying `parse` and nulling blank strings.

    Each row gets its ingestion timestamp, source file, file modification time and 1-based row number within the file.
    A micro-batch replayed after a restart overwrites its own partition, so no rows are duplicated.
    """
    spark = stream_df.sparkSession
    offsets_table = VersionedTable(
        spark, create_scratch_folder(spark, "split-sizes"), keep=1
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folders.exists(spark, f"{target}/batch={batch_id + 1}"):
            raise ValueError(f"{target} is ahead of the checkpoint {checkpoint}")
        numbered_df = (
            batch_df
            if ROW_NUMBER_COLUMN in batch_df.columns
            else _add_row_numbers(batch_df, offsets_table)
        )
        blank_to_null(parse(numbered_df)).write.parquet(
            f"{target}/batch={batch_id}", mode="overwrite"
        )

    return start(
        _add_file_metadata(stream_df).writeStream.foreachBatch(write_batch),
        checkpoint,
        interval,
    )


def append_content_lines(
    lines_df: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a file stream with `line` and `file_name` columns as flat viewing records, preserving other columns."""

    def parse(df: DataFrame) -> DataFrame:
        return flatten_records(parse_lines(df), *df.drop("line").columns)

    return start_append_stream(lines_df, target, checkpoint, interval, parse)


def _add_file_metadata(df: DataFrame) -> DataFrame:
    enriched_df = add_lineage_columns(df).withColumn(
        "source_modified_at", col("_metadata.file_modification_time")
    )
    if "row_index" in df.select("_metadata.*").columns:
        return enriched_df.withColumn(ROW_NUMBER_COLUMN, col("_metadata.row_index") + 1)
    return enriched_df.withColumn("_split", col("_metadata.file_block_start"))


def _add_row_numbers(batch_df: DataFrame, offsets_table: VersionedTable) -> DataFrame:
    """Add per-file row numbers for formats with no row index, without shuffling a file's splits into one task.

    The first pass counts the rows in each split. The row number is then the position within the split plus the row
    count of the preceding splits. Both passes read the same splits in the same order, so positions are consistent.
    """
    split_keys = ["source_file", "_split"]
    indexed_df = batch_df.withColumn("_position", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("rows"), F.max("_position").alias("last")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("source_file").orderBy("_split")
    )
    offsets_df = offsets_table.replace(
        split_stats_df.select(
            *split_keys, (running_count - col("last")).alias("_shift")
        )
    )
    joined_df = lookup_join(indexed_df, offsets_df, split_keys, "left")
    return joined_df.withColumn(
        ROW_NUMBER_COLUMN, col("_position") + col("_shift")
    ).drop("_split", "_position", "_shift")
