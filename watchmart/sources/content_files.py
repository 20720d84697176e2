"""Parse viewing log files into flat records, for both batch and streaming reads."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from watchmart.functions.casts import parse_date_from_filename
from watchmart.operators.json_objects import with_json_object
from watchmart.sources.schemas import CONTENT_RECORD

_SCHEME_AND_HOST = r"^[^:/]+:(?://[^/]*)?"


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str = "*.json",
    names_from: str | None = None,
) -> DataFrame:
    """Recursively read the files matching a glob pattern into `line` and `file_name` columns.

    If `names_from` is set to the folder's fully qualified path, `file_name` is the path relative to that folder.
    """
    lines_df = reader.text(
        folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_name = col("_metadata.file_name")
    if names_from:
        depth = len(re.sub(_SCHEME_AND_HOST, "", names_from).rstrip("/").split("/")) - 1
        file_name = regexp_replace(
            "_metadata.file_path", f"{_SCHEME_AND_HOST}(?:/[^/]+(?=/)){{0,{depth}}}", ""
        )
    return lines_df.select(
        col("value").alias("line"), _decode_file_name(file_name).alias("file_name")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into `_id` and `_source`. Blank lines are dropped; malformed lines are kept with both null."""
    non_blank_df = lines_df.filter(col("line").rlike("[^ \t]"))
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    return with_json_object(non_blank_df, "line", CONTENT_RECORD, "record").select(
        "record.*", *passthrough_columns
    )


def flatten_records(records_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the `_source` struct and derive `log_date` from `file_name`, since records have no date field."""
    return records_df.select(
        "_id",
        parse_date_from_filename("file_name").alias("log_date"),
        col("_source.contract").alias("contract"),
        col("_source.mac").alias("mac_address"),
        col("_source.appname").alias("app_name"),
        col("_source.totalduration").alias("total_duration"),
        *passthrough_columns,
    )


def _decode_file_name(file_name: Column) -> Column:
    """Decode Spark's URL-encoded file name, so that digits in escape sequences are not mistaken for a date."""
    return url_decode(replace(file_name, lit("+"), lit("%2B")))
