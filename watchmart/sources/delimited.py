"""CSV readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    left,
    length,
    lit,
    octet_length,
    replace,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from watchmart.functions.casts import safe_cast
from watchmart.functions.text import empty_to_null

# Standard CSV escaping: a quote inside a quoted field is doubled.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
# Unicode noncharacters that never occur in the data, used to disable field splitting and quoting.
_NO_SEPARATOR, _NO_QUOTE = "\ufdd0", "\ufdd1"


def read_csv(
    spark: SparkSession,
    source: str,
    schema: StructType,
    delimiter: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, skipping headers and applying `schema` by position. Empty or uncastable values become null.

    Lines may end in LF or CRLF. By default each non-blank line is one row, so files are splittable and an
    unclosed quote corrupts only its own row.

    Set `multi_line` if quoted fields contain line breaks. Each file is then read by a single task, and an
    unclosed quote fails the job, because the following rows would be parsed as part of that field.
    """
    names = [f"field_{index}" for index in range(len(schema))]
    raw_df = (_read_multi_line_fields if multi_line else _read_single_line_fields)(
        spark, source, names, delimiter
    )
    return raw_df.select(
        *(_cast_field(empty_to_null(name), field) for name, field in zip(names, schema))
    )


def read_lookup(
    spark: SparkSession,
    source: str,
    delimiter: str = ",",
    column_types: Mapping[str, DataType] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a lookup file with inferred types, except for the columns in `column_types`.

    Overrides are applied to the raw strings. Casting after inference would lose the leading zeros of values like 0042.
    """
    inferred_df = spark.read.csv(
        source,
        sep=delimiter,
        header=True,
        inferSchema=True,
        multiLine=multi_line,
        **CSV_QUOTE_OPTIONS,
    )
    overrides = dict(column_types or {})
    if unknown_columns := overrides.keys() - set(inferred_df.columns):
        raise ValueError(f"the file has no columns {sorted(unknown_columns)}")
    schema = StructType(
        [
            StructField(f.name, overrides.get(f.name, f.dataType))
            for f in inferred_df.schema
        ]
    )
    return read_csv(spark, source, schema, delimiter, multi_line)


def _read_single_line_fields(
    spark: SparkSession, source: str, names: list[str], delimiter: str
) -> DataFrame:
    # The CSV reader is used only to skip headers. Without an explicit lineSep, it would also split on a bare CR.
    lines_df = spark.read.csv(
        source,
        "line string",
        sep=_NO_SEPARATOR,
        quote=_NO_QUOTE,
        header=True,
        lineSep="\n",
    )
    fields = from_csv(
        _strip_carriage_return("line"),
        _build_string_schema(names),
        {**CSV_QUOTE_OPTIONS, "sep": delimiter},
    )
    return lines_df.select(fields.alias("fields")).select("fields.*")


def _read_multi_line_fields(
    spark: SparkSession, source: str, names: list[str], delimiter: str
) -> DataFrame:
    quote_count = F.sum(
        octet_length("value") - octet_length(replace("value", lit('"')))
    ).alias("quotes")
    if (
        malformed_file := spark.read.text(source)
        .groupBy("_metadata.file_path")
        .agg(quote_count)
        .filter("quotes % 2 = 1")
        .first()
    ):
        raise ValueError(f"{malformed_file[0]} has a quote that is never closed")
    reader = spark.read.options(
        **CSV_QUOTE_OPTIONS, multiLine=True, unescapedQuoteHandling="RAISE_ERROR"
    )
    schema = _build_string_schema([*names, "short_row"])
    records_df = reader.csv(
        source,
        schema,
        delimiter,
        header=True,
        lineSep="\n",
        columnNameOfCorruptRecord="short_row",
    )
    # A whitespace-only line is parsed as a row with too few fields. Spark disallows scanning only the
    # corrupt record column.
    is_blank = col("short_row").rlike(r"\A\s*\z") & concat_ws("", *names).rlike(
        r"\A\s*\z"
    )
    return records_df.filter(~is_blank.eqNullSafe(True)).withColumn(
        names[-1], _strip_carriage_return(names[-1])
    )


def _build_string_schema(names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _strip_carriage_return(column: str) -> Column:
    text = col(column)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _cast_field(text: Column, field: StructField) -> Column:
    is_integral = isinstance(field.dataType, IntegralType)
    return (
        safe_cast(text, field.dataType)
        if is_integral
        else text.try_cast(field.dataType)
    ).alias(field.name)
