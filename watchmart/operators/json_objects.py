"""Parse JSON objects from strings that may be truncated, have type mismatches or not be JSON at all."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from watchmart.functions.casts import safe_cast, strict_cast
from watchmart.functions.columns import any_of

_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def with_json_object(
    df: DataFrame,
    column: str,
    schema: StructType,
    output_col: str,
    strict: bool = False,
) -> DataFrame:
    """Add a struct parsed from a string column; null unless the string is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting the others. A number in a string field is kept verbatim.
    With `strict`, malformed JSON or a type mismatch fails the job instead.
    """
    text, parsed = col(column), col("_parsed")
    if strict:
        error_message = concat(
            lit(f"{column} does not fit {schema.simpleString()}: "), text
        )
        is_recoverable = when(text.isNotNull(), raise_error(error_message)).cast(
            "boolean"
        )
    else:
        # A corrupt record is either a type mismatch or a syntax error. Reparse with an empty schema to tell which.
        is_recoverable = _is_single_json_value(text) & _is_valid_parse(
            _parse_with_envelope(text, StructType())
        )

    # The parser reformats numbers in string fields, e.g. 1.50 as 1.5. Reparse such rows with the numbers quoted.
    string_fields = list(_iter_string_fields(schema, parsed["object"]))
    needs_reparse = any_of(
        _may_be_reformatted_number(value) for _name, value in string_fields
    )
    quoted_text = _quote_numbers(text, [field for field, _value in string_fields])
    fields = when(
        needs_reparse, _parse_with_envelope(quoted_text, schema)["object"]
    ).otherwise(parsed["object"])
    result = when(
        when(_is_valid_parse(parsed) & _is_single_json_value(text), True).otherwise(
            is_recoverable
        ),
        fields,
    )
    return (
        df.withColumn("_parsed", _parse_with_envelope(text, schema))
        .withColumn(output_col, result)
        .drop("_parsed")
    )


def expand_json(
    df: DataFrame, column: str, schema: StructType, strict: bool = False
) -> DataFrame:
    """Replace a loosely typed JSON column with typed columns, parsing each value as a string and then casting it."""
    string_schema = StructType(
        [StructField(field.name, _to_string_schema(field.dataType)) for field in schema]
    )
    cast_fn = strict_cast if strict else safe_cast
    typed_columns = {
        field.name: cast_fn(col("_texts")[field.name], field.dataType)
        for field in schema
    }
    return (
        with_json_object(df, column, string_schema, "_texts", strict)
        .drop(column)
        .withColumns(typed_columns)
        .drop("_texts")
    )


def _parse_with_envelope(text: Column, schema: StructType) -> Column:
    """Parse inside an envelope, because Spark ignores trailing content and returns partial results for malformed JSON.

    The trailing `closed` sentinel is only parsed if the input leaves the envelope intact.
    """
    envelope = concat(lit('{"object":'), text, lit(',"closed":true}'))
    envelope_schema = (
        StructType()
        .add("object", schema)
        .add("closed", BooleanType())
        .add("fault", StringType())
    )
    return from_json(envelope, envelope_schema, _STANDARD_JSON_OPTIONS)


def _is_valid_parse(parsed: Column) -> Column:
    return parsed["closed"] & parsed["fault"].isNull() & parsed["object"].isNotNull()


def _is_single_json_value(text: Column) -> Column:
    """Check for exactly one JSON value. Input such as `{},"more":1` is valid in the envelope but not in an array."""
    return json_array_length(concat(lit("["), text, lit("]"))) == 1


def _iter_string_fields(
    schema: StructType, value: Column
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType, value[field.name])
        elif isinstance(field.dataType, StringType):
            yield field.name, value[field.name]


def _may_be_reformatted_number(value: Column) -> Column:
    """Check whether a string could be the parser's rendering of a decimal, a number with an exponent or -0."""
    return value.contains(".") | value.contains("Infinity") | (value == "0")


def _quote_numbers(text: Column, field_names: Sequence[str]) -> Column:
    name_pattern = "|".join(
        "".join(map(_json_char_pattern, name)) for name in field_names
    )
    return regexp_replace(
        text, rf'("(?:{name_pattern})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])', '$1"$2"'
    )


def _json_char_pattern(character: str) -> str:
    return rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"


def _to_string_schema(data_type: DataType) -> DataType:
    return (
        ArrayType(_to_string_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )
