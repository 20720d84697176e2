"""String cleaning and splitting helpers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    split,
    substring,
    try_element_at,
    when,
)

from watchmart.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel values that source systems use for a missing ID.
MISSING_ID_TEXTS = ("NULL",)

_NULL_SPELLINGS = ["".join(letters) for letters in product(*zip("null", "NULL"))]


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII. Checking two bytes is 10x faster than trimming.
    first_byte, last_byte = (
        substring(text.cast("binary"), position, 1) for position in (1, -1)
    )
    is_unpadded = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_unpadded, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_id(
    raw_id: ColumnOrName, null_values: Sequence[str] = MISSING_ID_TEXTS
) -> Column:
    """Return an ID as a trimmed string, or null if it exactly matches one of `null_values`. Empty strings are kept."""
    return reduce(
        nullif, map(lit, null_values), trim_whitespace(as_column(raw_id).cast("string"))
    )


def normalize_keyword(keyword: ColumnOrName) -> Column:
    """Trim and lowercase a keyword for comparison. Accents are preserved."""
    return lower(trim_whitespace(keyword))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, without trimming."""
    text = as_column(text)
    return when(text != "", text)


def spelled_null_to_null(text: ColumnOrName) -> Column:
    """Replace the string "null" (case-insensitive) with null, without trimming."""
    text = as_column(text)
    return when(~text.isin(_NULL_SPELLINGS), text)


def split_part(text: ColumnOrName, delimiter: str, position: int) -> Column:
    """Return the delimited field at a 1-based position (from the end if negative), or null if out of range."""
    if not delimiter or position == 0:
        raise ValueError("give a non-empty delimiter and a position other than 0")
    return try_element_at(split(text, re.escape(delimiter)), lit(position))


def slugify(label: str) -> str:
    """Convert a label to a column name that needs no quoting."""
    slug = re.sub(r"[^a-z0-9_]", "", "_".join(re.split(r"[ -]+", label.lower())))
    return f"_{slug}" if slug[:1].isdigit() else slug
