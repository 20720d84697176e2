"""Stable hashes of business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, substring, when

from watchmart.functions.columns import ColumnOrName, as_column

# Separator and null placeholder for hashed keys. Persisted keys depend on these exact values.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

TRAIN, HOLDOUT = "train", "holdout"


def surrogate_key(*columns: ColumnOrName, nulls_as_empty: bool = False) -> Column:
    """Return the hex MD5 of the concatenated columns. Nothing is escaped, so ("a-b", "c") and ("a", "b-c") collide."""
    if not columns:
        raise ValueError("a key needs at least one part")
    null_replacement = lit("" if nulls_as_empty else NULL_PLACEHOLDER)
    string_columns = [
        coalesce(as_column(column).cast("string"), null_replacement)
        for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *string_columns))


def assign_train_holdout_split(key: ColumnOrName) -> Column:
    """Deterministically assign 3/16 of keys to `holdout` for model evaluation and the rest to `train`."""
    return when(substring(md5(key), 1, 1).isin("0", "1", "2"), HOLDOUT).otherwise(TRAIN)
