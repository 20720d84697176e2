"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from watchmart.functions.columns import all_of, equals, quote_name
from watchmart.workspace import materialize, get_shuffle_partitions

# The most frequent keys in a small sample are treated as hot. Any other key then holds about a thousandth of
# the rows at most. Sampling only affects partitioning; every row is still joined.
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01

# Spark estimates sizes from compressed files, so a lookup must be below the broadcast threshold by this factor.
COMPRESSION_FACTOR = 4

LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join `df` to a lookup that has few rows per key, avoiding skew on hot keys.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise, an eager scan of the join keys finds the
    hot keys; their rows are salted across all shuffle partitions, and only their lookup rows are
    replicated. AQE skew join handling cannot be relied on here: it does not apply when the lookup
    comes straight from an aggregation on the join key, as most lookups do.

    Set `costly_rows` if `df` comes from a large shuffle; it is then materialized rather than computed twice.
    """
    if how not in LOOKUP_JOINS:
        raise ValueError(f"a lookup join is one of {LOOKUP_JOINS}, not {how!r}")
    join_keys = list(on)
    if fits_broadcast(lookup):
        # Without the hint, Spark may switch to an unsalted shuffle join at run time.
        lookup = broadcast(lookup)
    else:
        df, lookup = _salt_hot_keys(
            materialize(df, "join-input") if costly_rows else df, lookup, join_keys
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = all_of(
        equals(key, alias, null_safe) for key, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )


def find_unmatched_groups(
    groups: DataFrame, reference: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose key is not in `reference`.

    Uses an outer join because Spark may push an anti join below the aggregation, where the keys are still skewed.
    """
    reference_keys = reference.select(*on, lit(True).alias("_known")).distinct()
    return (
        groups.join(reference_keys, list(on), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is safely within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes * COMPRESSION_FACTOR
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    key_hash_sql = _join_key_hash_sql(df, lookup, join_keys)
    sampled_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(expr(key_hash_sql).alias("key"))
        .count()
    )
    hot_keys = (
        sampled_counts.filter("count > 1").orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
    # A SQL string sends the list to the JVM in one call, whereas `isin` would take several per value.
    hot_keys_sql = ", ".join(f"{row.key}L" for row in hot_keys)
    is_hot = expr(f"{key_hash_sql} IN ({hot_keys_sql})" if hot_keys else "false")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Salting by input partition id is deterministic across task retries and can spread out identical rows.
    salt = when(is_hot, pmod(spark_partition_id(), lit(num_partitions))).otherwise(0)
    salts = sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    return df.withColumn("_salt", salt), lookup.withColumn("_salt", explode(salts))


def _join_key_hash_sql(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> str:
    """Build SQL that hashes the join key, casting to common types so that both sides produce the same hash."""
    common_types = df.select(*join_keys).union(lookup.select(*join_keys)).dtypes
    casts_sql = ", ".join(
        f"CAST({quote_name(name)} AS {data_type})" for name, data_type in common_types
    )
    return f"xxhash64({casts_sql})"
