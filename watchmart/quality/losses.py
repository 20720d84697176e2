"""Row count reconciliation for log cleaning. Each log's outcome counts sum to its raw row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from watchmart.functions.text import clean_id
from watchmart.models.staging import (
    MISSING_CONTRACT_VALUES,
    content_versions,
    search_time,
    search_versions,
)

KEPT, SUPERSEDED = "kept", "superseded"


def count_search_outcomes(raw_df: DataFrame) -> DataFrame:
    """Return the `row_count` per cleaning `outcome` for the search log."""
    drop_rules = {
        "invalid_time": search_time().isNull(),
        "no_user": clean_id("user_id").isNull(),
    }
    return _count_outcomes(search_versions(raw_df, through="user_id"), drop_rules)


def count_content_outcomes(raw_df: DataFrame) -> DataFrame:
    """Return the `row_count` per cleaning `outcome` for the viewing log."""
    drop_rules = {"no_contract": clean_id("contract", MISSING_CONTRACT_VALUES).isNull()}
    null_id_count_df = raw_df.filter("_id IS NULL").groupBy(lit("no_id")).count()
    return _count_outcomes(
        content_versions(raw_df, through="contract"), drop_rules
    ).union(null_id_count_df)


def _count_outcomes(
    versions_df: DataFrame, drop_rules: Mapping[str, Column]
) -> DataFrame:
    """Count rows by outcome after deduplication.

    Each record's top-ranked version is labelled with the first matching drop rule, or as kept if none matches.
    Its other versions count as superseded.
    """
    id_col, *ranking_cols = versions_df.columns
    deduped_df = versions_df.groupBy(id_col).agg(
        F.max(struct(*ranking_cols)).alias("winner"), count("*").alias("delivered")
    )
    outcome = coalesce(
        *(when(condition, reason) for reason, condition in drop_rules.items()),
        lit(KEPT),
    )
    outcome_counts = create_map(outcome, lit(1), lit(SUPERSEDED), col("delivered") - 1)
    outcomes_df = deduped_df.select("winner.*", "delivered").select(
        explode(outcome_counts).alias("outcome", "rows")
    )
    return (
        outcomes_df.groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
    )
