"""Data quality assertions for the source tables: group-level, sequence and reconciliation checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchmart.models.staging import Staging
from watchmart.quality.assertions import Assertion, ModelRef
from watchmart.sources.tables import read_as_bronze, read_sessions
from watchmart.workspace import materialize

_VIEW_KEY_ARGS = {"columns": ["user_id", "content_name", "screen_name", "report_month"]}
_JUNE_COMPARISON_ARGS = {"b": ModelRef("views_june"), "by": ["contentname"]}
_GROUP_BY_PLATFORM_ARGS = {"by": ["platform"]}
_SESSION_RANGE_ARGS = {
    "lower": "started_at",
    "upper": "ended_at",
    "by": ["user_id"],
    "tie_break": ["session_id"],
}
_RECENCY_ARGS = {"part": "day", "interval": 7, "now": datetime(2022, 8, 1)}
_BILLING_RELATIONSHIP_ARGS = {
    "parents": ModelRef("contract_exports"),
    "parent_where": "exported_at < TIMESTAMP '2022-06-01 00:00:00Z' AND user_id IS NOT NULL",
}

SOURCE_ASSERTIONS = (
    Assertion(
        "stack_monthly_views", "unique_combination_of_columns", arguments=_VIEW_KEY_ARGS
    ),
    Assertion(
        "clean_contracts", "equality", arguments={"b": ModelRef("latest_export")}
    ),
    Assertion(
        "log_content",
        "cardinality_equality",
        "contract",
        {"b": ModelRef("clean_content_logs")},
    ),
    Assertion("views_may", "equal_rowcount", arguments=_JUNE_COMPARISON_ARGS),
    Assertion("views_may", "fewer_rows_than", arguments=_JUNE_COMPARISON_ARGS),
    Assertion("sessions", "mutually_exclusive_ranges", arguments=_SESSION_RANGE_ARGS),
    Assertion("user_registrations", "sequential_values", "_c0"),
    Assertion("log_search", "not_constant", "networktype", _GROUP_BY_PLATFORM_ARGS),
    Assertion("log_search", "at_least_one", "networktype", _GROUP_BY_PLATFORM_ARGS),
    Assertion(
        "log_search",
        "not_null_proportion",
        "networktype",
        {**_GROUP_BY_PLATFORM_ARGS, "at_least": 0.9},
    ),
    Assertion("log_search", "not_empty_string", "keyword"),
    Assertion(
        "clean_search_logs",
        "recency",
        "datetime",
        {**_GROUP_BY_PLATFORM_ARGS, **_RECENCY_ARGS},
    ),
    Assertion(
        "clean_content_logs",
        "relationships_where",
        "contract",
        _BILLING_RELATIONSHIP_ARGS,
        where="total_duration > 0",
    ),
)


def get_latest_export(exports_df: DataFrame) -> DataFrame:
    return exports_df.filter(
        col("exported_at") == exports_df.agg(F.max("exported_at")).scalar()
    )


def load_audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the tables used by `SOURCE_ASSERTIONS`. The cleaned viewing log is materialized, as two tests read it."""
    staging = Staging.of_folder(spark, data_dir)
    source_names = (
        "log_content",
        "log_search",
        "views_may",
        "views_june",
        "user_registrations",
        "contract_exports",
    )
    tables = {name: read_as_bronze(spark, data_dir, name) for name in source_names}
    return tables | {
        "latest_export": get_latest_export(tables["contract_exports"]),
        "sessions": read_sessions(spark, data_dir, "user_id", "started_at", "ended_at"),
        "stack_monthly_views": staging.views(),
        "clean_contracts": staging.contracts(),
        "clean_search_logs": staging.searches(through="platform"),
        "clean_content_logs": materialize(
            staging.content().select("log_id", "contract", "total_duration"), "content"
        ),
    }
