"""Data quality assertions for the warehouse models."""

from __future__ import annotations

from watchmart.models.customers import SEGMENTS
from watchmart.models.search import TASTE_STATUSES
from watchmart.quality.assertions import Assertion, ModelRef
from watchmart.sources.schemas import VIEW_TABLES

# Maps each foreign key column to the parent model it references.
PARENT_MODELS = {"user_id": "user_spine", "contract": "contract_bridge"}

# The viewing log covers a single month.
MAX_ACTIVE_DAYS = 31


def _not_null_assertions(model: str, *columns: str) -> list[Assertion]:
    return [Assertion(model, "not_null", column) for column in columns]


def _primary_key_assertions(model: str, column: str) -> list[Assertion]:
    return [Assertion(model, "unique", column), *_not_null_assertions(model, column)]


def _foreign_key_assertions(model: str, column: str) -> list[Assertion]:
    return [
        *_not_null_assertions(model, column),
        Assertion(
            model, "relationships", column, {"parents": ModelRef(PARENT_MODELS[column])}
        ),
    ]


_IS_REPORTED_MONTH = f"report_month IN ({', '.join(map(str, VIEW_TABLES))})"

WAREHOUSE_ASSERTIONS = (
    *_primary_key_assertions("clean_contracts", "contract"),
    *_not_null_assertions("clean_contracts", "user_id"),
    *_primary_key_assertions("clean_search_logs", "event_id"),
    *_not_null_assertions("clean_search_logs", "user_id", "datetime"),
    *_primary_key_assertions("clean_content_logs", "log_id"),
    *_not_null_assertions("clean_content_logs", "contract", "log_date"),
    *_not_null_assertions("stack_monthly_views", "user_id", "report_month"),
    Assertion(
        "stack_monthly_views",
        "expression_is_true",
        "report_month",
        {"expression": _IS_REPORTED_MONTH},
    ),
    *_primary_key_assertions("clean_registrations", "id"),
    *_primary_key_assertions("clean_registrations", "user_id"),
    *_not_null_assertions("clean_keyword_map", "keyword", "category_std"),
    *_primary_key_assertions("user_spine", "user_id"),
    *_primary_key_assertions("contract_bridge", "contract"),
    *_foreign_key_assertions("contract_bridge", "user_id"),
    *_primary_key_assertions("search_facts", "event_id"),
    *_foreign_key_assertions("search_facts", "user_id"),
    *_primary_key_assertions("content_facts", "log_id"),
    *_foreign_key_assertions("content_facts", "contract"),
    *_foreign_key_assertions("view_facts", "user_id"),
    *_primary_key_assertions("keyword_dimension", "keyword"),
    *_primary_key_assertions("customer_360", "user_id"),
    Assertion(
        "customer_360",
        "accepted_values",
        "customer_lifecycle_segment",
        {"values": SEGMENTS},
    ),
    Assertion("content_stats", "unique", "contract"),
    *_foreign_key_assertions("content_stats", "contract"),
    Assertion(
        "content_stats",
        "accepted_range",
        "active_days",
        {"low": 0, "high": MAX_ACTIVE_DAYS},
    ),
    *_foreign_key_assertions("search_taste", "user_id"),
    Assertion(
        "search_taste", "accepted_values", "taste_status", {"values": TASTE_STATUSES}
    ),
)
