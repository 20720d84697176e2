"""Deduplicate, clean and validate the bronze tables.

The logs can deliver a record more than once, sometimes with changes. Versions are ranked on their raw values
first, and only the latest is cleaned and validated. A correction that makes a record invalid therefore
removes it; there is no fallback to an older version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from watchmart.functions.casts import parse_timestamp
from watchmart.functions.keys import surrogate_key
from watchmart.functions.text import MISSING_ID_TEXTS, clean_id
from watchmart.operators.ranking import latest_versions
from watchmart.operators.reshape import compute_once, normalize_ids
from watchmart.operators.unions import union_by_name
from watchmart.sources.schemas import VIEW_TABLES
from watchmart.sources.tables import read_as_bronze

# Cleaned column name to bronze column name, for each log. Order matters: the record id comes first, then the
# other columns in the order used to rank versions during deduplication.
SEARCH_COLUMNS = {
    "event_id": "eventid",
    "datetime": "datetime",
    "user_id": "user_id",
    "keyword": "keyword",
    "category": "category",
    "proxy_isp": "proxy_isp",
    "platform": "platform",
    "network_type": "networktype",
    "action": "action",
    "user_plans_map": "userplansmap",
}
CONTENT_COLUMNS = {
    "log_id": "_id",
    "log_date": "log_date",
    "contract": "contract",
    "mac_address": "mac_address",
    "app_name": "app_name",
    "total_duration": "total_duration",
}

# Devices that are not signed in report contract 0.
MISSING_CONTRACT_VALUES = (*MISSING_ID_TEXTS, "0")

# Search timestamps are truncated to milliseconds, the length of "yyyy-MM-dd HH:mm:ss.SSS".
SEARCH_TIME_LENGTH = 23


def clean_contracts(raw: DataFrame) -> DataFrame:
    """Deduplicate to one owner and one device per raw contract, keeping the row with the maximum MAC address."""
    deduplicated = latest_versions(raw.select("contract", "mac", "user_id")).select(
        "contract", "user_id", "mac"
    )
    return normalize_ids(deduplicated, deduplicated.columns).filter(
        "contract IS NOT NULL AND user_id IS NOT NULL"
    )


def clean_registrations(raw: DataFrame) -> DataFrame:
    """Return one row per user with the earliest sign-up date, compared as a string because its format varies."""
    with_user_id = raw.filter("log_user_id IS NOT NULL")
    users = with_user_id.groupBy(clean_id("log_user_id").alias("user_id")).agg(
        F.min("created_date").alias("created_date")
    )
    return users.select(surrogate_key("user_id").alias("id"), "user_id", "created_date")


def clean_month_views(raw: DataFrame) -> DataFrame:
    """Clean the user ids in one month's view report. It has no primary key, so duplicate rows are kept."""
    return raw.filter("user_id IS NOT NULL").select(
        clean_id("user_id").alias("user_id"),
        col("contentname").alias("content_name"),
        col("screenname").alias("screen_name"),
        col("totalview").alias("total_view"),
    )


def stack_monthly_views(reports: Mapping[int, DataFrame]) -> DataFrame:
    """Clean and union the monthly view reports, tagging each row with `report_month`."""
    return union_by_name(
        clean_month_views(raw).withColumn("report_month", lit(month).cast("long"))
        for month, raw in reports.items()
    )


def search_time(raw: str = "datetime") -> Column:
    """Parse a search timestamp, returning null if it is malformed."""
    return parse_timestamp(substring(raw, 1, SEARCH_TIME_LENGTH))


def search_versions(raw: DataFrame, through: str = "user_plans_map") -> DataFrame:
    """Return all delivered versions of each search. Searches with a null id count as versions of one event."""
    return _select_through(raw, SEARCH_COLUMNS, through)


def to_valid_searches(deduplicated: DataFrame) -> DataFrame:
    """Parse the timestamp, clean the user id, and drop searches where either is null."""
    cleaned = compute_once(
        deduplicated, {"datetime": search_time(), "user_id": clean_id("user_id")}
    )
    return cleaned.filter("datetime IS NOT NULL AND user_id IS NOT NULL")


def clean_search_logs(raw: DataFrame, through: str = "user_plans_map") -> DataFrame:
    """Return the latest version of each search, if it has a valid timestamp and user."""
    return to_valid_searches(latest_versions(search_versions(raw, through)))


def content_versions(raw: DataFrame, through: str = "total_duration") -> DataFrame:
    """Return all delivered versions of each viewing record that has an id."""
    return _select_through(raw, CONTENT_COLUMNS, through).filter("log_id IS NOT NULL")


def to_valid_content(deduplicated: DataFrame) -> DataFrame:
    """Clean the contract and MAC address, and drop records without a contract."""
    cleaned = compute_once(
        deduplicated, {"contract": clean_id("contract", MISSING_CONTRACT_VALUES)}
    )
    return normalize_ids(
        cleaned.filter("contract IS NOT NULL"),
        {"mac_address"}.intersection(deduplicated.columns),
    )


def clean_content_logs(raw: DataFrame, through: str = "total_duration") -> DataFrame:
    """Return the latest version of each viewing record, if it has a contract."""
    return to_valid_content(latest_versions(content_versions(raw, through)))


@dataclass(frozen=True)
class Staging:
    """Provides cleaned bronze tables, given a reader function from table name to DataFrame.

    `through` names the last log column that the caller needs. Later columns only break ties between versions
    that match on all earlier ones, so pruning them does not change the result.
    """

    bronze: Callable[[str], DataFrame]

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> Staging:
        return cls(partial(read_as_bronze, spark, data_dir))

    def contracts(self) -> DataFrame:
        return clean_contracts(self.bronze("user_contracts"))

    def registrations(self) -> DataFrame:
        return clean_registrations(self.bronze("user_registrations"))

    def keyword_map(self) -> DataFrame:
        return self.bronze("keyword_mapping").select("keyword", "category_std")

    def views(self) -> DataFrame:
        return stack_monthly_views(
            {month: self.bronze(table) for month, table in VIEW_TABLES.items()}
        )

    def searches(self, through: str = "user_plans_map") -> DataFrame:
        return clean_search_logs(self.bronze("log_search"), through)

    def content(self, through: str = "total_duration") -> DataFrame:
        return clean_content_logs(self.bronze("log_content"), through)


def _select_through(
    raw: DataFrame, column_map: Mapping[str, str], last_column: str
) -> DataFrame:
    names = list(column_map)
    return raw.select(
        *(
            col(column_map[name]).alias(name)
            for name in names[: names.index(last_column) + 1]
        )
    )
