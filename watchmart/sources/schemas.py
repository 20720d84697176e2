"""Explicit schemas for all inputs, which avoid an extra pass over the files for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
DAY = DateType()
INSTANT = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


CONTRACTS = build_schema(contract=TEXT, user_id=TEXT, mac=TEXT)
REGISTRATIONS = build_schema(_c0=WHOLE, log_user_id=TEXT, created_date=TEXT)
KEYWORD_MAPPING = build_schema(keyword=TEXT, category_std=TEXT)
MONTHLY_VIEWS = build_schema(
    user_id=TEXT, contentname=TEXT, screenname=TEXT, totalview=WHOLE
)

# Schema of one viewing log line. JSON field names are case-sensitive.
CONTENT_RECORD = build_schema(
    _id=TEXT,
    _source=build_schema(Contract=TEXT, Mac=TEXT, AppName=TEXT, TotalDuration=WHOLE),
)

SEARCH_EVENT = build_schema(
    eventid=TEXT,
    datetime=TEXT,
    user_id=TEXT,
    keyword=TEXT,
    category=TEXT,
    proxy_isp=TEXT,
    platform=TEXT,
    networktype=TEXT,
    action=TEXT,
    userplansmap=ArrayType(TEXT),
)

# View report table names, keyed by month number.
VIEW_TABLES = {4: "views_april", 5: "views_may", 6: "views_june"}

# Schemas of the Parquet tables in the data directory.
TABLES = {
    "user_contracts": CONTRACTS,
    "user_registrations": REGISTRATIONS,
    "keyword_mapping": KEYWORD_MAPPING,
    **dict.fromkeys(VIEW_TABLES.values(), MONTHLY_VIEWS),
    "log_search": build_schema(SEARCH_EVENT, folder_date=DAY),
    "log_content": build_schema(
        _id=TEXT,
        _source=build_schema(
            contract=TEXT, mac=TEXT, appname=TEXT, totalduration=WHOLE
        ),
        file_name=TEXT,
    ),
    "content_lines": build_schema(line_id=WHOLE, file_name=TEXT, line=TEXT),
    "contract_exports": build_schema(
        CONTRACTS, plan_name=TEXT, updated_at=INSTANT, exported_at=INSTANT
    ),
    "app_sessions": build_schema(
        session_id=WHOLE,
        user_id=TEXT,
        platform=TEXT,
        started_at=INSTANT,
        ended_at=INSTANT,
        received_at=INSTANT,
        landing_url=TEXT,
        client_lat=REAL,
        client_lon=REAL,
        edge_lat=REAL,
        edge_lon=REAL,
        props=TEXT,
    ),
}
