import hashlib
import math
from calendar import MONDAY
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    TimestampType,
    VariantType,
)

from tests.support import create_df, collect_rows
from watchmart.functions import casts, day_masks, numeric, periods, text, urls
from watchmart.functions.columns import equals, quote_sql_string
from watchmart.functions.keys import NULL_PLACEHOLDER, surrogate_key


@pytest.fixture
def check(spark):
    """Assert a column expression's result for each `(*inputs, expected)` case, with inputs matching `schema`."""

    def assert_expression(schema, expression, *cases):
        inputs = create_df(spark, schema, *(case[:-1] for case in cases))
        assert collect_rows(inputs.withColumn("result", expression)) == list(cases)

    return assert_expression


def test_clean_id_trims_unicode_whitespace_and_matches_null_case_sensitively(check):
    padded = "\t\xa0a b\N{IDEOGRAPHIC SPACE}\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = (
        (padded, "a b"),
        (" NULL ", None),
        ("null", "null"),
        (" ", ""),
        (None, None),
        (zero_width, zero_width),
    )
    check("x string", text.clean_id("x"), *cases)
    check("x bigint", text.clean_id("x", ["0"]), (0, None), (10, "10"))


def test_normalize_keyword_lowercases_trims_and_preserves_accents(check):
    check(
        "x string",
        text.normalize_keyword("x"),
        (" ĐÊM  Dài\xa0", "đêm  dài"),
        (None, None),
    )


def test_null_placeholders_are_matched_without_trimming(check):
    check(
        "x string",
        text.spelled_null_to_null("x"),
        ("nUlL", None),
        (" null", " null"),
        ("", ""),
    )
    check("x string", text.empty_to_null("x"), ("", None), (" ", " "))


def test_split_part_treats_delimiter_as_literal(check):
    check(
        "x string",
        text.split_part("x", "|.", 2),
        ("a|.b|.c", "b"),
        ("a|.", ""),
        ("a|b", None),
        (None, None),
    )
    check("x string", text.split_part("x", "|.", -2), ("a|.b|.c", "b"), ("a", None))
    with pytest.raises(ValueError):
        text.split_part("x", ":", 0)


def test_slugify():
    assert [text.slugify(label) for label in ("Set - Top Box", "it's", "4K")] == [
        "set_top_box",
        "its",
        "_4k",
    ]


def test_quote_sql_string_escapes_quotes_and_backslashes(check):
    check("x int", expr(quote_sql_string("it's a \\n")), (1, "it's a \\n"))


def test_surrogate_key_distinguishes_null_from_empty_by_default(check):
    def md5(value):
        return hashlib.md5(value.encode()).hexdigest()

    schema = "a string, b bigint"
    check(
        schema,
        surrogate_key("a", "b"),
        ("ơ", 4, md5("ơ-4")),
        (None, 4, md5(f"{NULL_PLACEHOLDER}-4")),
    )
    check(
        schema,
        surrogate_key("a", "b", nulls_as_empty=True),
        ("", 4, md5("-4")),
        (None, 4, md5("-4")),
    )


def test_equals_supports_null_safe_comparison(check):
    check("a int, b int", equals("a", "b"), (None, None, None), (1, 1, True))
    check(
        "a int, b int",
        equals("a", "b", null_safe=True),
        (None, None, True),
        (1, None, False),
    )


def test_parse_timestamp_defaults_to_utc(check):
    invalid_values = (
        "2022",
        "18:59:58",
        "2022-06-31",
        "2022-06-01 10:00",
        "2022-06-01\n",
        "0000-01-01",
        "",
        None,
    )
    check(
        "x string",
        casts.parse_timestamp("x"),
        ("2022-6-1 8:3:5.25", datetime(2022, 6, 1, 8, 3, 5, 250_000)),
        ("2022-07-01T03:00:00+07", datetime(2022, 6, 30, 20)),
        ("2022-03-13 02:30:00", datetime(2022, 3, 13, 2, 30)),
        ("2022-07-01", datetime(2022, 7, 1)),
        *((value, None) for value in invalid_values),
    )


def test_parse_date_from_filename_uses_only_first_eight_digits(check):
    invalid_names = (
        "recovered.json",
        "20220431.json",
        "2022040.json",
        "99999999_20220401.json",
        "00000101_20220401.json",
    )
    valid_cases = ("resend_20220404_0230.json", date(2022, 4, 4)), (
        "202204051.json",
        date(2022, 4, 5),
    )
    check(
        "x string",
        casts.parse_date_from_filename("x"),
        *valid_cases,
        *((name, None) for name in invalid_names),
    )


def test_safe_cast_accepts_one_format_per_type(check):
    check(
        "x string",
        casts.safe_cast("x", LongType()),
        ("+07", 7),
        (" 7", None),
        ("7.0", None),
        ("9" * 20, None),
    )
    check(
        "x string",
        casts.safe_cast("x", BooleanType()),
        ("tRUE", True),
        ("yes", None),
        ("0", None),
    )
    check(
        "x string",
        casts.safe_cast("x", DateType()),
        ("2022-02-28", date(2022, 2, 28)),
        ("2022-2-28", None),
    )
    check(
        "x string",
        casts.safe_cast("x", TimestampType()),
        ("2022-02-28", datetime(2022, 2, 28)),
        ("now", None),
    )
    check("x string", casts.safe_cast("x", DoubleType()), ("1.5", 1.5), ("fast", None))
    check(
        "x string",
        to_json(casts.safe_cast("x", VariantType())),
        ('{"a": 1}', '{"a":1}'),
        ("{", None),
    )
    check(
        "x array<string>",
        casts.safe_cast("x", ArrayType(LongType())),
        (("1", "?"), (1, None)),
        ((), ()),
    )


def test_strict_cast_error_includes_invalid_value(check):
    cast_expr = casts.strict_cast("x", ArrayType(LongType()))
    check("x array<string>", cast_expr, (("1", None), (1, None)), (None, None))
    with pytest.raises(Exception, match="not a valid bigint: auto"):
        check("x array<string>", cast_expr, (("1", "auto"), None))


@pytest.mark.parametrize(
    "part", ["second", "minute", "hour", "day", "week", "month", "quarter", "year"]
)
def test_year_rollover_counts_one_boundary_for_every_date_part(check, part):
    saturday = datetime(2022, 12, 31, 23, 59, 59, 900_000)
    sunday = datetime(2023, 1, 1)
    cases = (
        (saturday, sunday, 1),
        (sunday, saturday, -1),
        (sunday, sunday, 0),
        (None, sunday, None),
    )
    check(
        "a timestamp, b timestamp",
        periods.count_period_boundaries("a", "b", part),
        *cases,
    )


def test_periods_support_pre_epoch_dates_and_monday_week_start(check):
    wednesday = datetime(1969, 12, 31, 23, 59, 59)
    check(
        "x timestamp",
        periods.period_start("x", "week"),
        (wednesday, datetime(1969, 12, 28)),
    )
    check(
        "x timestamp",
        periods.period_start("x", "week", MONDAY),
        (wednesday, datetime(1969, 12, 29)),
    )
    check(
        "x timestamp",
        periods.period_start("x", "quarter"),
        (wednesday, datetime(1969, 10, 1)),
    )
    check(
        "x timestamp",
        periods.period_last_day("x", "week"),
        (wednesday, date(1970, 1, 3)),
    )
    with pytest.raises(ValueError, match="fortnight"):
        periods.period_start("x", "fortnight")


def test_add_periods_clamps_to_month_end_and_ignores_dst(check):
    check(
        "x timestamp",
        periods.add_periods("x", "month", 1),
        (datetime(2024, 1, 31, 1), datetime(2024, 2, 29, 1)),
    )
    check(
        "x timestamp",
        periods.add_periods("x", "day", -1),
        (datetime(2022, 3, 13, 12), datetime(2022, 3, 12, 12)),
    )


def test_day_masks_encode_first_and_last_day_of_month(check):
    july = date(2022, 7, 1)
    first_last_mask = 2**30 + 1
    schema = "month date, mask bigint"
    check(
        "day date",
        day_masks.to_day_mask("day"),
        (july, 1),
        (date(2022, 7, 31), 2**30),
        (None, 0),
    )
    check(
        schema,
        day_masks.first_day("month", "mask"),
        (july, first_last_mask, july),
        (july, 12, date(2022, 7, 3)),
    )
    check(
        schema,
        day_masks.last_day("month", "mask"),
        (july, first_last_mask, date(2022, 7, 31)),
        (july, 0, None),
    )
    before_cutoff = day_masks.days_before("month", "mask", date(2022, 7, 31))
    check(
        schema,
        before_cutoff,
        (july, first_last_mask, 1),
        (date(2022, 5, 1), first_last_mask, first_last_mask),
        (date(2022, 8, 1), 1, 0),
    )


def test_safe_arithmetic_treats_null_as_zero(check):
    check(
        "a int, b int, c int",
        numeric.safe_add("a", "b", "c"),
        (1, None, 2, 3),
        (None, None, None, 0),
    )
    check("a int, b int, c int", numeric.safe_subtract("a", "b", "c"), (None, 1, 2, -3))


def test_great_circle_distance(spark):
    point_pairs = (
        (10, 20, 10, 20),
        (0, 179.5, 0, -179.5),
        (33.3, 10, -33.3, -170),
        (None, 0, 0, 0),
        (0, math.inf, 0, 0),
    )
    coordinates = create_df(
        spark, "a double, b double, c double, d double", *point_pairs
    )
    distances = [
        row[0]
        for row in collect_rows(
            coordinates.select(numeric.great_circle_distance(*"abcd", "km"))
        )
    ]
    half_circumference_km = math.pi * 3961 * 1.60934
    assert distances[:3] == pytest.approx(
        [0, half_circumference_km / 180, half_circumference_km]
    )
    assert distances[3:] == [None, None]
    with pytest.raises(ValueError, match="furlong"):
        numeric.great_circle_distance(*"abcd", "furlong")


def test_extracts_url_host_path_and_parameter(check):
    full_url, host, query_url = (
        "https://example.com:80/a/b#top?id=1&uid=2",
        "example.com",
        "example.com?uid=2&id=",
    )
    app_url = "android-app://com.example/x"
    check(
        "x string",
        urls.url_host("x"),
        (full_url, "example.com:80"),
        (query_url, host),
        (app_url, "com.example"),
        (None, None),
    )
    check(
        "x string",
        urls.url_path("x"),
        (full_url, "a/b#top"),
        (host, None),
        (query_url, ""),
    )
    check(
        "x string",
        urls.url_parameter("x", "id"),
        (full_url, "1"),
        (host, None),
        (query_url, None),
    )
