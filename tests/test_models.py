"""Test the models against a small dataset with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, rand

from tests.support import assert_rows, assert_df_equal, create_df, collect_rows, table
from watchmart.models import content, staging
from watchmart.models.activity import loyalty_metrics
from watchmart.models.customers import Rollups, customer_360
from watchmart.models.staging import Staging
from watchmart.settings import ReportSettings


def day(month, day_of_month):
    return date(2022, month, day_of_month)


@pytest.fixture(scope="module")
def service(spark):
    content_schema = "_id string, log_date date, contract string, app_name string, total_duration bigint"
    bronze = {
        "user_contracts": table(
            spark,
            "user_contracts",
            *(
                ("C1", "u1", "AA"),
                ("C1", "u1", "BB"),
                ("C2", "u1", "A0"),
                ("C4", "u3", "11"),
            ),
            *(
                ("C3", " u2 ", "FF"),
                ("C3", " u2 ", "NULL"),
                ("C5", "u9", "10"),
                ("C5", "NULL", "20"),
            ),
        ),
        "user_registrations": table(
            spark,
            "user_registrations",
            (0, "u1", "2021-03-01"),
            (1, "u1", "2021-01-01"),
            (2, "u5", "2022-01-01"),
        ),
        "log_content": create_df(
            spark,
            content_schema,
            ("a", day(4, 1), "C2", "VOD", 999),
            ("a", day(4, 2), "C2", "VOD", 100),
            ("b", day(4, 2), "C2", "CHANNEL", 100),
            ("c", day(4, 3), "C2", "APP", 500),
            ("d", day(4, 4), "C1", "SPORT", 900),
            ("e", day(4, 5), "C4", "RELAX", 0),
            ("f", day(4, 5), "0", "VOD", 50),
        ).withColumn("mac_address", lit("00")),
        "keyword_mapping": table(
            spark,
            "keyword_mapping",
            ("zorba", "Anime"),
            ("Zorba ", "Action"),
            ("tango", "Music"),
        ),
        "log_search": table(
            spark,
            "log_search",
            ("s1", "2022-06-10 10:00:00.123456", "u1", "zorba"),
            ("s2", "2022-06-10 11:00:00.000", "u1", "tango"),
            ("s3", "2022-07-25 09:00:00.000", "u1", "ZORBA"),
            ("s4", "2022-06-01 00:00:00.000", "u4", "xx"),
            ("s5", "2022-07-30 08:00:00.000", "u4", "yy"),
            ("s6", "2022-07-30 08:00:00.000", "u6", "xx"),
            ("s6", "bad", "u6", "xx"),
            ("s7", "2022-06-15 08:00:00.000", "u3", "tango"),
            *(
                (f"daily{number}", f"2022-07-{number:02d}", "u7", "tango")
                for number in range(1, 11)
            ),
        ),
        "views_april": table(spark, "views_april", ("u1", "film", None, 3)),
        "views_may": table(
            spark, "views_may", ("u1", "film", None, 4), ("NULL", "film", None, 1)
        ),
        "views_june": table(spark, "views_june", ("u8", None, None, 9)),
    }
    return Rollups.of(Staging(bronze.get)).materialized()


@pytest.fixture(scope="module")
def mart(service):
    return customer_360(service).cache()


def test_content_mart_breaks_ties_and_excludes_unknown_apps(service):
    assert_rows(
        content.content_stats(service.content_months),
        ("C1", 1, 0, 0, 900, 0, 0, "The Thao", "The Thao"),
        ("C2", 1, 100, 100, 0, 0, 0, "Truyen Hinh", "Phim Truyen-Truyen Hinh"),
        ("C4", 1, 0, 0, 0, 0, 0, "None", ""),
    )


def test_mart_drops_user_with_invalid_latest_record_and_includes_null_user(mart):
    assert_rows(
        mart.select("user_id"),
        *((user,) for user in ("u1", "u2", "u3", "u4", "u5", "u7", "u8", None)),
    )


def test_content_columns_use_max_contract_but_mac_address_may_come_from_another(mart):
    columns = (
        "user_id",
        "contract",
        "mac_address",
        "total_contracts",
        "primary_content_category",
    )
    assert_rows(
        mart.filter("is_subscriber").select(*columns),
        ("u1", "C2", "BB", 2, "Truyen Hinh"),
        ("u2", "C3", None, 1, None),
        ("u3", "C4", "11", 1, "None"),
    )


def test_taste_statuses(mart):
    assert_rows(
        mart.select(
            "user_id", "latest_search_keyword", "latest_search_category", "taste_status"
        ).dropna(thresh=2),
        ("u1", "ZORBA", "Anime", "Changed"),
        ("u3", None, None, "Churned"),
        ("u4", "yy", "Other", "Unchanged"),
        ("u7", "tango", "Music", "New"),
    )


def test_lifecycle_segment_thresholds(mart):
    assert_rows(
        mart.select(
            "user_id",
            "days_since_last_activity",
            "total_active_days_count",
            "customer_lifecycle_segment",
        ),
        ("u1", 7, 7, "VVIP - Active"),
        ("u2", 999, 0, "Subscriber - Healthy"),
        ("u3", 47, 2, "Subscriber - At Risk"),
        ("u4", 2, 2, "Active Guest"),
        ("u7", 22, 10, "Loyal Guest"),
        *((user, 999, 0, "Casual Guest") for user in ("u5", "u8", None)),
    )


def test_tenure_starts_at_earliest_registration(service):
    metrics_df = loyalty_metrics(service.timeline()).filter("user_id = 'u1'")
    assert_rows(metrics_df, ("u1", day(4, 1), day(7, 25), 7, "2021-01-01", 7, 570))


def test_custom_report_settings_are_applied_and_validated(service):
    settings = ReportSettings(
        report_date=day(6, 20),
        earlier_month=day(5, 1),
        later_month=day(6, 1),
        loyal_days=2,
    )
    df = customer_360(service, settings).filter("user_id IN ('u3', 'u4')")
    assert_rows(
        df.select(
            "latest_search_keyword",
            "taste_status",
            "days_since_last_activity",
            "customer_lifecycle_segment",
        ),
        ("tango", "New", 5, "VVIP - Active"),
        ("xx", "New", -40, "Loyal Guest"),
    )
    with pytest.raises(ValueError):
        ReportSettings(earlier_month=day(8, 1))


def test_duration_is_null_only_if_no_other_content_was_watched(spark):
    schema = (
        "contract string, log_date date, total_duration bigint, content_type string"
    )
    null_duration_rows = [(contract, None, None, "The Thao") for contract in "ab"]
    df = create_df(spark, schema, *null_duration_rows, ("b", day(4, 1), 1, "Giai Tri"))
    stats_df = content.content_stats(content.content_months(df))
    assert_rows(
        stats_df.select("contract", "active_days", "duration_the_thao"),
        ("a", 0, None),
        ("b", 1, 0),
    )


@pytest.mark.parametrize("model", ["contracts", "registrations", "searches", "content"])
def test_cleaning_ignores_row_order_and_duplicates(spark, awkward_dir, model):
    base = Staging.of_folder(spark, awkward_dir)
    shuffled = Staging(
        lambda name: base.bronze(name)
        .union(base.bronze(name))
        .orderBy(rand(1))
        .repartition(5)
    )
    assert_df_equal(getattr(shuffled, model)(), getattr(base, model)())


def test_pruning_trailing_columns_preserves_results(spark, awkward_dir):
    staged = Staging.of_folder(spark, awkward_dir)
    for read, columns in (
        (staged.searches, staging.SEARCH_COLUMNS),
        (staged.content, staging.CONTENT_COLUMNS),
    ):
        full_rows = collect_rows(read())
        for num_columns in (3, 4, 5):
            assert_rows(
                read(through=list(columns)[num_columns - 1]),
                *(row[:num_columns] for row in full_rows),
            )
