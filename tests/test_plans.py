from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_rows,
    assert_df_equal,
    failing,
    create_df,
    collect_rows,
    table,
)
from watchmart.models import customers
from watchmart.models.staging import Staging
from watchmart.plans.customer_updates import REGISTERS, IncrementalCustomerMart
from watchmart.plans.refresh import IngestionError, refresh_all
from watchmart.plans.warehouse import LAYERS, Warehouse
from watchmart.settings import ReportSettings
from watchmart.sinks.stored import VersionedTable
from watchmart.sources.ingest import INGESTION_JOBS
from watchmart.sources.tables import read_as_bronze


def test_refresh_publishes_despite_failed_assertions_and_keeps_data_after_failed_rebuild(
    spark, raw_root, tmp_path, monkeypatch
):
    def run_refresh():
        return refresh_all(
            spark,
            str(raw_root),
            f"{tmp_path}/bronze",
            f"{tmp_path}/warehouse",
            store_failures=True,
        )

    def read_published_mart():
        return spark.table("marts.customer_360").select(
            "user_id", "taste_status", "customer_lifecycle_segment"
        )

    expected_rows = (
        ("u1", "Changed", "VVIP - Active"),
        ("u2", None, "Casual Guest"),
        (None, None, "Casual Guest"),
    )
    assert ("user_spine", "not_null", "user_id", 1, True, True) in collect_rows(
        run_refresh().quality
    )
    assert_rows(read_published_mart(), *expected_rows)
    assert (
        VersionedTable(
            spark, f"{tmp_path}/warehouse/quality/failures/user_spine.user_id.not_null"
        )
        .read()
        .count()
        == 1
    )
    for layer, table_type in {
        "staging": "VIEW",
        "intermediate": "VIEW",
        "marts": "EXTERNAL",
    }.items():
        assert {
            spark.catalog.getTable(f"{layer}.{model}").tableType
            for model in LAYERS[layer]
        } == {table_type}
    assert_rows(
        spark.newSession().table("staging.clean_may"), ("u2", "Đêm", None, None)
    )

    (raw_root / "views_june/late.csv").write_text(
        "user,title,screen,views\nu3,Film,Home,1\n"
    )
    with monkeypatch.context() as patch:
        patch.setattr(customers, "customer_360", lambda *_args: failing(spark.range(1)))
        with pytest.raises(Exception, match="planted failure"):
            run_refresh()
    assert_rows(read_published_mart(), *expected_rows)
    assert spark.table("staging.clean_june").isEmpty()
    assert Warehouse(spark, f"{tmp_path}/warehouse").read("clean_june").isEmpty()
    run_refresh()
    assert_rows(read_published_mart(), *expected_rows, ("u3", None, "Casual Guest"))


def test_partial_ingestion_failure_prevents_warehouse_build(spark, raw_root, tmp_path):
    overrides = {"log_search": {"source": f"{tmp_path}/missing"}}
    with pytest.raises(IngestionError, match="log_search"):
        refresh_all(
            spark,
            str(raw_root),
            f"{tmp_path}/bronze",
            f"{tmp_path}/warehouse",
            ingest_overrides=overrides,
        )
    assert not (tmp_path / "warehouse").exists()


def test_incremental_updates_match_full_rebuild_for_every_source(
    spark, awkward_dir, tmp_path
):
    bronze = {name: read_as_bronze(spark, awkward_dir, name) for name in INGESTION_JOBS}

    def apply_and_verify(run_id, batch, settings=ReportSettings()):
        mart_df = IncrementalCustomerMart(spark, str(tmp_path), settings).apply(
            run_id, batch
        )
        rollups = customers.Rollups.of(Staging(bronze.get)).materialized()
        assert_df_equal(
            mart_df.drop("change_kind"), customers.customer_360(rollups, settings)
        )
        return dict(collect_rows(mart_df.groupBy("change_kind").count()))

    IncrementalCustomerMart(spark, str(tmp_path)).apply(1, bronze)
    assert apply_and_verify(1, bronze).keys() == {"unchanged"}

    content_df = bronze["log_content"]
    searches_df = bronze["log_search"]
    batches = [
        {
            "log_content": content_df.filter("contract = 'c1'").selectExpr(
                "_id",
                "DATE '2022-08-01' AS log_date",
                "'c2' AS contract",
                *content_df.columns[3:],
            ),
            "log_search": searches_df.filter("user_id = 'u1'").withColumn(
                "datetime", lit("withdrawn")
            ),
            "views_may": table(
                spark, "views_may", ("newcomer", "Film"), ("NULL", "Film")
            ),
        },
        {
            "user_contracts": bronze["user_contracts"].filter("contract < 'c3'"),
            "user_registrations": bronze["user_registrations"].filter("_c0 <> 7"),
        },
        {
            "keyword_mapping": create_df(
                spark, "keyword string, category_std string", ("zorba", "Relabelled")
            )
        },
    ]
    for run_id, batch in enumerate(batches, start=2):
        bronze |= {
            name: df if name in REGISTERS else bronze[name].union(df)
            for name, df in batch.items()
        }
        assert {"updated", "unchanged"} <= apply_and_verify(run_id, batch).keys()
    assert apply_and_verify(4, batches[-1]).keys() == {"unchanged"}
    assert "updated" in apply_and_verify(
        5, {}, ReportSettings(report_date=date(2022, 9, 1))
    )


def test_failed_update_must_be_retried_before_next_run(spark, awkward_dir, tmp_path):
    mart = IncrementalCustomerMart(spark, str(tmp_path))
    views_df = table(spark, "views_june", ("newcomer", "Film", "Home", 3))
    with pytest.raises(ValueError, match="first run also needs"):
        mart.apply(1, {"views_june": views_df})
    user_count = mart.apply(
        1, {name: read_as_bronze(spark, awkward_dir, name) for name in INGESTION_JOBS}
    ).count()

    searches_df = table(
        spark, "log_search", ("new event", "2022-07-31", "newcomer", "tango")
    )
    with pytest.raises(Exception, match="planted failure"):
        mart.apply(2, {"views_june": views_df, "log_search": failing(searches_df)})
    assert mart.mart.read().count() == user_count
    for run_id, expected_error in {1: "too late", 3: "has to be repeated"}.items():
        with pytest.raises(ValueError, match=expected_error):
            mart.apply(run_id, {})
    changed_df = mart.apply(
        2, {"views_june": views_df, "log_search": searches_df}
    ).filter("change_kind <> 'unchanged'")
    assert_rows(
        changed_df.select("user_id", "viewership_total_views", "taste_status"),
        ("newcomer", 3, "New"),
    )
