import pytest

from tests.support import assert_rows, create_df
from watchmart.cli import main
from watchmart.plans.warehouse import Warehouse
from watchmart.sinks.history_table import HistoryTable
from watchmart.sinks.stored import VersionedTable
from watchmart.streaming.marts import get_result_table


@pytest.fixture
def command(spark):
    return lambda command_line: main(command_line.split(), spark)


def test_refresh_steps_run_as_individual_commands(
    spark, command, raw_root, tmp_path, capsys
):
    bronze_arg = f"--bronze {tmp_path}/bronze"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    assert command(f"ingest-all --raw {raw_root} {bronze_arg}") == 0
    assert command(f"register {bronze_arg} --select raw.log_search --full-refresh") == 0
    assert "raw.log_search: created" in capsys.readouterr().out
    assert command(f"build {bronze_arg} {warehouse_arg} --report-date 2022-08-09") == 0
    assert command(f"check {warehouse_arg}") == 3
    assert (
        command(
            f"update {bronze_arg} --folder {tmp_path}/mart --run 1 --report-date 2022-08-09"
        )
        == 0
    )
    updated_mart = VersionedTable(spark, f"{tmp_path}/mart/customer_360").read()
    for mart in (
        Warehouse(spark, f"{tmp_path}/warehouse").read("customer_360"),
        updated_mart,
    ):
        assert_rows(
            mart.filter("user_id = 'u1'").select("days_since_last_activity"), (10,)
        )


def test_failed_commands_return_nonzero_exit_code(command, raw_root, tmp_path):
    assert (
        command(
            f"ingest views_may --source {raw_root}/views_may --destination {tmp_path}/may"
        )
        == 0
    )
    assert (
        command(
            f"ingest views_may --source {tmp_path}/missing --destination {tmp_path}/may"
        )
        == 1
    )
    assert (
        command(f"ingest-all --raw {tmp_path}/missing --bronze {tmp_path}/bronze") == 1
    )
    assert (
        command(
            f"refresh --raw {tmp_path}/missing --bronze {tmp_path}/bronze --warehouse {tmp_path}/w"
        )
        == 1
    )


def test_stream_processes_available_data_and_stops(spark, command, raw_root, tmp_path):
    assert (
        command(
            f"stream content-stats --source {raw_root}/log_content --folder {tmp_path}/job"
        )
        == 0
    )
    assert_rows(
        get_result_table(spark, f"{tmp_path}/job").read().select("contract", "taste"),
        ("C1", "Phim Truyen"),
    )


def test_jobs_are_listed_and_run_by_name(spark, command, sample_dir, tmp_path, capsys):
    assert command("jobs") == 0
    assert "top_keywords" in capsys.readouterr().out
    assert (
        command(
            f"run top_keywords --data {sample_dir} --set limit=7 --output {tmp_path}/top"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 7
    assert command(f"run top_keywords --data {sample_dir} --set typo=7") == 1


def test_merge_and_snapshot_accept_arbitrary_tables(spark, command, tmp_path):
    for batch_id, rows in enumerate([[(1, "a"), (2, "a")], [(1, "b")]]):
        source = f"{tmp_path}/export-{batch_id}"
        create_df(spark, "id int, plan string", *rows).write.parquet(source)
        assert (
            command(
                f"load merge --source {source} --target {tmp_path}/current --key id"
            )
            == 0
        )
        assert (
            command(
                f"snapshot --source {source} --target {tmp_path}/history --key id --deletes invalidate"
            )
            == 0
        )
    assert command(f"load merge --source {source} --target {tmp_path}/current") == 1
    assert_rows(VersionedTable(spark, f"{tmp_path}/current").read(), (1, "b"), (2, "a"))
    history = HistoryTable(spark, f"{tmp_path}/history").read()
    assert_rows(
        history.selectExpr("id", "plan", "valid_to IS NULL"),
        (1, "a", False),
        (1, "b", True),
        (2, "a", False),
    )


def test_ingest_supports_quoted_line_breaks_option(command, tmp_path, capsys):
    (tmp_path / "may.csv").write_text(
        'user,title,screen,views\nu1,"two\nlines",Home,1\n'
    )
    ingest_command = (
        f"ingest views_may --source {tmp_path}/may.csv --destination {tmp_path}/bronze"
    )
    assert command(f"{ingest_command} --quoted-line-breaks views_may") == 0
    assert "views_may: 1 rows" in capsys.readouterr().out


def test_superseded_lists_old_versions_without_deleting_them(
    spark, command, tmp_path, capsys
):
    for version in (1, 2):
        spark.range(1).write.parquet(f"{tmp_path}/mart/version-00000{version}")
    assert command(f"superseded --folder {tmp_path} --keep 1") == 0
    assert capsys.readouterr().out.split() == [f"file:{tmp_path}/mart/version-000001"]
    assert (tmp_path / "mart/version-000001").exists()
