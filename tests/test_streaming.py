import json
from datetime import date, datetime

import pytest

from tests.raw_files import write_searches
from tests.support import assert_rows, get_data_file_mtimes, table
from watchmart.session import configured
from watchmart.sources.content_files import flatten_records, parse_lines, read_lines
from watchmart.sources.schemas import SEARCH_EVENT
from watchmart.streaming import marts
from watchmart.streaming.files import (
    append_content_lines,
    start_append_stream,
    read_file_stream,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def write_records(path, *records):
    fields = "Contract", "AppName", "TotalDuration"
    lines = [
        {"_id": record_id, "_source": dict(zip(fields, values))}
        for record_id, *values in records
    ]
    path.write_text("\n".join(map(json.dumps, lines)))


def test_lines_are_ingested_exactly_once_across_restarts(spark, inbox, folder):
    def run_stream():
        lines_df = read_lines(spark.readStream, str(inbox))
        append_content_lines(
            lines_df, f"{folder}/bronze", f"{folder}/checkpoint"
        ).awaitTermination()
        return spark.read.parquet(f"{folder}/bronze")

    write_records(inbox / "20220503.json", ("a", ""), ("a", ""))
    run_stream()
    (inbox / "recovered.json").write_text("\na made-up line that is not JSON\n")
    run_stream()
    bronze_df = run_stream().dropna(
        subset=["ingested_at", "source_file", "source_modified_at"]
    )
    daily_row = ("20220503.json", "a", date(2022, 5, 3), None)
    malformed_row = ("recovered.json", None, None, None)
    assert_rows(
        bronze_df.select("file_name", "_id", "log_date", "contract"),
        daily_row,
        daily_row,
        malformed_row,
    )


def test_lost_checkpoint_does_not_overwrite_existing_batches(spark, inbox, folder):
    def run_stream(checkpoint):
        stream_df = read_file_stream(spark, str(inbox), SEARCH_EVENT)
        start_append_stream(
            stream_df, f"{folder}/bronze", f"{folder}/{checkpoint}"
        ).awaitTermination()

    for name in "ab":
        write_searches(inbox / name, (name,))
        run_stream("checkpoint")
    with pytest.raises(Exception, match="ahead of the checkpoint"):
        run_stream("new-checkpoint")
    assert_rows(
        spark.read.parquet(f"{folder}/bronze").select("eventid", "batch"),
        ("a", 0),
        ("b", 1),
    )


def test_running_stream_picks_up_new_files(spark, inbox, folder):
    stream_df = read_file_stream(spark, str(inbox), SEARCH_EVENT)
    query = start_append_stream(
        stream_df, f"{folder}/bronze", f"{folder}/checkpoint", "100 milliseconds"
    )
    try:
        for name in "ab":
            write_searches(inbox / f".{name}", (name,))
            (inbox / f".{name}").rename(inbox / name)
            query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        spark.read.parquet(f"{folder}/bronze").select("eventid", "source_row_number"),
        ("a", 1),
        ("b", 1),
    )


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, inbox, folder, broadcast_limit
):
    line_counts = {"long.json": 300, "short.json": 3}
    for name, count in line_counts.items():
        (inbox / name).write_text(
            "\n" + "".join(f'{{"_id":{number}}}\n' for number in range(2, count + 1))
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with configured(spark, settings | {"spark.sql.files.openCostInBytes": "1"}):
        lines_df = read_lines(spark.readStream, str(inbox))
        append_content_lines(
            lines_df, f"{folder}/bronze", f"{folder}/checkpoint"
        ).awaitTermination()
    expected = [
        (name, str(number), number)
        for name, count in line_counts.items()
        for number in range(2, count + 1)
    ]
    assert_rows(
        spark.read.parquet(f"{folder}/bronze").select(
            "file_name", "_id", "source_row_number"
        ),
        *expected,
    )


@pytest.mark.parametrize("step", ["add_balances", "content_stats_of"])
def test_content_mart_retracts_superseded_records_after_crash(
    spark, inbox, folder, monkeypatch, step
):
    def run_stream():
        records_df = flatten_records(
            parse_lines(read_lines(spark.readStream, str(inbox)))
        )
        marts.maintain_content_stats(records_df, folder).awaitTermination()
        return (
            marts.get_result_table(spark, folder)
            .read()
            .select("contract", "active_days", "duration_the_thao")
        )

    kept_contract_records = ("b", "kept", "SPORT", 7), ("c", "kept", "SPORT", None)
    initial_records = (
        ("a", "moved", "SPORT", 5),
        *kept_contract_records,
        ("d", "idle", "SPORT", 1),
    )
    write_records(inbox / "20220402.json", *initial_records)
    assert_rows(run_stream(), ("moved", 1, 5), ("kept", 1, 7), ("idle", 1, 1))

    write_records(
        inbox / "20220403.json", ("a", "heir", "SPORT", 6), ("b", "0", "SPORT", 7)
    )
    write_records(inbox / "20220401.json", ("d", "loser", "SPORT", 9))
    with monkeypatch.context() as patch:
        patch.setattr(marts, step, lambda *_args: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run_stream()
    assert_rows(run_stream(), ("heir", 1, 6), ("kept", 1, None), ("idle", 1, 1))


def test_late_update_moves_search_to_another_user_and_month(spark, inbox, folder):
    def run_stream(name, *searches):
        write_searches(inbox / name, *searches)
        mapping_df = table(spark, "keyword_mapping", ("Tango", "Music"))
        marts.maintain_top_searches(
            read_file_stream(spark, str(inbox), SEARCH_EVENT), mapping_df, folder
        ).awaitTermination()
        return marts.get_top_search_table(spark, folder).read().drop("month")

    june = datetime(2022, 6, 1)
    july = datetime(2022, 7, 1)
    duplicate_event = ("e2", "2022-06-01", "u2", "b")
    first_df = run_stream(
        "a",
        ("e1", "2022-06-01", "u1", "tango"),
        (None, "2022-06-01", "u2", "a"),
        duplicate_event,
    )
    assert_rows(first_df, ("u1", june, "tango", "Music"), ("u2", june, "a", "Other"))
    second_df = run_stream(
        "b",
        ("e1", "2022-07-01", "u3", "tango"),
        (None, "broken", "u2", "a"),
        duplicate_event,
    )
    assert_rows(second_df, ("u3", july, "tango", "Music"), ("u2", june, "b", "Other"))

    june_mtimes = get_data_file_mtimes(f"{folder}/result/month=2022-06-01")
    third_df = run_stream(
        "c", ("e3", "2022-07-02", "u2", "c"), ("e1", "withdrawn", "u3", "tango")
    )
    assert_rows(third_df, ("u2", july, "c", "Other"), ("u2", june, "b", "Other"))
    assert (
        june_mtimes
        and get_data_file_mtimes(f"{folder}/result/month=2022-06-01") == june_mtimes
    )


def test_future_timestamp_does_not_drop_subsequent_hourly_counts(spark, inbox, folder):
    event_time = "2022-06-01 10:59:59"
    batches = {
        "a": [("e", "2031-01-01", "u"), ("e", event_time, "u")],
        "b": [("e", event_time, " NULL"), ("e",)],
    }
    for name, searches in batches.items():
        write_searches(inbox / name, *searches)
        marts.maintain_hourly_searches(
            read_file_stream(spark, str(inbox), SEARCH_EVENT), folder
        ).awaitTermination()
    counts_df = marts.get_result_table(spark, folder).read().drop("platform")
    assert_rows(
        counts_df,
        (datetime(2031, 1, 1), 1, 0),
        (datetime(2022, 6, 1, 10), 2, 1),
        (None, 1, 1),
    )
