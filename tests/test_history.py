from datetime import datetime

import pytest

from tests.support import assert_rows, get_data_file_mtimes, failing, create_df
from watchmart.loads.history import SnapshotConfig, take_snapshot
from watchmart.sinks.history_table import HistoryTable

T1, T2, T3, T4 = (datetime(2022, month, 1) for month in (1, 2, 3, 4))
END_OF_TIME = datetime(9999, 12, 31)


@pytest.fixture
def target(spark, tmp_path):
    return HistoryTable(spark, str(tmp_path), keep=1)


@pytest.fixture
def replay(spark, target):
    """Apply each snapshot twice to exercise idempotency, and return the resulting history."""

    def apply_snapshots(config, *snapshots):
        for snapshot_time, (schema, *rows) in zip((T1, T2, T3, T4), snapshots):
            for _attempt in range(2):
                take_snapshot(
                    target, create_df(spark, schema, *rows), config, snapshot_time
                )
        history = target.read()
        assert history.select("scd_id").distinct().count() == history.count()
        return history.drop("scd_id")

    return apply_snapshots


def test_timestamp_strategy_versions_only_newer_rows_and_adds_new_columns(replay):
    history = replay(
        SnapshotConfig(
            ["k"],
            updated_at="edited",
            open_until=END_OF_TIME,
            names={"valid_to": "until"},
        ),
        ("k int, edited timestamp", (1, T2), (2, T2), (None, None)),
        (
            "k int, edited timestamp, added string",
            (1, T3, "x"),
            (2, T1, "x"),
            (None, T3, "x"),
        ),
    )
    assert_rows(
        history.select("k", "added", "valid_from", "until"),
        (1, None, T2, T3),
        (1, "x", T3, END_OF_TIME),
        (2, None, T2, END_OF_TIME),
        (None, None, None, END_OF_TIME),
    )


def test_check_all_strategy_is_null_safe_and_treats_new_column_as_change(replay):
    history = replay(
        SnapshotConfig(["k", "j"], check="all"),
        ("k int, j int, v string", (1, 1, None), (1, 2, None)),
        ("k int, j int, v string", (1, 1, None), (1, 2, "x"), (1, 2, "x")),
        ("k int, j int, v string, added int", (1, 1, None, None)),
    )
    assert_rows(
        history.select("j", "valid_from", "valid_to"),
        (1, T1, T3),
        (1, T3, None),
        (2, T1, T2),
        (2, T2, None),
    )


@pytest.mark.parametrize("strategy", [{"updated_at": "edited"}, {"check": ["edited"]}])
@pytest.mark.parametrize("deletes", ["invalidate", "new_record"])
def test_deleted_record_reinserted_unchanged_opens_new_version(
    replay, strategy, deletes
):
    present = ("k int, edited timestamp", (1, T1))
    absent = ("k int, edited timestamp",)
    history = replay(
        SnapshotConfig(["k"], deletes=deletes, **strategy),
        present,
        absent,
        absent,
        present,
    )
    tombstones = [(1, T1, T2, T4, True)] if deletes == "new_record" else []
    assert_rows(history, (1, T1, T1, T2, False), *tombstones, (1, T1, T4, None, False))


def test_closed_versions_are_written_once_and_survive_failed_runs(
    spark, target, tmp_path
):
    def run_snapshot(value, snapshot_time, transform=lambda df: df, **options):
        source = transform(create_df(spark, "k int, v int", (1, value)))
        take_snapshot(
            target, source, SnapshotConfig(["k"], check="all"), snapshot_time, **options
        )
        return target.read().select("v", "valid_to")

    run_snapshot(1, T1)
    run_snapshot(2, T2)
    closed_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "=closed" in path
    }
    with pytest.raises(Exception, match="planted failure"):
        run_snapshot(3, T3, failing, full_refresh=True)
    assert_rows(run_snapshot(3, T3), (1, T2), (2, T3), (3, None))
    assert (
        closed_mtimes and closed_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )
    assert len(list(tmp_path.glob("step-00000[124]/*=open"))) == 1
    assert_rows(run_snapshot(4, T4, full_refresh=True), (4, None))


def test_snapshot_rejects_conflicting_source_rows(spark, target):
    with pytest.raises(Exception, match='different rows for the key {"k":1}'):
        take_snapshot(
            target,
            create_df(spark, "k int, v int", (1, 1), (1, None)),
            SnapshotConfig(["k"], check="all"),
        )
    assert not target.exists()


def test_snapshot_rejects_source_missing_tracked_column(spark, target):
    config = SnapshotConfig(["k"], check=["v"])
    source = create_df(spark, "k int, v int", (1, 1))
    take_snapshot(target, source, config)
    with pytest.raises(ValueError, match="lacks the tracked columns"):
        take_snapshot(target, source.drop("v"), config)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"updated_at": "t", "check": "all"},
        {"check": "v"},
        {"check": "all", "deletes": "x"},
    ],
)
def test_snapshot_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SnapshotConfig(["k"], **options)
