import random
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    failing,
    create_df,
    get_physical_plan,
    collect_rows,
)
from watchmart.functions.periods import instant, to_utc_date
from watchmart.loads.changelog import IncrementalAggregate, AggregateSpec
from watchmart.loads.incremental import load_append, load_delete_insert, load_merge
from watchmart.loads.time_slices import (
    load_since_watermark,
    load_time_batches,
    filter_time_range,
)
from watchmart.operators.schema_diff import SchemaMismatchError
from watchmart.session import configured
from watchmart.sinks.partitioned import PartitionedTable, by_range, by_time
from watchmart.sinks.stored import VersionedTable


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, "k int, a string, b string", *rows)


def test_append_preserves_existing_files_until_full_refresh(target, batch):
    load_append(target, batch((1, "a", "b")))
    original_mtimes = get_data_file_mtimes(target.folder)
    load_append(target, batch((1, "a", "b")))
    assert target.read().count() == 2
    assert original_mtimes.items() < get_data_file_mtimes(target.folder).items()
    with pytest.raises(SchemaMismatchError):
        load_append(target, batch().drop("b"))
    load_append(target, batch((2, "a", "b")).drop("b"), full_refresh=True)
    assert_rows(target.read(), (2, "a"))


@pytest.mark.parametrize(
    "protection", [{"update_columns": ["A"]}, {"exclude_columns": ["B"]}]
)
def test_merge_updates_selected_columns_including_nulls_and_is_idempotent(
    target, batch, protection
):
    load_merge(target, batch((1, "old", "old"), (2, "stays", "stays")), ["k"])
    for _attempt in range(2):
        load_merge(
            target, batch((1, None, "new"), (3, "new", "new")), ["k"], **protection
        )
        assert_rows(
            target.read(), (1, None, "old"), (2, "stays", "stays"), (3, "new", "new")
        )


def test_merge_inserts_unmatched_rows(target, batch):
    old_rows = [(None, "old", "x"), (1, "frozen", "x"), (2, "old", "x"), (3, None, "x")]
    new_rows = [
        (None, "new", "y"),
        (1, "new", "y"),
        (2, "draft", "y"),
        (3, "new", "y"),
        (9, "twin", "y"),
        (9, "twin", "y"),
    ]
    load_merge(target, batch(*old_rows), ["k"])
    load_merge(
        target,
        batch(*new_rows),
        ["k"],
        target_where="a <> 'frozen'",
        batch_where="a <> 'draft'",
    )
    assert_rows(target.read(), *old_rows, *new_rows)


def test_merges_small_batch_into_large_target(spark, target):
    load_merge(
        target, spark.range(50_000).selectExpr("md5(string(id)) AS k", "id AS v"), ["k"]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        load_merge(
            target,
            spark.range(49_999, 50_001).selectExpr("md5(string(id)) AS k", "-id AS v"),
            ["k"],
        )
    assert target.read().count() == 50_001
    assert_rows(
        target.read().filter("abs(v) > 49997").select("v"),
        (49_998,),
        (-49_999,),
        (-50_000,),
    )


def test_rejected_merge_leaves_target_unchanged(target, batch):
    load_merge(target, batch((1, "old", "old")), ["k"])
    with pytest.raises(
        Exception, match='more than one batch row matches the key {"k":1}'
    ):
        load_merge(target, batch((1, "x", "x"), (1, "y", "y")), ["k"])
    with pytest.raises(ValueError, match="not both"):
        load_merge(target, batch(), ["k"], ["a"], ["b"])
    with pytest.raises(ValueError, match="typo"):
        load_merge(target, batch(), ["k"], ["typo"])
    assert_rows(target.read(), (1, "old", "old"))


def test_keyed_loads_apply_schema_change_policy(spark, target, batch):
    load_merge(target, batch((1, "a", "b"), (2, "a", "b")), ["k"])
    load_merge(
        target,
        create_df(spark, "k int, added int", (1, 7)),
        ["k"],
        on_schema_change="append_new_columns",
    )
    assert_rows(target.read(), (1, "a", "b", 7), (2, "a", "b", None))
    load_delete_insert(
        target,
        create_df(spark, "added int, k int", (8, 2)),
        ["k"],
        on_schema_change="sync_all_columns",
    )
    assert_rows(target.read(), (1, 7), (2, 8))


def test_delete_insert_preserves_null_keys_and_rows_outside_predicate(target, batch):
    load_delete_insert(
        target,
        batch((1, "old", "x"), (1, "old", "x"), (1, "kept", None), (None, "old", "x")),
        ["k"],
    )
    new_rows = [(1, "new", "x"), (1, "new", "x"), (None, "new", "x")]
    load_delete_insert(target, batch(*new_rows), ["k"], target_where="b = 'x'")
    assert_rows(target.read(), (1, "kept", None), (None, "old", "x"), *new_rows)


def test_schema_drift_error_lists_mismatched_columns(spark, target):
    load_append(target, create_df(spark, "a int, b int", (1, 2)))
    drifted_batch = create_df(spark, "a bigint, c int", (3, 4))
    with pytest.raises(
        SchemaMismatchError,
        match="a is mistyped; column b is missing; column c is extra",
    ):
        load_append(target, drifted_batch, "fail")
    with pytest.raises(SchemaMismatchError, match="^column b is missing$"):
        load_append(target, drifted_batch, "ignore")
    assert_rows(target.read(), (1, 2))


def test_adding_column_does_not_rewrite_files_or_restore_dropped_values(spark, target):
    load_append(target, create_df(spark, "a int, b int", (1, 2)))
    original_mtimes = get_data_file_mtimes(target.folder)
    load_append(
        target, create_df(spark, "A bigint, c int", (3, 4)), "append_new_columns"
    )
    assert original_mtimes.items() < get_data_file_mtimes(target.location()).items()
    assert_rows(VersionedTable(spark, target.folder).read(), (1, 2, None), (3, None, 4))

    load_append(
        target,
        create_df(spark, "a decimal(12,1)", (Decimal("0.5"),)),
        "sync_all_columns",
    )
    load_append(target, create_df(spark, "a int, b int", (6, 7)), "append_new_columns")
    assert_rows(target.read(), (1, None), (3, None), (Decimal("0.5"), None), (6, 7))


def create_events_df(spark, label, *event_times):
    return create_df(
        spark,
        "label string, at timestamp",
        *((label, time and datetime(2022, *time)) for time in event_times),
    )


def test_watermark_is_read_from_target_table(spark, tmp_path):
    def run_load(source):
        target = PartitionedTable(spark, str(tmp_path), by_time("at", "hour"))
        load_since_watermark(target, source, "at")
        return target.read().select("label", "at_hour")

    run_load(create_events_df(spark, "first", (6, 1, 22), (6, 1, 23), None))
    second_result = run_load(
        create_events_df(spark, "second", (6, 1, 22, 59), (6, 1, 23), (6, 2, 0))
    )
    assert_rows(
        second_result,
        ("first", 2022060122),
        ("second", 2022060123),
        ("second", 2022060200),
    )
    assert_rows(
        run_load(create_events_df(spark, "third")),
        ("first", 2022060122),
        ("second", 2022060123),
    )


def test_watermark_lookup_skips_older_partitions(spark, tmp_path):
    target = PartitionedTable(spark, str(tmp_path), by_time("at"))
    target.replace(create_events_df(spark, "first", (6, 1), (6, 2), (6, 3), None))
    target.replace_present(create_events_df(spark, "none"), also=[date(2022, 6, 3)])
    for path in (tmp_path / "at_day=2022-06-01").glob("part-*"):
        path.write_text("corrupted on purpose")
    assert target.newest_partition() == "2022-06-02"


@pytest.mark.parametrize(
    ("column", "filters"),
    [("at", "Pushed"), ("day", "Pushed"), ("at_day", "Partition")],
)
def test_time_range_filter_is_pushed_down_to_scan(spark, tmp_path, column, filters):
    source = PartitionedTable(spark, str(tmp_path), by_time("at"))
    source.replace(
        create_events_df(spark, "x", (6, 1), (6, 2), (6, 3)).withColumn(
            "day", to_utc_date("at")
        )
    )
    filtered = filter_time_range(
        source.read(),
        column,
        instant(datetime(2022, 6, 1, 1)),
        instant(datetime(2022, 6, 3)),
    )
    assert_rows(filtered.select("day"), (date(2022, 6, 2),))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            rf"{filters}Filters: \[[^]]*2022-06[^]]*2022-06",
            get_physical_plan(filtered),
        )


def test_time_batches_are_transformed_and_committed_independently(spark, tmp_path):
    target = PartitionedTable(spark, str(tmp_path), by_time("at"))

    def run_load(source, first_day, last_day, transform=lambda df: df):
        load_time_batches(
            target,
            source,
            "at",
            transform,
            date(2022, 6, first_day),
            date(2022, 6, last_day),
        )
        return target.read().selectExpr("label", "day(at_day)")

    source = create_events_df(spark, "old", (6, 1), (6, 2), (6, 3, 23), (6, 4))
    with pytest.raises(Exception, match="planted failure"):
        run_load(
            source,
            1,
            3,
            lambda df: failing(df) if collect_rows(df)[0][1].day == 2 else df,
        )
    assert_rows(target.read().selectExpr("day(at_day)"), (1,), (3,))
    aggregated_by_label = run_load(
        source, 1, 3, lambda df: df.groupBy("label").agg(F.max("at").alias("at"))
    )
    assert_rows(aggregated_by_label, ("old", 1), ("old", 2), ("old", 3))
    assert_rows(
        run_load(create_events_df(spark, "new", (6, 1, 5), (6, 3, 5)), 2, 3),
        ("old", 1),
        ("new", 3),
    )
    with pytest.raises(Exception, match="has a row for"):
        run_load(source, 1, 1, lambda _df: source)
    with pytest.raises(ValueError, match="do not fit"):
        load_time_batches(
            target,
            source,
            "at",
            lambda df: df,
            date(2022, 1, 1),
            date(2022, 1, 2),
            "month",
        )


@pytest.mark.parametrize("load", [load_merge, load_delete_insert])
def test_keyed_loads_rewrite_only_affected_partitions(spark, tmp_path, load):
    def run_load(*rows):
        target = PartitionedTable(spark, str(tmp_path), by_time("at"))
        load(
            target,
            create_df(
                spark,
                "k int, at timestamp",
                *((k, datetime(2022, 6, day)) for k, day in rows),
            ),
            ["k"],
        )
        return target.read().selectExpr("k", "day(at_day)")

    run_load((1, 1), (2, 2), (3, 3), (4, 3))
    original_mtimes = get_data_file_mtimes(tmp_path / "at_day=2022-06-01")
    for _attempt in range(2):
        assert_rows(
            run_load((2, 4), (3, 4), (5, 5)), (1, 1), (2, 4), (3, 4), (4, 3), (5, 5)
        )
    assert get_data_file_mtimes(tmp_path / "at_day=2022-06-01") == original_mtimes


def test_schema_change_policy_applies_to_all_partitions(spark, tmp_path):
    def open_target():
        return PartitionedTable(spark, str(tmp_path), by_range("k", 0, 100, 10))

    load_merge(open_target(), create_df(spark, "k int, v int", (1, 1), (11, 2)), ["k"])
    load_append(
        open_target(),
        create_df(spark, "k int, added int", (21, 3)),
        "append_new_columns",
    )
    assert_rows(
        open_target().read().select("k", "v", "added"),
        (1, 1, None),
        (11, 2, None),
        (21, None, 3),
    )
    load_merge(
        open_target(),
        create_df(spark, "k int, v string", (1, "x")),
        ["k"],
        on_schema_change="sync_all_columns",
    )
    assert_rows(open_target().read().drop("k_range"), (1, "x"), (11, "2"), (21, None))


def test_merge_condition_can_compare_batch_and_target_columns(
    spark, target, as_if_large
):
    load_merge(
        target,
        create_df(spark, "k int, edition int", (1, 1), (1, 9), (2, 9), (3, None)),
        ["k"],
    )
    updates = create_df(spark, "k int, edition int", (1, 5), (2, 5), (3, 5))
    load_merge(target, updates, ["k"], match_where="batch.edition > target.edition")
    assert_rows(target.read(), (1, 5), (1, 9), (2, 9), (2, 5), (3, None), (3, 5))


def test_totals_lookup_does_not_shuffle_stored_aggregates(spark, tmp_path, as_if_large):
    spec = AggregateSpec(
        lambda df: df, lambda latest_df: latest_df.select("owner", "weight"), ["owner"]
    )
    aggregate = IncrementalAggregate(spark, str(tmp_path), spec)
    for run_id in range(2):
        aggregate.apply(
            run_id,
            create_df(
                spark,
                "id int, owner string",
                (run_id, "a"),
                (run_id + 2, "b"),
                (run_id + 4, None),
            ),
        )
    totals = aggregate.totals(1, create_df(spark, "owner string", ("a",), (None,)))
    plan_above_scan = get_physical_plan(totals).partition("Bucketed: true")[0]
    assert (
        "ShuffledHashJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan.rpartition("ShuffledHashJoin")[2]
    )
    assert_rows(totals, ("a", 2), (None, 2))
    assert_rows(aggregate.totals(1, create_df(spark, "owner string", ("b",))), ("b", 2))


@pytest.mark.parametrize("bucketed", [False, True])
def test_incremental_aggregate_matches_recompute_after_retries_restarts_and_compaction(
    spark, tmp_path, request, bucketed
):
    if bucketed:
        request.getfixturevalue("as_if_large")
    spec = AggregateSpec(
        lambda df: df, lambda latest_df: latest_df.select("owner", "weight"), ["owner"]
    )
    rng, latest_by_id = random.Random(3), {}
    for run_id in range(5):
        batch_rows = [
            (rng.choice([None, *range(12)]), rng.randrange(6), rng.choice("abc"))
            for _row in range(10)
        ]
        for record_id, *version in batch_rows:
            latest_by_id[record_id] = max(latest_by_id.get(record_id, version), version)
        for _attempt in range(1 + (run_id == 2)):
            aggregate = IncrementalAggregate(
                spark, str(tmp_path), spec, runs_per_merge=2
            )
            aggregate.apply(
                run_id,
                create_df(spark, "id int, edition int, owner string", *batch_rows),
            )
        assert_rows(
            aggregate.totals(run_id),
            *Counter(owner for _edition, owner in latest_by_id.values()).items(),
        )
    assert list(tmp_path.glob("*/merged-*"))
    with pytest.raises(ValueError, match="cannot be redone"):
        aggregate.apply(1, create_df(spark, "id int, edition int, owner string"))
