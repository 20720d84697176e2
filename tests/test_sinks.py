from datetime import date, datetime, timezone
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from tests.support import (
    assert_rows,
    assert_df_equal,
    get_data_file_mtimes,
    failing,
    create_df,
    get_physical_plan,
    collect_rows,
)
from watchmart.operators.schema_diff import SchemaMismatchError
from watchmart.session import configured
from watchmart.sinks import publish
from watchmart.sinks.copies import copy_tables
from watchmart.sinks.database import SERVING_URL_SETTING, Database
from watchmart.sinks.partitioned import PartitionedTable, by_day, by_range, by_time
from watchmart.sinks.retention import find_superseded_folders
from watchmart.sinks.run_log import RunLog
from watchmart.sinks.stored import VersionedTable

FIRST, SECOND, THIRD = (date(2022, 4, day) for day in (1, 2, 3))


def test_failed_write_is_not_visible_to_readers(spark, target):
    assert not target.exists()
    target.replace(spark.range(2))
    with pytest.raises(Exception, match="planted failure"):
        target.replace(failing(spark.range(9)))
    assert_rows(VersionedTable(spark, target.folder).read(), (0,), (1,))
    assert_rows(target.replace(target.read().filter("id > 0")), (1,))


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    target.replace(spark.range(1))
    spark.range(7, 8).write.parquet(
        f"{tmp_path}/version-000001/_temporary/0/task_202201010000_0001_m_000000"
    )
    target.append(spark.range(1, 2))
    assert_rows(target.read(), (0,), (1,))


def test_retention_deletes_own_superseded_versions_and_lists_those_of_other_applications(
    spark, tmp_path
):
    for existing_version in ("table/version-000001", "quiet/version-000001"):
        spark.range(1).write.parquet(f"{tmp_path}/{existing_version}")
    for row_count in (2, 3, 4):
        VersionedTable(spark, f"{tmp_path}/table", keep=1).replace(
            spark.range(row_count)
        )
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "version-000001",
        "version-000004",
    ]
    assert list(find_superseded_folders(spark, str(tmp_path))) == [
        f"file:{tmp_path}/table/version-000001"
    ]
    assert list(find_superseded_folders(spark, str(tmp_path), keep=2)) == []


def test_published_table_survives_failed_rebuild_and_supports_schema_changes(
    spark, tmp_path, schema
):
    table_name = f"{schema}.mart"
    folder = str(tmp_path)
    publish.publish_table(spark.range(1), table_name, folder)
    with pytest.raises(Exception, match="planted failure"):
        publish.publish_table(failing(spark.range(9)), table_name, folder)
    assert_rows(spark.table(table_name), (0,))
    for df in (spark.range(5, 6), create_df(spark, "word string", ("new",))):
        publish.publish_table(df, table_name, folder)
        assert_df_equal(spark.table(table_name), df)


def test_publish_enforces_declared_schema_and_column_order(spark, tmp_path, schema):
    df = create_df(spark, "a int, b string", (1, "x"))
    table_name = f"{schema}.declared"
    with pytest.raises(SchemaMismatchError) as exc_info:
        publish.publish_table(
            df, table_name, str(tmp_path), StructType.fromDDL("a bigint, c int")
        )
    assert exc_info.value.verdicts == {"a": "mistyped", "b": "extra", "c": "missing"}
    assert not get_data_file_mtimes(tmp_path)
    publish.publish_table(
        df, table_name, str(tmp_path), StructType.fromDDL("b string, a int")
    )
    assert_rows(spark.table(table_name), ("x", 1))


def test_views_functions_lookups_and_models_compose_by_name(spark, tmp_path, schema):
    (tmp_path / "codes.csv").write_text("code,weight\n007,2\n")
    for factor in (9, 3):
        publish.publish_lookup(
            spark, str(tmp_path), f"{schema}.codes", column_types={"code": StringType()}
        )
        publish.publish_function(
            spark, f"{schema}.scale", {"n": "INT"}, "BIGINT", f"n * {factor}"
        )
    publish.publish_view(
        spark,
        f"{schema}.scaled",
        f"SELECT code, {schema}.scale(weight) AS n FROM {schema}.codes",
    )
    assert_rows(spark.newSession().table(f"{schema}.scaled"), ("007", 6))

    inputs = {"rows": f"{schema}.scaled"}
    publish.publish_model(
        spark, lambda rows: rows.select("n"), inputs, f"{schema}.model"
    )
    assert_rows(spark.table(f"{schema}.model"), (6,))
    with pytest.raises(TypeError, match="DataFrame"):
        publish.publish_model(
            spark, lambda rows: rows.count(), inputs, f"{schema}.model"
        )


def test_copy_tables_rejects_mismatched_column_types(spark, target):
    int_df = create_df(spark, "v int", (1,))
    string_df = create_df(spark, "v string", ("1",))
    with pytest.raises(SchemaMismatchError):
        copy_tables([int_df, string_df], target)
    copy_tables([int_df], target, append=True)
    with pytest.raises(SchemaMismatchError):
        copy_tables([string_df], target, append=True)


@pytest.mark.parametrize(
    ("partitioning", "expected"),
    [
        (by_time("at", "hour"), [2022043023, 2022050100, None]),
        (by_time("at", "month"), [FIRST, date(2022, 5, 1), None]),
        (by_range("n", -5, 20, 10), ["15", "outside", None]),
    ],
)
def test_partition_values_round_trip(spark, tmp_path, partitioning, expected):
    rows = [
        (datetime(2022, 4, 30, 23, 59), 19),
        (datetime(2022, 5, 1), 20),
        (None, None),
    ]
    PartitionedTable(spark, str(tmp_path), partitioning).replace(
        create_df(spark, "at timestamp, n bigint", *rows)
    )
    reopened = PartitionedTable(spark, str(tmp_path), partitioning)
    assert_rows(reopened.read(), *((*row, value) for row, value in zip(rows, expected)))


def test_rows_can_be_partitioned_by_load_time(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), by_time(None))
    start_date = datetime.now(timezone.utc).date()
    table.append(spark.range(1))
    assert (
        start_date <= table.read().first().load_day <= datetime.now(timezone.utc).date()
    )


def test_clustered_files_have_sorted_non_overlapping_key_ranges(
    spark, tmp_path, as_if_large
):
    df = spark.range(4000).select(lit(FIRST).alias("day"), F.hash("id").alias("key"))
    PartitionedTable(spark, str(tmp_path), by_day("day"), ["key"]).replace(df)
    keys_per_file = sorted(
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in get_data_file_mtimes(tmp_path)
    )
    assert len(keys_per_file) > 1
    assert all(
        a <= b for a, b in pairwise(key for keys in keys_per_file for key in keys)
    )


@pytest.fixture
def days(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), by_day("day"))
    table.replace(
        create_df(
            spark,
            "v string, day date",
            *(("old", day) for day in (FIRST, SECOND, THIRD, None)),
        )
    )
    return table


def test_replace_rejects_different_partition_column(spark, days):
    with pytest.raises(ValueError, match="will not be replaced"):
        PartitionedTable(spark, days.folder, by_time(None)).replace(spark.range(1))
    assert days.read().count() == 4


def test_dynamic_partition_overwrite_is_idempotent_and_preserves_other_partitions(
    spark, days
):
    mtimes_before = get_data_file_mtimes(f"{days.folder}/day={SECOND}")
    for _run in range(2):
        days.replace_present(
            create_df(spark, "v string, day date", ("new", FIRST), ("new", None))
        )
    assert_rows(
        days.read(), ("new", FIRST), ("old", SECOND), ("old", THIRD), ("new", None)
    )
    assert get_data_file_mtimes(f"{days.folder}/day={SECOND}") == mtimes_before


def test_replace_listed_overwrites_listed_partitions_and_appends_to_others(spark, days):
    days.replace_listed(
        create_df(spark, "v string, day date", ("new", FIRST), ("new", THIRD)),
        [FIRST, SECOND, None],
    )
    assert_rows(days.read(), ("new", FIRST), ("old", THIRD), ("new", THIRD))


def test_key_lookup_does_not_shuffle_or_sort_bucketed_runs(
    spark, tmp_path, as_if_large
):
    table_count = spark.sql("SHOW TABLES").count()
    run_log = RunLog(spark, str(tmp_path))
    for run_id, num_partitions in enumerate(("8", "16", "8")):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            run_log.write(
                run_id,
                spark.range(100).groupBy("id").agg(F.max(lit(run_id)).alias("run")),
                bucket_by="id",
            )
    matched_df = RunLog(spark, str(tmp_path)).read_matching(
        2, create_df(spark, "id bigint", (7,), (-1,))
    )
    assert "Sort" not in get_physical_plan(matched_df)
    exchange_inputs = [
        child
        for parent, child in pairwise(get_physical_plan(matched_df).splitlines())
        if "Exchange" in parent
    ]
    assert ["LocalTableScan" in node for node in exchange_inputs] == [True, True]
    assert_rows(matched_df, (7, 0), (7, 1), (7, 2))
    assert spark.sql("SHOW TABLES").count() == table_count


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("serving")))


def test_jdbc_url_is_read_from_session_config_and_hidden_from_repr(spark):
    session = spark.newSession()
    # The URL and password are dummy test values.
    session.conf.set(
        SERVING_URL_SETTING, "jdbc:example://db.example.com/marts?password=made-up"
    )
    assert Database.configured(session).url.startswith("jdbc:example:")
    assert "made-up" not in repr(Database.configured(session))


def test_deliver_overwrites_serving_table(spark, database):
    database.deliver(
        create_df(spark, "user string, at timestamp", ("old", None)), "served", ["user"]
    )
    df = create_df(
        spark,
        "user string, at timestamp",
        ("đêm " * 9000, datetime(2022, 6, 1)),
        (None, None),
        (None, None),
    )
    assert database.deliver(df, "served", ["user"]) == 3
    assert_df_equal(database.read(spark, "served"), df)


@pytest.mark.parametrize(("doubled_attempts", "served"), [(1, "new"), (3, "old")])
def test_duplicates_from_task_retries_do_not_reach_serving_table(
    spark, database, monkeypatch, doubled_attempts, served
):
    database.deliver(create_df(spark, "v string", ("old",)), "retried", ["v"])
    original_write = Database._write
    remaining = iter(range(doubled_attempts))

    def write_with_duplicates(self, df, table, mode):
        original_write(
            self,
            (
                df.union(df)
                if mode == "append" and next(remaining, None) is not None
                else df
            ),
            table,
            mode,
        )

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    try:
        database.deliver(create_df(spark, "v string", ("new",)), "retried", ["v"])
    except RuntimeError:
        assert served == "old"
    assert collect_rows(database.read(spark, "retried")) == [(served,)]
