from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StringType, StructType

from tests.support import assert_rows, get_data_file_mtimes, create_df, collect_rows
from watchmart.session import configured
from watchmart.sources import ingest
from watchmart.sources.catalog import (
    ExternalTable,
    get_bronze_tables,
    find_tables,
    register_table,
    register_tables,
)
from watchmart.sources.delimited import read_csv, read_lookup
from watchmart.sources.external import read_external_files

EXPECTED_LANDED_ROWS = {
    "user_registrations": [(0, " u1 ", "2021-01-01"), (None, "NULL", None)],
    "user_contracts": [("C1", "u1", "AA")],
    "keyword_mapping": [("tango", "Music"), ("", None), (None, None)],
    "views_april": [("u1", 'A, "b"\rc\\', "Home", 3, "thang4")],
    "views_may": [
        ("u2", "Đêm", None, None, "thang5"),
        (None, None, None, None, "thang5"),
    ],
    "views_june": [],
    "log_content": [
        ("a", date(2022, 4, 1), "C1", "AA", "VOD", 60),
        (None, date(2022, 4, 1)),
        ("7", None, "0"),
    ],
    "log_search": [
        ("e1", "2022-06-01 10:00:00", "u1", "tango"),
        ("e2", "2022-07-30 10:00:00", "u1", "polka"),
    ],
}


@pytest.mark.parametrize("table", EXPECTED_LANDED_ROWS)
def test_ingestion_preserves_values_adds_lineage_and_is_idempotent(
    spark, raw_root, tmp_path, table
):
    for _run in range(2):
        bronze_df = ingest.INGESTION_JOBS[table].land(
            spark, f"{raw_root}/{table}", str(tmp_path / "bronze")
        )
    data_df = bronze_df.drop(*ingest.LINEAGE_COLUMNS)
    assert_rows(
        data_df,
        *(
            row + (None,) * (len(data_df.columns) - len(row))
            for row in EXPECTED_LANDED_ROWS[table]
        ),
    )
    assert all(
        ingested_at and f"{raw_root}/{table}/" in file
        for ingested_at, file in collect_rows(bronze_df.select(*ingest.LINEAGE_COLUMNS))
    )


def test_ingestion_preserves_existing_data_on_failure_or_missing_source_files(
    spark, raw_root, tmp_path
):
    bronze_root = tmp_path / "bronze"
    ingest.ingest_all(spark, str(raw_root), str(bronze_root))
    mtimes_by_table = {
        table: get_data_file_mtimes(bronze_root / table)
        for table in ("user_contracts", "log_content")
    }
    pq.write_table(
        pa.table({"contract": ["C2"], "user_id": [2]}),
        raw_root / "user_contracts/second.parquet",
    )
    report = ingest.ingest_all(
        spark, str(raw_root), str(bronze_root), {"log_content": {"pattern": "*.jsonl"}}
    )
    assert_rows(
        report.filter("status = 'FAILED'").select("bronze_table"), *zip(mtimes_by_table)
    )
    for table, mtimes_before in mtimes_by_table.items():
        assert get_data_file_mtimes(bronze_root / table) == mtimes_before
        assert spark.read.parquet(
            ingest.bronze_location(f"{bronze_root}/{table}")
        ).count() == len(EXPECTED_LANDED_ROWS[table])


def test_empty_source_overwrites_previous_load(spark, raw_root, tmp_path):
    for month, row_count in (("may", 2), ("june", 0), ("may", 2)):
        assert (
            ingest.ingest_monthly_views(
                spark, f"{raw_root}/views_{month}", f"{tmp_path}/bronze", 5
            ).count()
            == row_count
        )


def test_log_date_is_parsed_from_path_relative_to_source_root(spark, tmp_path):
    root = tmp_path / "archive 19990101%20é"
    for name in (
        "20220401/part-0.json",
        "2022/late 220402/20220403.json",
        "recovered/part-0.json",
    ):
        (root / name).parent.mkdir(parents=True)
        (root / name).write_text(f'{{"_id":"{name[:5]}"}}')
    bronze_df = ingest.ingest_content_logs(
        spark, str(root), f"{tmp_path}/bronze", dated_by_path=True
    )
    expected = ("20220", date(2022, 4, 1)), ("2022/", date(2022, 4, 3)), ("recov", None)
    assert_rows(bronze_df.select("_id", "log_date"), *expected)


def test_rejects_destination_containing_source_or_unrelated_files(spark, raw_root):
    with pytest.raises(ValueError, match="overlap"):
        ingest.ingest_keyword_mapping(
            spark, f"{raw_root}/keyword_mapping", str(raw_root)
        )
    with pytest.raises(ValueError, match="will not be replaced"):
        ingest.ingest_keyword_mapping(
            spark, f"{raw_root}/keyword_mapping", f"{raw_root}/views_may"
        )
    assert (raw_root / "views_may/5.csv").exists()


def test_failed_job_does_not_stop_other_jobs(spark, raw_root, tmp_path):
    overrides = {"user_contracts": {"source": str(tmp_path / "missing")}}
    report = ingest.ingest_all(
        spark, str(raw_root), str(tmp_path / "bronze"), overrides
    )
    expected = [
        (table, "SUCCESS", len(rows), False)
        for table, rows in EXPECTED_LANDED_ROWS.items()
        if table != "user_contracts"
    ]
    status_df = report.filter("seconds > 0").selectExpr(
        "bronze_table", "status", "row_count", "error IS NOT NULL"
    )
    assert_rows(status_df, ("user_contracts", "FAILED", None, True), *expected)


def test_refresh_picks_up_rewritten_files_without_modifying_them(
    spark, tmp_path, schema
):
    table = ExternalTable(f"{schema}.numbers", str(tmp_path / "it's here"))
    spark.range(2).write.parquet(table.location)
    assert register_tables(spark, [table], [schema]) == {table.name: "created"}
    assert spark.table(table.name).count() == 2

    spark.range(5).write.parquet(table.location, mode="overwrite")
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert register_tables(spark, [table], [table.name]) == {table.name: "refreshed"}
    assert spark.table(table.name).count() == 5
    assert register_tables(spark, [table], full_refresh=True) == {table.name: "created"}
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_register_tables_rejects_undeclared_table(spark):
    with pytest.raises(ValueError, match="raw.typo"):
        register_tables(spark, get_bronze_tables("/nowhere"), ["raw.typo"])


def test_full_refresh_does_not_drop_managed_table(spark, tmp_path, schema):
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(1).write.saveAsTable(f"{schema}.owned")
    with pytest.raises(ValueError, match="managed"):
        register_table(
            spark, ExternalTable(f"{schema}.owned", str(tmp_path)), full_refresh=True
        )
    assert spark.table(f"{schema}.owned").count() == 1


@pytest.mark.parametrize("columns", ["id string, name string, part string", None])
def test_refresh_discovers_new_partitions(spark, tmp_path, schema, columns):
    def write_partition(part):
        (tmp_path / f"part={part}").mkdir()
        (tmp_path / f"part={part}" / "rows.csv").write_text(
            f"id|name\n1|{part.upper()}\n"
        )

    declared_schema = columns and StructType.fromDDL(columns)
    table = ExternalTable(
        f"{schema}.people",
        str(tmp_path),
        "csv",
        declared_schema,
        ["part"],
        {"sep": "|", "header": "true"},
    )
    write_partition("a")
    register_table(spark, table)
    write_partition("b")
    assert_rows(spark.table(table.name), ("1", "A", "a"))
    for _refresh in range(2):
        register_table(spark, table)
        assert_rows(spark.table(table.name), ("1", "A", "a"), ("1", "B", "b"))


def test_find_tables_filters_by_pattern_or_prefix(spark, tmp_path, schema):
    names = "views_may", "views_july", "viewsxold", "contracts"
    columns = StructType.fromDDL("id int")
    register_tables(
        spark,
        [
            ExternalTable(f"{schema}.{name}", str(tmp_path), columns=columns)
            for name in names
        ],
    )

    def find_table_names(**filters):
        return {
            name.partition(".")[2]
            for name in find_tables(spark, f"{schema.upper()}%", **filters)
        }

    assert find_table_names(table_pattern="VIEWS_%", exclude="%MAY") == {
        "views_july",
        "viewsxold",
    }
    assert find_table_names(prefix="Views_") == {"views_may", "views_july"}


def test_read_external_files_applies_glob_filter_and_column_expressions(
    spark, tmp_path
):
    (tmp_path / "keep.csv").write_text("name,n\nNuLl,60\n null,90\n")
    (tmp_path / "skip.csv").write_text("name,n\nother,1\n")
    column_exprs = {"who": "name", "minutes": "int(n) / 60"}
    df = read_external_files(
        spark, str(tmp_path), "csv", None, "k*.csv", column_exprs, {"header": "true"}
    )
    assert_rows(df, (None, 1.0), (" null", 1.5))


# Synthetic CSV edge cases.
CSV_CASES = {
    "mixed line ends": (
        't,n\r\na,1\nb,2\r\n"c","3"\r\n',
        [("a", 1), ("b", 2), ("c", 3)],
    ),
    "only rows end in CRLF": (
        "t,n\na,1\r\nb,\r\n,\r\n",
        [("a", 1), ("b", None), (None, None)],
    ),
    "blank lines": ("t,n\n   \n\r\n\n a ,1\n  ,\n", [(" a ", 1), ("  ", None)]),
    "a lone CR": ('t,n\na\rb,1\n"c\rd",2\n', [("a\rb", 1), ("c\rd", 2)]),
    "quotes": (
        't,n\n"a, ""b""",1\n#c\\,2\n""""," 3"',
        [('a, "b"', 1), ("#c\\", 2), ('"', None)],
    ),
    "too few or too many fields": ("t,n\na\nb,1,x\n", [("a", None), ("b", 1)]),
}


def read_report(spark, folder, text, **options):
    (folder / "report.csv").write_bytes(text.encode())
    return read_csv(
        spark, str(folder), StructType.fromDDL("title string, n int"), **options
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("case", CSV_CASES)
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, case, multi_line):
    text, expected = CSV_CASES[case]
    for split_bytes in ("7", "128m"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert_rows(
                read_report(spark, tmp_path, text, multi_line=multi_line), *expected
            )


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_quoted_line_breaks_require_multi_line_option(spark, tmp_path, split_bytes):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        multi_line_df = read_report(
            spark, tmp_path, 't,n\r\n"a\r\nb",1\r\n"c\nd",2\r\n', multi_line=True
        )
        assert_rows(multi_line_df, ("a\r\nb", 1), ("c\nd", 2))
        unclosed_quote_csv = 't,n\n"a,1\nb,2\nc,3\n'
        assert_rows(
            read_report(spark, tmp_path, unclosed_quote_csv),
            ("a,1", None),
            ("b", 2),
            ("c", 3),
        )
        with pytest.raises(ValueError, match="never closed"):
            read_report(spark, tmp_path, unclosed_quote_csv, multi_line=True)
        with pytest.raises(Exception, match="Unescaped quote"):
            read_report(
                spark, tmp_path, unclosed_quote_csv + '"d,4\n', multi_line=True
            ).collect()


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_report(
            spark, tmp_path, "t,n\n" + "".join(f'12" vinyl,{n}\n' for n in range(500))
        )
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert_rows(df, *(('12" vinyl', n) for n in range(500)))


def test_search_log_ingestion_merges_file_schemas(spark, raw_root, tmp_path):
    create_df(spark, "eventid string, added int", ("e3", 1)).write.parquet(
        f"{raw_root}/log_search/newer"
    )
    bronze_df = ingest.ingest_search_logs(
        spark, f"{raw_root}/log_search", str(tmp_path / "bronze")
    )
    assert_rows(
        bronze_df.select("eventid", "added"), ("e1", None), ("e2", None), ("e3", 1)
    )


def test_lookup_types_are_inferred_unless_overridden(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text("code;weight\n0042;0042\n")
    assert_rows(
        read_lookup(spark, str(tmp_path), ";", {"code": StringType()}), ("0042", 42)
    )
    with pytest.raises(ValueError, match="typo"):
        read_lookup(spark, str(tmp_path), ";", {"typo": StringType()})
