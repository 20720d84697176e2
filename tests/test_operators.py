import operator
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tests.support import assert_rows, assert_df_equal, create_df, collect_rows
from watchmart.operators import reshape, summaries, unions
from watchmart.operators.components import connected_components
from watchmart.operators.joins import LOOKUP_JOINS, lookup_join
from watchmart.operators.json_objects import expand_json, with_json_object
from watchmart.operators.neighbours import with_next_row
from watchmart.operators.numbering import with_row_number
from watchmart.operators.ranking import greatest_per_key
from watchmart.operators.schema_diff import compare_schemas
from watchmart.operators.series import date_spine, generate_series


def max_partition_share(df):
    sizes = [
        size
        for _partition_id, size in collect_rows(
            df.groupBy(spark_partition_id()).count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_greatest_per_key_keeps_whole_rows_with_nulls_and_is_idempotent(spark):
    versions = ("a", 1, "old"), ("a", 2, None), ("a", None, "x"), (None, 1, "y")
    df = create_df(spark, "k string, rank int, v string", *versions)
    deduped_df = greatest_per_key(df.union(df), ["k"], ["rank"])
    assert_rows(deduped_df, ("a", 2, None), (None, 1, "y"))
    assert_df_equal(greatest_per_key(deduped_df, ["k"], ["rank"]), deduped_df)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", LOOKUP_JOINS)
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, null_safe):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(-1, 3000).selectExpr("int(nullif(id, -1)) AS k", "id AS v")
    expected_df = df.join(
        lookup_df.toDF("other", "v"),
        expr("k <=> other" if null_safe else "k = other"),
        how,
    )
    assert_df_equal(
        lookup_join(df, lookup_df, ["k"], how, null_safe, costly_rows=null_safe),
        expected_df.drop("other"),
    )


def test_lookup_distributes_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 24_000, 1, 16).selectExpr("if(id % 4 = 0, id, 0) AS k")
    lookup_df = df.groupBy("k").agg(count("*").alias("n"))
    assert max_partition_share(df.join(lookup_df, "k")) > 0.75
    assert max_partition_share(lookup_join(df, lookup_df, ["k"])) < 0.4


@pytest.mark.parametrize("by", [["g"], []])
def test_with_next_row_matches_per_group_sort(spark, by):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "a", "a", "a", "b", f"g{n}"]),
            rng.choice([None, 1, 1, n]),
            n,
        )
        for n in range(500)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])):
        groups[row[0] if by else None].append(row)
    pairs = [
        pair for group in groups.values() for pair in zip(group, [*group[1:], None])
    ]
    expected = [(*row, next_row and next_row[1:]) for row, next_row in pairs]
    assert_rows(
        with_next_row(
            create_df(spark, "g string, t int, id int", *rows), by, ["t", "id"], "next"
        ),
        *expected,
    )


def test_with_next_row_distributes_identical_rows_across_partitions(spark, as_if_large):
    df = with_next_row(
        spark.range(20_000).select(lit(7).alias("v")), [], ["v"], "next"
    ).filter("next IS NOT NULL")
    assert df.count() == 19_999
    assert max_partition_share(df) < 0.4


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 220), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 50)),
        (60, 61),
        (61, 62),
        (62, 60),
        (61, 60),
    ]
    edges_df = create_df(spark, "a int, b int", *edges, (70, 70), (71, None))
    members = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(50)),
        [60, 61, 62],
        sorted(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_schema_driven_operators_handle_dots_in_column_names(spark):
    df = create_df(
        spark, "`a.b` string, Secret string, n int", ("", "x", 0), (" ", "y", None)
    )
    cleaned_df = reshape.blank_to_null(
        reshape.select_except(df, ["SECRET"], "p_", "_s")
    )
    assert cleaned_df.columns == ["p_a.b_s", "p_n_s"]
    assert_rows(cleaned_df, (None, 0), (" ", None))


def test_unpivot_casts_and_keeps_nulls(spark):
    df = create_df(
        spark, "id int, gone int, n int, day date", (1, 9, None, date(2022, 1, 2))
    )
    assert_rows(
        reshape.unpivot(df, ["id"], ["GONE"]), (1, "n", None), (1, "day", "2022-01-02")
    )


def test_pivot_supports_custom_aggregate_and_comparison(spark):
    df = create_df(
        spark,
        "k string, size int, who string",
        ("a", 1, "x"),
        ("a", 5, "x"),
        ("a", 9, "y"),
        ("b", None, "z"),
    )
    agg_options = {"aggregate": count_distinct, "then": col("who"), "otherwise": None}
    pivoted_df = reshape.pivot(
        df, ["k"], "size", [1, 6], compare=operator.ge, prefix="From ", **agg_options
    )
    assert pivoted_df.columns == ["k", "from_1", "from_6"]
    assert_rows(pivoted_df, ("a", 2, 1), ("b", 0, 0))
    with pytest.raises(ValueError, match="distinct column names"):
        reshape.pivot(df, ["k"], "who", ["smart-tv", "Smart TV"])


def test_top_values_breaks_ties_by_value(spark):
    df = create_df(spark, "v string, w int", ("b", 1), ("a", None), ("c", 2), ("c", -9))
    assert_rows(summaries.top_values(df, "v", 2), (1, "c", 2), (2, "a", 1))
    assert_rows(
        summaries.top_values(df, "v", 9, F.sum("w")),
        (1, "b", 1),
        (2, "c", -7),
        (3, "a", None),
    )


def test_list_agg_skips_nulls_before_truncating(spark):
    df = create_df(
        spark,
        "k int, t int, v string",
        (1, 4, None),
        (1, 3, ""),
        (1, 2, "b"),
        (1, 1, "a"),
        (2, 1, None),
    )
    assert_rows(summaries.list_agg(df, ["k"], "v", [desc("t")], 2, "|"), (1, "|b"))


def test_histogram_bucket_boundaries(spark):
    df = create_df(spark, "v int", (9,), (10,), (19,), (40,), (None,))
    assert_rows(
        summaries.histogram(df, "v", 10, 40, 3), (0, 1), (1, 2), (2, 0), (3, 0), (4, 1)
    )
    with pytest.raises(ValueError):
        summaries.histogram(df, "v", 10, 40, 0)


def test_generate_series_and_date_spine(spark):
    assert_rows(generate_series(spark, 2), (1,), (2,))
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    start, end = date(2022, 1, 31), date(2022, 3, 31)
    assert_rows(date_spine(spark, "month", start, end), (start,), (date(2022, 2, 28),))
    assert_rows(
        date_spine(spark, "month", start, end, inclusive=True),
        (start,),
        (date(2022, 2, 28),),
        (end,),
    )
    assert_rows(date_spine(spark, "day", end, start))
    start_time = datetime(2022, 1, 1, 0, 30)
    assert_rows(
        date_spine(spark, "hour", start_time, datetime(2022, 1, 1, 1, 15)),
        (start_time,),
    )


def test_union_aligns_by_name_and_keeps_first_type(spark):
    tables = {
        "x": create_df(spark, "id string, n int", ("a", 1)),
        "y": create_df(spark, "only date, ID int", (None, 7)),
    }
    assert unions.union_relations(tables).dtypes == [
        ("source_relation", "string"),
        ("id", "string"),
        ("n", "int"),
        ("only", "date"),
    ]
    union_df = unions.union_relations(
        tables, exclude=["ONLY"], types={"N": "decimal(4,1)"}, source_column=None
    )
    assert_rows(union_df, ("a", Decimal("1.0")), ("7", None))
    with pytest.raises(ValueError, match="not both"):
        unions.union_relations(tables, include=["id"], exclude=["n"])


def test_set_membership_matches_builtin_set_operations(spark):
    a = create_df(spark, "v int", (1,), (1,), (2,), (None,))
    b = create_df(spark, "v int", (1,), (3,), (None,))
    membership_df = unions.set_membership(a, b, "a", "both", "b")
    for label, expected_df in {
        "a": a.subtract(b),
        "both": a.intersect(b),
        "b": b.subtract(a),
    }.items():
        assert_df_equal(
            membership_df.filter(col("membership") == label).select("v"), expected_df
        )


def test_compare_schemas_ignores_order_case_and_nullability(spark):
    expected, actual = map(
        StructType.fromDDL, ("a int, b int, c int", "d int, B int not null, a bigint")
    )
    assert compare_schemas(expected, actual) == {
        "a": "mistyped",
        "b": "ok",
        "c": "missing",
        "d": "extra",
    }


def test_json_parsing_rejects_malformed_objects_but_tolerates_type_mismatches(spark):
    # The malformed JSON strings are synthetic test data.
    cases = [
        ('{"n":"7","inner":{"text":1.50}}', (None, ("1.50",))),
        ('{"inner":{"text":-0},"n":-0}', (0, ("-0",))),
        ('{"inner":{"text":1e999}}', (None, ("1e999",))),
        ('{"inner":{"text":"say \\"text\\":1.50}"}}', (None, ('say "text":1.50}',))),
        ('{"inner":3,"n":1}', (1, None)),
        ('{"inner":{"t\\u0065xt":1.50}}', (None, ("1.50",))),
        ('{"n":1},"inner":{"text":"C"}', None),
        ('{"n":1},"closed":true} junk', None),
        ('null,"object":{"n":1}', None),
        ('{"n":1}] junk', None),
        *(
            (invalid, None)
            for invalid in (
                '{"n":1',
                '{"n":1} x',
                '{"n":1}}',
                '[{"n":1}]',
                '{"n":1,"x":tru}',
                "",
                None,
            )
        ),
    ]
    df = create_df(spark, "text string", *((text,) for text, _parsed in cases))
    schema = StructType.fromDDL("n bigint, inner struct<text: string>")
    assert_rows(with_json_object(df, "text", schema, "parsed"), *cases)


@pytest.mark.parametrize("bad", ['{"n":"auto"}', '{"list":"1"}', '{"n":'])
def test_strict_json_raises_on_invalid_value(spark, bad):
    schema = StructType.fromDDL("n bigint, list array<bigint>")
    valid_df = create_df(spark, "text string", ('{"n":"1","list":[2]}',), (None,))
    assert_rows(
        expand_json(valid_df, "text", schema, strict=True), (1, [2]), (None, None)
    )
    with pytest.raises(Exception, match="not a valid|does not fit"):
        expand_json(
            create_df(spark, "text string", (bad,)), "text", schema, strict=True
        ).collect()


def test_expand_json_returns_nulls_for_object_with_trailing_content(spark):
    props_df = create_df(
        spark,
        "props string",
        ('{"bitrate":"1"},"autoplay":"true"',),
        ('{"bitrate":"1"}',),
    )
    schema = StructType.fromDDL("bitrate bigint, autoplay boolean")
    assert_rows(expand_json(props_df, "props", schema), (None, None), (1, None))


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(spark.range(0, 5000, 1, 3), [desc("id")])
    assert_rows(numbered_df.selectExpr("id + position").distinct(), (5000,))


def test_column_values_returns_distinct_values_or_default(spark):
    df = create_df(spark, "v int", (10,), (9,), (None,), (3,), (3,))
    values_df = summaries.column_values(spark, df, "v", default=["none"]).drop(
        "is_default"
    )
    assert_rows(values_df, (1, "3", 2), (2, None, 1), (3, "9", 1), (4, "10", 1))
    assert_rows(
        summaries.column_values(spark, df.dropna(), "v", "-value", 1),
        (1, "10", 1, False),
    )
    for missing_or_empty_df in (None, df.limit(0)):
        defaults_df = summaries.column_values(
            spark, missing_or_empty_df, "v", default=["a", "b"]
        )
        assert_rows(defaults_df, (1, "a", 0, True), (2, "b", 0, True))
    with pytest.raises(LookupError, match="no default"):
        summaries.column_values(spark, None, "v")
