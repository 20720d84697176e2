import duckdb
import pytest

from tests.llm.samples import create_df, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan
from watchmart.crosscheck import build_query
from watchmart.llm import jobs
from watchmart.llm.url_filters import apply_url_rules

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize("trie_bytes", [1 << 20, 1500])
def test_trie_lookup_matches_brute_force(spark, rng, trie_bytes):
    def generate_host(min_labels):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(1), generate_path())
        for _ in range(50)
    ] + [("block", "", "/xy/")]
    url_parts = [(generate_host(0), generate_path()) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain), len(prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )
    pages_df = create_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, rules, RULES_SCHEMA), "block", trie_bytes
    )
    assert_rows(verdicts_df.select("page_id", "verdict", "rule"), *expected)


def test_handles_edge_case_urls_and_rows(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/en/123?x=/es/#y",
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://É.org/EN/?to=ftp://x.com/de/", "É.org", "/EN/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "://" + "a." * 50_000 + "com/de/\n" + "/x" * 50_000,
            "a." * 50_000 + "com",
            "/de/\n" + "/x" * 50_000,
        ),
    ]
    cases[-1] += "com/de/", "block"
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, case[0]) for case in cases * 2], PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), *cases * 2
    )
    assert sorted(verdicts_df.columns) == sorted(pages_df.columns)


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    # The usernames and password are dummy values.
    cases = [
        ("http://example.org:80/es/", "example.org", "block"),
        ("http://me:pa@ss@WWW.example.org.:/es/", "www.example.org", "block"),
        ("http://example.org@example.net/es/", "example.net", "allow"),
        ("http://[::1]:8080/es/", "[::1]", "allow"),
        (None, "", "allow"),
    ]
    pages_df = create_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, jobs.URL_RULES, RULES_SCHEMA), bare_hosts=True
    )
    assert_rows(verdicts_df.select("url", "host", "verdict"), *cases)


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    pages_df = create_df(spark, [(1, "http://a.org/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            pages_df.limit(0), create_df(spark, jobs.URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        apply_url_rules(pages_df, create_df(spark, [], RULES_SCHEMA)).select(
            "rule", "verdict"
        ),
        (None, "allow"),
    )
    with pytest.raises(ValueError, match="not a rule"):
        apply_url_rules(
            pages_df, create_df(spark, [("maybe", "org", "/")], RULES_SCHEMA)
        )


def test_job_matches_reference_sql_without_shuffle(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_rows(verdicts_df, *conn.sql(build_query("url_verdicts")).fetchall())
    assert "Exchange" not in get_physical_plan(verdicts_df)
