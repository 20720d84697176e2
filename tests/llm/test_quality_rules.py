import pytest
from pyspark.sql.functions import col

from tests.llm.brute_force import basic_counts
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    create_df,
    generate_spam,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from watchmart.llm import jobs
from watchmart.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from watchmart.llm.quality_rules import classify_quality
from watchmart.llm.text_signals import text_signals


def assert_counts_match(verdicts_df, texts):
    for doc_id, row in collect_by_id(verdicts_df).items():
        expected_counts = basic_counts(texts[doc_id])
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert verdicts_df.count() == len(texts)


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(
    spark, rng, odd_texts
):
    fragments = [
        "a",
        "a",
        "b",
        "a\x01",
        "<é>",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
        "\x0b",
        "1",
    ]
    texts = odd_texts | {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(1, 300)))
        for doc_id in range(100, 300)
    }
    assert_counts_match(
        classify_quality(create_df(spark, texts.items())).verdicts.select(
            "document.doc_id", "*"
        ),
        texts,
    )


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        jobs.read_corpus_table(spark, sample_dir).select(text_signals(col("text")))
    )
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]


def test_expectation_maximisation_recovers_rule_accuracies(spark, rng):
    accuracy_on_good = (0.95, 0.9, 0.99, 0.6, 0.85)
    accuracy_on_bad = (0.9, 0.5, 0.3, 0.55, 0.8)

    def sample_votes(true_label):
        accuracies = accuracy_on_good if true_label == GOOD else accuracy_on_bad
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    votes_df = create_df(
        spark,
        [(sample_votes(GOOD if rng.random() < 0.7 else BAD),) for _ in range(30_000)],
        "votes array<int>",
    )
    model = fit_label_model(votes_df, col("votes"), 5)
    estimates = model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad
    assert estimates == pytest.approx(
        (0.7, *accuracy_on_good, *accuracy_on_bad), abs=0.04
    )


def test_tolerates_single_bad_vote_but_rejects_spam(spark, rng):
    unpunctuated_text = "\n".join(
        generate_prose(rng, 20).replace("\n", " ").rstrip(".") for _ in range(5)
    )
    texts = [
        unpunctuated_text,
        *(generate_prose(rng, 120) for _ in range(99)),
        *(generate_spam(rng, kind, 120) for kind in range(20)),
    ]
    verdicts = collect_by_id(
        classify_quality(create_df(spark, enumerate(texts))).verdicts.select(
            "document.doc_id", "*"
        )
    )
    assert BAD in verdicts[0].votes
    assert [verdicts[doc_id].kept for doc_id in range(120)] == [True] * 100 + [
        False
    ] * 20
    assert not any(verdicts[doc_id].base_failed for doc_id in range(100, 120))


def test_preserves_rows_and_columns_of_clean_documents(spark, rng):
    half_repeated_text = " ".join(["x y z"] * 10 + [f"w{index}" for index in range(30)])
    rows = [(None, generate_prose(rng, 50)), *[(1, generate_prose(rng, 300))] * 2]
    result = classify_quality(
        with_conflicting_columns(
            create_df(
                spark, [*rows, (2, generate_prose(rng, 49)), (3, half_repeated_text)]
            )
        )
    )
    assert sorted(result.kept().filter("NOT doc_id <=> 3").collect(), key=str) == [
        (*row, *CONFLICTING_COLUMNS) for row in reversed(rows)
    ]
    assert not result.verdicts.filter("document.doc_id = 3").first().base_failed


def test_handles_empty_input(spark):
    assert classify_quality(create_df(spark, [])).kept().collect() == []


def test_job_matches_expected_counts_and_labels(spark, sample_dir, sample_texts):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    assert_counts_match(verdicts_df, sample_texts)
    labelled_df = verdicts_df.join(
        jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("NOT base_failed")
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
