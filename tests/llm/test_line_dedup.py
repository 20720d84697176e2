import os

from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_edge_case_df,
    collect_by_id,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from watchmart.llm import jobs
from watchmart.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from watchmart.llm.suffix_sorting import (
    common_prefixes,
    longest_earlier_matches,
    sort_suffixes,
)
from watchmart.workspace import materialize


def collect_texts_by_id(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_suffix_ranks_lcp_and_longest_matches_agree_with_naive_sort(
    spark, rng, in_small_pieces
):
    sequences = [rng.choices("aaab", k=rng.randint(1, 24)) for _ in range(25)] + [
        ["a"] * 16,
        ["a"] * 33,
        ["c"],
    ]
    sequences += [sequences[3], sequences[5][2:] + ["c"]]
    suffixes = {
        (doc_id, pos): symbols[pos:]
        for doc_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    }
    sorted_suffixes = sorted(suffixes.values())
    get_initial_rank = [suffix[0] for suffix in sorted_suffixes].index
    rows = [
        (doc_id, pos, 0, len(sequences[doc_id]), get_initial_rank(suffix[0]))
        for (doc_id, pos), suffix in suffixes.items()
    ]
    ranked_df = sort_suffixes(
        materialize(
            create_df(
                spark, rows, "doc_id long, pos int, first int, end int, rank long"
            ),
            "in",
        )
    )
    expected_ranks = {
        location: sorted_suffixes.index(suffix) for location, suffix in suffixes.items()
    }
    assert {
        (row.doc_id, row.pos): row.rank for row in ranked_df.collect()
    } == expected_ranks

    def lcp_length(left, right):
        return len(os.path.commonprefix([left, right]))

    first_location_by_rank = {
        rank: location for location, rank in reversed(expected_ranks.items())
    }
    symbol_rows = [(doc_id, 0, symbols) for doc_id, symbols in enumerate(sequences)]
    lcp_df = common_prefixes(
        ranked_df,
        create_df(spark, symbol_rows, "doc_id long, first int, symbols array<string>"),
    )
    expected_lcp = [
        (rank, *location, rank and lcp_length(*sorted_suffixes[rank - 1 : rank + 1]))
        for rank, location in first_location_by_rank.items()
    ]
    assert sorted(lcp_df.collect()) == sorted(expected_lcp)

    expected_matches = [
        (
            *location,
            max(
                (
                    lcp_length(suffixes[location], suffixes[other])
                    for other in suffixes
                    if other < location
                ),
                default=0,
            ),
        )
        for location in first_location_by_rank.values()
    ]
    for sweep_ranks in (1, 13, 100_000):
        assert sorted(longest_earlier_matches(lcp_df, sweep_ranks).collect()) == sorted(
            expected_matches
        )


def test_repeated_line_runs_match_brute_force_on_skewed_data(
    spark, rng, in_small_pieces
):
    line_pool = ["", "ok", "Read more", *(generate_prose(rng, 3) for _ in range(5))]
    texts = [
        "\n".join(
            rng.choices(line_pool, [2, 2, 6, 1, 1, 1, 1, 1], k=rng.randint(1, 14))
        )
        for _ in range(60)
    ]
    texts += [texts[0]] * 30 + [
        f"{text}\n{generate_prose(rng, 5)}\n{text}" for text in texts[:8]
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    deduplicated_df = remove_repeated_lines(
        create_df(spark, texts.items()), min_lines=3, min_chars=45
    )
    assert collect_texts_by_id(deduplicated_df) == brute_force.without_repeated_lines(
        texts, 3, 45
    )


def test_keeps_first_occurrence_of_short_footer_and_all_blank_lines(spark):
    bodies = {doc_id: f"Title {doc_id}\n\n \nBody {doc_id}" for doc_id in range(30)}
    documents_df = create_df(
        spark, [(doc_id, f"{body}\nThe end.") for doc_id, body in bodies.items()]
    )
    for deduplicate in (remove_repeated_lines, drop_repeated_lines):
        assert collect_texts_by_id(deduplicate(documents_df)) == bodies | {
            0: f"{bodies[0]}\nThe end."
        }


def test_line_below_min_chars_is_removed_only_within_longer_run(spark, odd_texts):
    notice = "All rights to this invented notice are reserved."
    texts = odd_texts | {
        20: f"{notice}\nYes.\nOne",
        21: f"Two\n{notice}\nYes.\nThree\nYes.",
        22: notice,
    }
    rows = collect_by_id(
        remove_repeated_lines(create_edge_case_df(spark, texts), min_chars=40)
    )
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == brute_force.without_repeated_lines(texts, 1, 40)
    assert rows[21] == (21, "Two\nThree\nYes.", 5, 2, [(1, 2)])
    assert (rows[20].removed, rows[22].text, rows[0]) == ([], "", (0, "", 1, 0, []))


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_documents(spark):
    line = "x" * 40
    rows = [
        (1, line, 40),
        (2, f"{line}\né", 42),
        (3, f"{line}\n ", 42),
        (4, None, None),
        (5, "", 0),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    deduplicated_df = drop_repeated_lines(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(deduplicated_df.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in (rows[0], (2, "é", 1), rows[3], rows[4])
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.without_repeated_lines(sample_texts, 1, 0)
    assert collect_texts_by_id(jobs.deduplicated_lines(spark, sample_dir)) == expected
