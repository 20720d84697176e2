"""Deleting later copies of repeated runs of lines, found with a suffix array over line ids.

A line that occurs once cannot be part of a repeat. So only the stretches of lines that occur more often are turned into
sequences of ids, and their suffixes are sorted. The longest common prefixes then give, for every line, the longest run
that starts there and also starts somewhere earlier.
"""

from __future__ import annotations

from itertools import accumulate
from string import whitespace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from watchmart.llm.corpus import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    select_id_and_text,
    deduplicate_by_id,
    sanitize_text,
    join_findings,
)
from watchmart.llm.ordering import with_running_total
from watchmart.llm.suffix_sorting import (
    SWEEP_RANKS,
    common_prefixes,
    longest_earlier_matches,
    sort_suffixes,
)
from watchmart.llm.tasks import make_batch_udf
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize, materialized

_RESULT_SCHEMA = "text string, n_lines long, n_removed_lines long, removed array<struct<first_line int, n_lines int>>"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Delete every run of lines that also starts earlier: in a document with a smaller id, or higher up in its own.

    Lines end at `\\n` and are compared exactly, blank ones too. A run of any length counts unless all its lines are
    blank, so paragraph breaks between new lines stay. Set `min_lines` or `min_chars` to spare shorter runs. Runs are
    judged on the input, never cross documents, and may overlap their earlier copy. The first occurrence of any line
    stays.

    Returns for each document `doc_id`, the remaining `text` (empty if nothing is left), `n_lines`, `n_removed_lines`
    and the `removed` stretches, with lines numbered from 0. A null text is an empty one, which has one empty line.
    Rows without an id are left out, rows that share one count once (the greatest text), other columns are ignored, and
    no rows give no rows.
    """
    return _rewrite_documents(
        select_id_and_text(documents), min_lines, min_chars
    ).select("doc_id", "outcome.*")


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Like `remove_repeated_lines`, but return the documents with all their columns, and `n_chars` brought up to date.

    A document that loses all but white space is dropped. One that loses nothing is unchanged, even with a null text.
    """
    rewritten = _rewrite_documents(documents, min_lines, min_chars)
    text = col("outcome.text")
    untouched = col("outcome.n_removed_lines") == 0
    changed = col("row").withField("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )
    remaining = rewritten.filter(untouched | text.rlike(r"\S"))
    return remaining.select(
        when(untouched, col("row")).otherwise(changed).alias("row")
    ).select("row.*")


@materialized
def repeated_runs(texts: DataFrame, sweep_ranks: int = SWEEP_RANKS) -> DataFrame:
    """For each document that has any, its maximal `runs` of lines that also start earlier, as `pos` and `length`."""
    suffixes = _stretches_of_repeated_lines(texts)
    symbols = sort_array(collect_list(struct("pos", "rank")))["rank"].alias("symbols")
    sequences = (
        suffixes.filter("end - first > 1").groupBy("doc_id", "first").agg(symbols)
    )
    matches = longest_earlier_matches(
        common_prefixes(sort_suffixes(suffixes), sequences), sweep_ranks
    )

    # Equal suffixes were swept as one. All but the earliest of them match up to the end of their stretch.
    whole = suffixes.selectExpr("doc_id", "pos", "end - pos AS length")
    lengths = (
        matches.union(whole)
        .repartition("doc_id")
        .groupBy("doc_id", "pos")
        .agg(F.min("length").alias("length"))
    )
    by_end = lengths.filter("length > 0").groupBy("doc_id", col("pos") + col("length"))
    maximal = by_end.agg(
        struct(F.min("pos").alias("pos"), F.max("length").alias("length")).alias("run")
    )
    return maximal.groupBy("doc_id").agg(sort_array(collect_list("run")).alias("runs"))


@materialized
def _stretches_of_repeated_lines(texts: DataFrame) -> DataFrame:
    """A line's id is the number of repeated lines with a smaller fingerprint, which makes it a first `rank` too."""
    lines = texts.select("doc_id", posexplode(split("text", "\n")).alias("pos", "line"))
    lines = materialize(lines.select("doc_id", "pos", *fingerprint("line")), "lines")
    repeated = lines.groupBy(*FINGERPRINT_COLUMNS).count().filter("count > 1")
    ids = with_running_total(repeated, FINGERPRINT_COLUMNS, "count", "rank").drop(
        "count"
    )
    stretch = col("pos") - row_number().over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    within = Window.partitionBy("doc_id", "stretch")
    bounds = F.min("pos").over(within).alias("first"), (
        F.max("pos").over(within) + 1
    ).alias("end")
    return (
        lookup_join(lines, ids, FINGERPRINT_COLUMNS)
        .withColumn("stretch", stretch)
        .select("doc_id", "pos", *bounds, "rank")
    )


def _rewrite_documents(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    documents = deduplicate_by_id(documents)
    rows = join_findings(
        documents.select("doc_id", struct("*").alias("row")),
        repeated_runs(select_id_and_text(documents)),
    )
    delete = make_batch_udf(
        lambda text, runs: _remove_line_runs(text, runs or [], min_lines, min_chars),
        _RESULT_SCHEMA,
    )
    # Declared nondeterministic, the function is not run a second time for a filter on its result.
    return rows.withColumn(
        "outcome", delete.asNondeterministic()(sanitize_text("row.text"), "runs")
    )


def _remove_line_runs(
    text: str, runs: list[dict[str, int]], min_lines: int, min_chars: int
) -> tuple:
    lines = text.split("\n")
    chars = list(accumulate(map(len, lines), initial=0))
    stretches: list[list[int]] = []
    for run in runs:
        first, end = run["pos"], run["pos"] + run["length"]
        if end - first < min_lines or chars[end] - chars[first] < min_chars:
            continue
        if not any(lines[number].strip(whitespace) for number in range(first, end)):
            continue
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = end
        else:
            stretches.append([first, end])
    edges = [0, *(edge for stretch in stretches for edge in stretch), len(lines)]
    kept = [
        line for first, end in zip(edges[::2], edges[1::2]) for line in lines[first:end]
    ]
    return (
        "\n".join(kept),
        len(lines),
        len(lines) - len(kept),
        [(first, end - first) for first, end in stretches],
    )
