"""Quality filtering with weak supervision: heuristic rules vote, and a label model weights their votes.

A document does not have to pass every rule. It is kept if it fails a single unreliable rule, but rejected if it fails
several reliable ones. Rows are processed only with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, when

from watchmart.llm.corpus import sanitize_text
from watchmart.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from watchmart.llm.text_signals import text_signals
from watchmart.workspace import materialize

# Hard limits: shorter or more repetitive documents are rejected regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function that votes good when `measure` is at or beyond `good`, and bad when at or beyond `bad`.

    It abstains between the thresholds and on documents too short to satisfy `applies`. Both `measure` and `applies`
    are SQL expressions over the fields of `text_signals`.
    """

    name: str
    measure: str
    good: float
    bad: float
    applies: str = "n_words >= 20"

    def vote(self) -> Column:
        scaled_measure = (expr(self.measure) - self.good) / (self.bad - self.good)
        label = when(scaled_measure <= 0, GOOD).when(scaled_measure >= 1, BAD)
        return coalesce(when(expr(self.applies), label), lit(ABSTAIN))


RULES = (
    LabelingRule("symbols", "n_symbols / n_words", good=0.05, bad=0.2),
    LabelingRule("plain_words", "n_plain_words / n_words", good=0.8, bad=0.65),
    LabelingRule("letters", "n_letters / word_chars", good=0.88, bad=0.72),
    LabelingRule("capitals", "n_capitals / word_chars", good=0.12, bad=0.3),
    LabelingRule("outbursts", "n_outbursts / n_words", good=0.01, bad=0.1),
    LabelingRule("function_words", "n_short_words / n_words", good=0.18, bad=0.12),
    LabelingRule("word_length", "word_chars / n_words", good=8, bad=12),
    LabelingRule("repeated_phrases", "n_repeat_words / n_words", good=0.15, bad=0.4),
    LabelingRule("stutter", "n_echo_words / n_words", good=0.05, bad=0.2),
    LabelingRule(
        "vocabulary", "ln(n_distinct_words) / ln(n_words)", good=0.82, bad=0.72
    ),
    LabelingRule(
        "line_endings",
        "n_closed_lines / n_lines",
        good=0.7,
        bad=0.3,
        applies="n_lines >= 3",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines / n_lines",
        good=0.1,
        bad=0.4,
        applies="n_lines >= 3",
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """The fitted label model and a `verdicts` DataFrame with one row per input row.

    `verdicts` contains `document` (a struct of the passthrough columns), the fields of `text_signals`, `votes`,
    `probability` (of good quality), `base_failed` and `kept`.
    """

    verdicts: DataFrame
    model: LabelModel

    def kept(self) -> DataFrame:
        """Return the passthrough columns of the rows that passed the quality filter."""
        return self.verdicts.filter("kept").select("document.*")


def classify_quality(
    documents_df: DataFrame,
    carry: Sequence[str] = ("*",),
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
) -> QualityResult:
    """Apply the labeling rules, estimate their accuracies from all votes, and flag the rows likely to be good.

    Text signals are computed once, and texts are never shuffled. The passthrough columns in `carry` are materialized
    with the signals, so exclude the text unless it is needed downstream.

    Every row is classified and counted, including those with null or duplicate ids. A null or empty text has no words
    and is rejected. The `min_probability` threshold is inclusive. On empty input the model equals its prior. Input
    columns are nested under `document`, so their names cannot collide with output columns.
    """
    if not rules:
        raise ValueError("at least one rule has to vote")
    signals_df = documents_df.select(
        struct(*carry).alias("document"), text_signals(sanitize_text()).alias("signals")
    )
    votes_df = materialize(signals_df, "signals").select("document", "signals.*")
    votes_df = votes_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(votes_df, col("votes"), len(rules))

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    verdicts_df = votes_df.withColumns(
        {
            "probability": model.probability_good(col("votes")),
            "base_failed": base_failed,
        }
    )
    passes_filter = ~col("base_failed") & (col("probability") >= min_probability)
    return QualityResult(verdicts_df.withColumn("kept", passes_filter), model)
