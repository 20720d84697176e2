"""Weak supervision label model that estimates each voter's accuracy without ground-truth labels.

Implements the model of Dawid and Skene (1979). Each row is either good or bad. Voters are conditionally independent
given that class, and each has separate accuracies on good and bad rows. Abstentions carry no information. Each
expectation-maximization (EM) iteration runs as a single aggregation over the distinct vote patterns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from watchmart.workspace import materialize, scratch_scope

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their weight as a pseudo-count of rows. A heuristic rarely rejects a good row, but detects only some kinds
# of bad rows. The priors also determine which of the two latent classes is the good one.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.35
PRIOR_ROWS = 10.0


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given an array with one vote per voter."""
        accuracies = list(zip(self.accuracy_on_good, self.accuracy_on_bad))
        # A voter no better than chance is ignored rather than inverted.
        good_weights = _numbers(
            [max(0.0, math.log(good / (1 - bad))) for good, bad in accuracies]
        )
        bad_weights = _numbers(
            [min(0.0, math.log((1 - good) / bad)) for good, bad in accuracies]
        )

        def log_likelihood_ratio(vote: Column, voter: Column) -> Column:
            return (
                when(vote == GOOD, good_weights[voter])
                .when(vote == BAD, bad_weights[voter])
                .otherwise(0.0)
            )

        prior_logit = lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1
            + exp(
                -aggregate(
                    transform(votes, log_likelihood_ratio),
                    prior_logit,
                    lambda acc, x: acc + x,
                )
            )
        )

    def distance(self, other: LabelModel) -> float:
        params, other_params = (
            (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
            for model in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def fit_label_model(
    df: DataFrame, votes: Column, n_voters: int, tolerance: float = 1e-3
) -> LabelModel:
    """Fit the model to the votes on all rows, running EM until no parameter changes by more than `tolerance`."""
    model = LabelModel(
        PRIOR_GOOD_SHARE,
        (PRIOR_ACCURACY_ON_GOOD,) * n_voters,
        (PRIOR_ACCURACY_ON_BAD,) * n_voters,
    )
    with scratch_scope():
        pattern_counts = materialize(df.groupBy(votes.alias("votes")).count(), "votes")
        while True:
            previous, model = model, _run_em_step(model, pattern_counts)
            if model.distance(previous) <= tolerance:
                return model


def _run_em_step(model: LabelModel, pattern_counts: DataFrame) -> LabelModel:
    expected_counts = pattern_counts.withColumn(
        "good", col("count") * model.probability_good(col("votes"))
    )
    votes = expected_counts.select(
        "count", "good", posexplode("votes").alias("voter", "vote")
    )
    vote_counts = (
        votes.groupBy("voter", "vote")
        .agg(F.sum("good"), F.sum(col("count") - col("good")))
        .collect()
    )
    good_counts = {(voter, vote): count for voter, vote, count, _ in vote_counts}
    bad_counts = {(voter, vote): count for voter, vote, _, count in vote_counts}
    voters = range(len(model.accuracy_on_good))

    def estimate_accuracies(
        counts: dict[tuple[int, int], float], label: int, prior: float
    ) -> tuple[float, ...]:
        return tuple(
            _smoothed_rate(
                counts.get((voter, label), 0), counts.get((voter, -label), 0), prior
            )
            for voter in voters
        )

    return LabelModel(
        _smoothed_rate(
            sum(good_counts.values()) / len(voters),
            sum(bad_counts.values()) / len(voters),
            PRIOR_GOOD_SHARE,
        ),
        estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
        estimate_accuracies(bad_counts, BAD, PRIOR_ACCURACY_ON_BAD),
    )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * PRIOR_ROWS) / (successes + failures + PRIOR_ROWS)


def _numbers(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{value:.9f}D' for value in values)})")
