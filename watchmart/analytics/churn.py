"""Churn prediction: score search users by their risk of not searching in the following month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    when,
)

from watchmart.functions.day_masks import (
    day_count,
    first_day,
    last_day,
    to_day_mask,
    truncate_to_month,
)
from watchmart.functions.keys import TRAIN, assign_train_holdout_split
from watchmart.functions.periods import to_utc_date
from watchmart.settings import DEFAULT_SETTINGS, ReportSettings
from watchmart.workspace import materialize

FEATURE_COLUMNS = ("log_searches", "log_days", "days_since_first", "days_since_last")


def build_churn_examples(
    searches: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a labelled example for each user with a keyword search in the earlier month.

    Features use only that month's data. `churned` is true for users with no keyword search in the later month.
    """
    month = truncate_to_month("day")
    earlier_month = lit(settings.earlier_month)
    in_earlier_month = month == earlier_month
    has_keyword = col("keyword").isNotNull()
    user_stats = (
        searches.withColumn("day", to_utc_date("datetime"))
        .groupBy("user_id")
        .agg(
            count_if(in_earlier_month).alias("searches"),
            bit_or(when(in_earlier_month, to_day_mask("day"))).alias("day_mask"),
            bool_or(in_earlier_month & has_keyword).alias("was_searching"),
            bool_or((month == settings.later_month) & has_keyword).alias(
                "is_searching"
            ),
        )
    )
    return user_stats.filter("was_searching").select(
        "user_id",
        assign_train_holdout_split("user_id").alias("split"),
        (~col("is_searching")).alias("churned"),
        log("searches").alias("log_searches"),
        log(day_count("day_mask")).alias("log_days"),
        datediff(F.last_day(earlier_month), first_day(earlier_month, "day_mask")).alias(
            "days_since_first"
        ),
        datediff(F.last_day(earlier_month), last_day(earlier_month, "day_mask")).alias(
            "days_since_last"
        ),
    )


def score_churn(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and replace the feature columns with `churn_score`."""
    examples = materialize(examples, "churn-examples")
    return examples.withColumn(
        "churn_score", _fit_logistic_regression(examples.filter(col("split") == TRAIN))
    ).drop(*FEATURE_COLUMNS)


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    user_count, churned_count = train_df.agg(count("*"), count_if("churned")).first()
    if churned_count in (0, user_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((churned_count + 1) / (user_count + 2))
    labelled_df = train_df.select(
        array_to_vector(array(*FEATURE_COLUMNS)).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled_df)
    # Round for reproducible scores: the trailing digits depend on the order in which task results are summed.
    intercept, *weights = (
        float(f"{value:.6g}") for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * col(feature) for weight, feature in zip(weights, FEATURE_COLUMNS)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))
