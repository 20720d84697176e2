"""Find unmapped search keywords and predict their categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    when,
)

from watchmart import folders
from watchmart.functions.keys import TRAIN, assign_train_holdout_split
from watchmart.functions.text import normalize_keyword
from watchmart.models.search import top_keyword
from watchmart.operators.joins import lookup_join, find_unmatched_groups
from watchmart.workspace import materialize

UNLABELLED = "unlabelled"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def unmapped_keywords(monthly_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return unlabelled normalized keywords with counts of searches, users and user-months as the top search."""
    keyword_counts = materialize(
        monthly_counts.filter("keyword IS NOT NULL").drop("day_mask"), "keyword-months"
    )
    top_keywords = keyword_counts.groupBy("user_id", "month").agg(top_keyword())
    top_flags = top_keywords.selectExpr(
        "user_id", "most_search AS keyword", "1 AS tops"
    )
    per_user = (
        keyword_counts.unionByName(top_flags, allowMissingColumns=True)
        .groupBy(normalize_keyword("keyword").alias("normalized_keyword"), "user_id")
        .agg(F.sum("searches").alias("searches"), count("tops").alias("tops"))
    )
    per_keyword = per_user.groupBy("normalized_keyword").agg(
        F.sum("searches").alias("searches"),
        count("*").alias("users"),
        F.sum("tops").alias("top_search_count"),
    )
    unmapped = find_unmatched_groups(
        per_keyword, labels, ["normalized_keyword"]
    ).filter("normalized_keyword <> ''")
    return unmapped.withColumnRenamed("normalized_keyword", "keyword")


def build_keyword_examples(searches: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every labelled or searched `keyword` in normalized form, with its `split` and `known_category`."""
    searched = searches.select(
        normalize_keyword("keyword").alias("normalized_keyword")
    ).distinct()
    keywords = searched.join(labels, "normalized_keyword", "full").toDF(
        "keyword", "known_category"
    )
    split = when(col("known_category").isNull(), UNLABELLED).otherwise(
        assign_train_holdout_split("keyword")
    )
    return keywords.filter("keyword <> ''").select(
        "keyword", split.alias("split"), "known_category"
    )


def predict_categories(examples: DataFrame) -> DataFrame:
    """Add a `predicted_category` using weighted word votes fitted on the training split only.

    Each word votes for its most frequent category, weighted by the smoothed share of its keywords in that category.
    This down-weights both generic and rare words. Keywords with no known words fall back to the most common
    category. The vocabulary is never collected to the driver, so it can be any size.
    """
    examples = materialize(examples, "keyword-examples")
    training = examples.filter(col("split") == TRAIN)
    word_category_counts = (
        training.select(_explode_words(), "known_category")
        .groupBy("word", "known_category")
        .count()
    )
    word_weights = word_category_counts.groupBy("word").agg(
        _top_label("known_category", "count").alias("category"),
        (F.max("count") / (F.sum("count") + 1)).alias("weight"),
    )

    # Use a hash as the join key so that a long keyword is not repeated for each of its words.
    digest = sha2("keyword", 256).alias("digest")
    votes = lookup_join(
        examples.select(digest, _explode_words()), word_weights, ["word"]
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    scores = votes.groupBy("digest", "category").agg(
        F.sum(col("weight").cast("decimal(7,6)")).alias("score")
    )
    top_categories = scores.groupBy("digest").agg(
        _top_label("category", "score").alias("elected")
    )

    most_common = (
        training.groupBy("known_category")
        .count()
        .agg(_top_label("known_category", "count"))
        .scalar()
    )
    predictions = examples.select("*", digest).join(top_categories, "digest", "left")
    return predictions.select(
        *examples.columns, coalesce("elected", most_common).alias("predicted_category")
    )


def write_new_labels(predictions: DataFrame, folder: str) -> str:
    """Write the predictions for unlabelled keywords to a new subfolder and return its path.

    The output is JSON Lines and can be ingested like any other keyword mapping.
    """
    destination = folders.next_child_path(predictions.sparkSession, folder, "labels")
    new_labels = predictions.filter(col("split") == UNLABELLED).selectExpr(
        "keyword", "predicted_category AS category_std"
    )
    new_labels.dropna().write.json(destination)
    return destination


def _explode_words() -> Column:
    return explode(
        array_distinct(regexp_extract_all("keyword", lit(_WORD_PATTERN), 0))
    ).alias("word")


def _top_label(label_col: str, score_col: str) -> Column:
    """Aggregate to the highest-scoring label, breaking ties by ascending label."""
    return F.min(struct(-col(score_col), label_col))[label_col]
