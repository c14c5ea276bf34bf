"""Detect unhappy customers from the words in their reviews. Review text is never truncated."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
)

from orderloom.functions.text import words
from orderloom.functions.times import date_of
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize
from orderloom.sources.warehouse import Warehouse

CUTOFF = date(2025, 7, 1)
MODEL_TABLE = "low_review_model"
# Smoothing pseudo-count per word, split between the classes in proportion to their base rates.
PRIOR_WORD_COUNT = 4


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return staged reviews with a valid score, with an `is_low` label and distinct `words`."""
    text = concat_ws(" ", "comment_title", "comment_message")
    return reviews.filter("review_score BETWEEN 1 AND 5").select(
        "review_id",
        "order_id",
        "created_at",
        (col("review_score") <= 2).alias("is_low"),
        text.rlike(r"\S").alias("has_text"),
        array_distinct(words(text)).alias("words"),
    )


def count_words_by_class(reviews: DataFrame) -> DataFrame:
    """Count the `low` and `other` reviews containing each `word` in `tokenize_reviews` output."""
    return (
        reviews.select("is_low", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("is_low").alias("low"), count_if(~col("is_low")).alias("other"))
    )


def base_rates(reviews: DataFrame) -> tuple[float, float]:
    """Return the low class's smoothed share of all reviews and of all word occurrences."""
    return reviews.selectExpr(
        "(count_if(is_low) + 1) / (count(*) + 2)",
        "coalesce((sum(if(is_low, size(words), 0)) + 1) / (sum(size(words)) + 2), 0.5D)",
    ).first()


def train_low_review_model(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Train naive Bayes on tokenized reviews. Storing it as a table allows any vocabulary size."""
    review_rate, word_rate = base_rates(reviews)
    smoothed_low = col("low") / word_rate + PRIOR_WORD_COUNT
    smoothed_other = col("other") / (1 - word_rate) + PRIOR_WORD_COUNT
    log_ratios = count_words_by_class(reviews).select(
        "word", log(smoothed_low / smoothed_other).alias("evidence")
    )
    prior = {"prior": math.log(review_rate / (1 - review_rate))}
    warehouse.store(MODEL_TABLE, log_ratios, properties=prior)


def score_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Predict `low_probability` for tokenized reviews with the stored model, ignoring unseen words."""
    model = warehouse.table(MODEL_TABLE)
    review_words = reviews.select(
        "review_id", "is_low", explode_outer("words").alias("word")
    )
    log_odds = coalesce(F.sum("evidence"), lit(0.0)) + model.properties["prior"]
    return (
        skew_safe_join(review_words, model.read(), "word", "left")
        .groupBy("review_id", "is_low")
        .agg((1 / (1 + exp(-log_odds))).alias("low_probability"))
    )


def low_review_model(
    spark: SparkSession, folder: str, location: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on reviews with a message from before `cutoff`; predict which later ones score 1 or 2."""
    warehouse = Warehouse.at(spark, location)
    reviews_with_message = (
        Staging(spark, folder).reviews().filter("comment_message != ''")
    )
    reviews = materialize(tokenize_reviews(reviews_with_message))
    is_before_cutoff = date_of("created_at") < cutoff
    train_low_review_model(warehouse, reviews.filter(is_before_cutoff))
    return score_reviews(warehouse, reviews.filter(~is_before_cutoff))
