"""Topic modelling of complaints using latent Dirichlet allocation (LDA) on full review text."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sqrt,
    when,
)

from orderloom.learning.reviews import (
    base_rates,
    count_words_by_class,
    tokenize_reviews,
)
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.ranks import add_row_numbers
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize

# Minimum z-score of a word's frequency in low reviews for it to count as a complaint word.
MIN_LIFT = 2
# Caps the model size. Each complaint word gets its own bucket until the buckets run out.
WORD_BUCKETS = 2**20
TOPIC_ITERATIONS = 15
COMPLAINTS_PER_TASK, MIN_TASKS = 50_000, 8
# Topics whose word weights have at least this cosine similarity are merged as duplicates.
TOPIC_SIMILARITY_THRESHOLD = 0.5
TOP_WORDS_PER_TOPIC = 8
# Fallback topic for reviews that match no fitted topic. It has no top words.
OTHER_TOPIC = -1


def review_complaint_topics(
    spark: SparkSession, folder: str, topics: int = 5
) -> DataFrame:
    """Find up to `topics` complaint topics in reviews scored 1 or 2 and weight them per seller.

    Returns one row per seller and topic. `low_reviews` counts the low reviews with text on orders
    where the seller had a line, `topic_reviews` is the topic's portion of that count, and `weight`
    is its share, summing to 1 per seller. Reviews with no complaint word go to `OTHER_TOPIC`.
    """
    staging = Staging(spark, folder)
    reviews = materialize(tokenize_reviews(staging.reviews()))
    vocabulary = materialize(_build_complaint_vocabulary(reviews))
    complaints = materialize(_extract_complaints(reviews, vocabulary))
    topic_shares = reviews.filter("is_low AND has_text").join(
        complaints, "review_id", "anti"
    )
    topic_shares = topic_shares.selectExpr(
        "order_id", f"{OTHER_TOPIC} AS topic", "1D AS part"
    )
    top_words = []
    if not complaints.isEmpty():
        fitted_shares, top_words = _fit_topics(complaints, vocabulary, topics)
        topic_shares = topic_shares.union(fitted_shares)

    top_words_col = get(lit(top_words).cast("array<array<string>>"), "topic")
    order_topics = topic_shares.groupBy("order_id", "topic").agg(
        count("*").alias("reviews"), F.sum("part").alias("part")
    )
    # Each complaint appears in every fitted topic, so use only the first to avoid double counting.
    unique_review_count = when(col("topic").isin(OTHER_TOPIC, 0), col("reviews"))
    order_sellers = (
        staging.lines("order_id", "seller_id")
        .filter("seller_id IS NOT NULL")
        .distinct()
    )
    return (
        skew_safe_join(order_sellers, order_topics, "order_id")
        .groupBy("seller_id", "topic")
        .agg(F.sum("reviews").alias("reviews"), F.sum("part").alias("topic_reviews"))
        .withColumn(
            "low_reviews",
            F.sum(unique_review_count).over(Window.partitionBy("seller_id")),
        )
        .withColumn("top_words", coalesce(top_words_col, array()))
        .withColumn("weight", col("topic_reviews") / col("low_reviews"))
        .select(
            "seller_id", "topic", "top_words", "low_reviews", "topic_reviews", "weight"
        )
    )


def _build_complaint_vocabulary(reviews: DataFrame) -> DataFrame:
    """Return words overrepresented in low reviews and their bucket (`cell`). Needs no stop list."""
    _, base_rate = base_rates(reviews)
    total_count = col("low") + col("other")
    z_score = (col("low") - total_count * base_rate) / sqrt(
        total_count * base_rate * (1 - base_rate)
    )
    complaint_words = count_words_by_class(reviews).filter(
        (z_score >= MIN_LIFT) | (col("other") == 0)
    )
    ranked_words = add_row_numbers(
        complaint_words.filter("low > 1"), [], [desc("low"), asc("word")]
    )
    return ranked_words.selectExpr(
        "word", "position", f"string(position % {WORD_BUCKETS}) AS cell"
    )


def _extract_complaints(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the low reviews containing complaint words, with those words' buckets as `cells`."""
    review_words = reviews.filter("is_low").select(
        "review_id", "order_id", explode("words").alias("word")
    )
    matches_by_review = skew_safe_join(review_words, vocabulary, "word").groupBy(
        "review_id", "order_id"
    )
    return matches_by_review.agg(collect_list("cell").alias("cells"))


def _fit_topics(
    complaints: DataFrame, vocabulary: DataFrame, topics: int
) -> tuple[DataFrame, list[list[str]]]:
    """Fit LDA and return each complaint's share (`part`) per `topic`, and each topic's top words."""
    terms, _, buckets = zip(
        *sorted(vocabulary.filter(col("position") <= WORD_BUCKETS).collect())
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(buckets), "cells", "features"
    )
    vectorized = materialize(vectorizer.transform(complaints).drop("cells"))
    # LDA draws random numbers per partition. Partitioning and row order therefore depend only on
    # the data, so the topics are reproducible across cluster sizes and settings.
    num_partitions = max(MIN_TASKS, math.ceil(vectorized.count() / COMPLAINTS_PER_TASK))
    partitioned = vectorized.repartition(
        num_partitions, "review_id"
    ).sortWithinPartitions("review_id")

    # Every iteration uses all complaints, so the learning rate decay for mini-batches is not needed.
    lda = LDA(
        k=topics,
        maxIter=TOPIC_ITERATIONS,
        subsamplingRate=1.0,
        learningDecay=1e-9,
        seed=0,
    )
    model = lda.fit(partitioned)
    weights = model.topicsMatrix().toArray().T
    groups = group_similar_topics(weights)
    distributions = model.transform(vectorized).withColumn(
        "mix", vector_to_array(col("topicDistribution"))
    )
    topic_shares = array(
        *(sum(col("mix")[topic] for topic in group) for group in groups)
    )
    top_term_indices = (
        np.argsort(-weights[group].sum(axis=0))[:TOP_WORDS_PER_TOPIC]
        for group in groups
    )
    return (
        distributions.select(
            "order_id", posexplode(topic_shares).alias("topic", "part")
        ),
        [[terms[index] for index in indices] for indices in top_term_indices],
    )


def group_similar_topics(weights: np.ndarray) -> list[list[int]]:
    """Group each topic (a row of word weights) with a larger one if their cosine similarity is high.

    When more topics are requested than the data contains, LDA may split one topic in two.
    """
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    groups: dict[int, list[int]] = {}
    for topic in np.argsort(-weights.sum(axis=1)).tolist():
        similar_topics = (
            other
            for other in groups
            if unit_vectors[topic] @ unit_vectors[other] >= TOPIC_SIMILARITY_THRESHOLD
        )
        groups.setdefault(next(similar_topics, topic), []).append(topic)
    return list(groups.values())
