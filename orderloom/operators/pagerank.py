"""Weighted PageRank on the graph of items linked by shared baskets.

Item-to-item edges are never built. An item's weighted degree is the sum of (size - 1) over its
baskets, and from each basket it receives all members' contributions minus its own. Scores propagate
from items to baskets and back in time linear in the memberships, regardless of basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, sequence, when

from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import ScratchSpace, materialize
from orderloom.session import get_shuffle_partitions

CHECKPOINT_INTERVAL = 5
MIN_HOT_KEY_ENTRIES = 100_000


class SparseMatrix:
    """Entries (`source`, `target`, `weight`), partitioned once and cached for repeated multiplication.

    A source with more entries than both `min_hot` and half an average partition is salted across
    all partitions. Such hot keys number fewer than twice the partitions, so are safe to collect.
    """

    def __init__(self, entries: DataFrame, entry_count: int, min_hot: int):
        num_partitions = get_shuffle_partitions(entries.sparkSession)
        hot_threshold = max(entry_count / (2 * num_partitions), min_hot)
        hot_keys = []
        if entry_count > hot_threshold:
            hot_key_counts = (
                entries.groupBy("source").count().filter(col("count") > hot_threshold)
            )
            hot_keys = [row.source for row in hot_key_counts.collect()]
        self._salts = when(col("source").isin(hot_keys), num_partitions).otherwise(1)
        self._key = ["source", "salt"] if hot_keys else ["source"]
        salted = entries.withColumn("salt", pmod(F.hash("target"), self._salts))
        self._entries = salted.repartition(num_partitions, *self._key)

    def __enter__(self) -> SparseMatrix:
        self._entries.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._entries.unpersist()

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply by a (`source`, `value`) vector and return a vector with the same columns."""
        if "salt" in self._key:
            vector = vector.withColumn(
                "salt", explode(sequence(lit(0), self._salts - 1))
            )
        return (
            self._entries.join(vector.hint("shuffle_hash"), self._key)
            .groupBy("target")
            .agg(expr("sum(weight * value) AS value"))
            .toDF("source", "value")
        )


def basket_pagerank(
    members: DataFrame,
    iterations: int,
    damping: float,
    min_hot: int = MIN_HOT_KEY_ENTRIES,
) -> DataFrame:
    """Return each `item`'s PageRank `score` after exactly `iterations` steps from uniform scores.

    `members` has one row per `basket` and `item`, both non-negative integers, with the basket's
    `size` (at least 2). It is read several times, so it should be materialized.
    """
    with ScratchSpace(members.sparkSession) as scratch:
        item_stats = scratch.store(
            members.groupBy("item").agg(
                count("*").alias("baskets"), F.sum(col("size") - 1).alias("link_weight")
            )
        )
        item_count, member_count = item_stats.agg(count("*"), F.sum("baskets")).first()
        if not item_count:
            return members.selectExpr("item", "double(0) AS score")
        # Cancel each item's own contribution using a synthetic basket with a negative weight.
        edges = members.selectExpr("item", "basket", "1L AS share")
        edges = edges.union(item_stats.selectExpr("item", "~item", "-baskets"))
        outgoing_edges = skew_safe_join(edges, item_stats, "item").selectExpr(
            "item AS source", "basket AS target", "1 / link_weight AS weight"
        )
        incoming_edges = edges.selectExpr(
            "basket AS source", "item AS target", "double(share) AS weight"
        )
        entry_count = member_count + item_count
        with (
            SparseMatrix(outgoing_edges, entry_count, min_hot) as to_baskets,
            SparseMatrix(incoming_edges, entry_count, min_hot) as to_items,
        ):
            scores = item_stats.select("item", lit(1 / item_count)).toDF(
                "source", "value"
            )
            damped_score = (1 - damping) / item_count + damping * col("value")
            for iteration in range(iterations):
                if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                    scores = scratch.store(scores)
                scores = to_items.times(to_baskets.times(scores)).withColumn(
                    "value", damped_score
                )
            return materialize(scores.toDF("item", "score"))
