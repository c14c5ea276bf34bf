"""Connected components and community detection by iterative graph contraction.

At each level, every node selects itself or a neighbour as its `leader`, and nodes with the same
leader merge, shrinking the graph. Steps use only aggregates and skew-safe joins, so a hub's edges
are spread across tasks. Each level is materialized, so executor loss recomputes only one level.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import ScratchSpace, materialize

# Number of merge candidates per basket at the first level. Doubles at each subsequent level.
INITIAL_CANDIDATES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component (`group`) of each `node` linked to another by the edges (`a`, `b`).

    A node's leader has the smallest hash among itself and its neighbours, rehashed at each level.
    On average this removes at least a quarter of the nodes, so even a long chain needs only
    O(log n) levels (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def select_leaders_by_hash(adjacency: DataFrame, level: int) -> DataFrame:
        def hash_sort_key(node_col: str) -> Column:
            return struct(
                xxhash64(lit(level), node_col).alias("hash"), col(node_col).alias("id")
            )

        leader = F.min(least(hash_sort_key("node"), hash_sort_key("neighbour")))["id"]
        return adjacency.groupBy("node").agg(leader.alias("leader"))

    with ScratchSpace(edges.sparkSession) as scratch:
        leaders_by_level, edges = [], edges.select("a", "b")
        for level in itertools.count():
            edges = scratch.store(edges.filter("a != b"))
            if leaders_by_level and edges.isEmpty():
                return _assign_groups(leaders_by_level)
            adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
            leaders_by_level.append(
                scratch.store(select_leaders_by_hash(adjacency, level))
            )
            edges = _contract_graph(edges, leaders_by_level[-1])


def basket_communities(members: DataFrame) -> DataFrame:
    """Assign each item (`node`) of `memberships` to a `group` by greedy modularity optimization.

    The edge weight between two items is their number of shared baskets, using every membership.
    Each group finds the group with the highest modularity gain and merges into it if that one is
    larger. To avoid generating all pairs, each basket selects as candidates the few groups whose
    degree it accounts for most, and scores its other groups against them. Weights may therefore be
    underestimated, but never overestimated. The candidate limit doubles as the groups halve, and
    merging stops only when every group is a candidate and no merge has a positive gain.
    """
    total_degree = float(members.agg(F.sum(col("size") - 1)).first()[0] or 1)
    members = members.selectExpr("basket", "size", "item AS node", "1L AS items")
    with ScratchSpace(members.sparkSession) as scratch:
        leaders_by_level = []
        for level in itertools.count():
            members, max_candidates = scratch.store(members), INITIAL_CANDIDATES << min(
                level, 28
            )
            leaders_by_level.append(
                scratch.store(
                    _select_leaders_by_gain(members, max_candidates, total_degree)
                )
            )
            if leaders_by_level[-1].filter("node != leader").isEmpty():
                if (
                    members.groupBy("basket")
                    .count()
                    .filter(col("count") > max_candidates)
                    .isEmpty()
                ):
                    return _assign_groups(leaders_by_level)
            with_leaders = skew_safe_join(members, leaders_by_level[-1], "node")
            members = with_leaders.groupBy(
                "basket", "size", col("leader").alias("node")
            )
            members = members.agg(F.sum("items").alias("items"))


def _select_leaders_by_gain(
    members: DataFrame, max_candidates: int, total_degree: float
) -> DataFrame:
    """Select each `node`'s `leader` by modularity gain, given its count of `items` per basket."""
    degrees = members.groupBy("node").agg(expr("sum(items * (size - 1D)) AS degree"))
    members = skew_safe_join(members, degrees, "node")
    candidate_window = Window.partitionBy("basket").orderBy(
        expr("degree / items"), desc("node")
    )
    candidates = members.withColumn("place", row_number().over(candidate_window))
    candidates = candidates.filter(col("place") <= max_candidates).selectExpr(
        "basket", "items AS their_items", "struct(degree, node) AS other"
    )
    gain = col("weight") - col("own.degree") * col("other.degree") / total_degree
    best_merges = (
        skew_safe_join(
            members.withColumn("own", struct("degree", "node")), candidates, "basket"
        )
        .filter("own != other")
        .groupBy("own", "other")
        .agg(expr("sum(double(items) * their_items) AS weight"))
        .withColumn("gain", gain)
        .selectExpr("stack(2, own, other, other, own) AS (own, other)", "gain")
        .groupBy("own")
        .agg(F.max(struct("gain", "other")).alias("best"))
    )
    leader_sql = (
        "if(best.gain > 0 AND best.other > own, best.other.node, own.node) AS leader"
    )
    return best_merges.selectExpr("own.node", leader_sql)


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader and deduplicate the resulting edges."""
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    leader_cols = ("leader_a", "leader_b")
    return edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    ).distinct()


def _assign_groups(leaders_by_level: list[DataFrame]) -> DataFrame:
    """Resolve each `node`'s final `group`, identified by the group's smallest node."""
    labels = materialize(_resolve_labels(leaders_by_level))
    group_ids = labels.groupBy("label").agg(F.min("node").alias("group"))
    return skew_safe_join(labels, group_ids, "label").select("node", "group")


def _resolve_labels(leaders_by_level: list[DataFrame]) -> DataFrame:
    """Return each first-level node with a `label` holding its final level and leader."""
    labels = None
    for level, leaders in reversed(list(enumerate(leaders_by_level))):
        label = struct(lit(level).alias("level"), "leader")
        if labels is not None:
            leaders = skew_safe_join(
                leaders, labels.toDF("leader", "later"), "leader", "left"
            )
            label = coalesce("later", label)
        labels = leaders.select("node", label.alias("label"))
    return labels
