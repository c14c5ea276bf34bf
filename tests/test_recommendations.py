"""Tests for recommendations against brute-force results, and for their shuffle volume."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when, xxhash64

from orderloom.learning import recommendations
from orderloom.learning.recommendations import (
    MAX_SMALL_BASKET_SIZE,
    PRIOR_SALES,
    recommend,
)
from orderloom.operators.baskets import memberships, find_frequent_pairs
from orderloom.operators.joins import surrogate_key
from orderloom.scratch import materialize
from orderloom.session import create_small_df
from tests.support import row, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def owned():
    """Map buyers to zero, few or many purchased products. Some have bought every best seller."""
    rng = random.Random(0)
    products = [f"p{n}" for n in range(2 * MAX_SMALL_BASKET_SIZE)]
    baskets = [
        rng.sample(products[:40], rng.choice([0, 1, 1, 2, 3])) for _ in range(3000)
    ]
    baskets += [
        products[:size]
        for size in (MAX_SMALL_BASKET_SIZE, MAX_SMALL_BASKET_SIZE + 1, -20, -4)
    ]
    baskets += [products[-2:], products[-3:-2]]
    return {f"b{n}": set(basket) for n, basket in enumerate(baskets)}


@pytest.fixture(scope="module")
def catalogue(owned):
    return set().union(*owned.values(), ["unsold"]) - {"p7"}


@pytest.fixture(scope="module")
def offers(spark, owned, catalogue):
    purchases = [
        (buyer, product) for buyer, products in owned.items() for product in products
    ]
    purchases += [*purchases[:50], ("b0", None), (None, "p0")]
    return recommend(
        create_small_df(spark, zip([*owned, "b1"]), "customer_unique_id string"),
        create_small_df(
            spark, purchases, "customer_unique_id string, product_id string"
        ),
        create_small_df(spark, zip(catalogue), "product_id string"),
    )


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    children = [node.children().apply(n) for n in range(node.children().size())]
    child_counts = [
        count for child in children for count in get_shuffle_row_counts(child)
    ]
    if node.nodeName() == "Exchange":
        return [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]
    return child_counts


def joined_columns(node) -> set[str]:
    """Return the output column names of all joins in a logical plan."""
    children = [node.children().apply(n) for n in range(node.children().size())]
    output_columns = node.schema().fieldNames() if node.nodeName() == "Join" else []
    return set(output_columns).union(*map(joined_columns, children))


def test_recommendations_match_brute_force_scoring(offers, owned, catalogue):
    sales = Counter(product for products in owned.values() for product in products)
    pair_counts = Counter(
        pair for basket in owned.values() for pair in itertools.permutations(basket, 2)
    )
    num_active_buyers = sum(map(bool, owned.values()))
    expected = []
    for buyer, basket in owned.items():
        candidates = []
        for product in catalogue & sales.keys() - basket:
            co_purchased = [
                other for other in basket if pair_counts[other, product] >= 2
            ]
            confidences = [
                pair_counts[other, product] / (sales[other] + PRIOR_SALES)
                for other in co_purchased
            ]
            score = max([sales[product] / num_active_buyers, *confidences])
            reason = "bought_together" if score in confidences else "best_seller"
            candidates.append((product, score, reason))
        top_k = sorted(candidates, key=lambda candidate: (-candidate[1], candidate[0]))[
            :10
        ]
        expected += [
            (buyer, rank, *candidate) for rank, candidate in enumerate(top_k, start=1)
        ]
    assert sorted(map(tuple, offers.collect())) == sorted(expected)


def test_shuffles_write_fewer_rows_than_recommendation_count(offers):
    count = len(offers.collect())
    assert (
        max(get_shuffle_row_counts(offers._jdf.queryExecution().executedPlan()))
        < count / 2
    )


def test_order_item_to_buyer_joins_output_surrogate_keys(spark, deliver, monkeypatch):
    source_dir = deliver(
        customers=[row("c", "buyer"), row("d", "idle"), row("unnamed")],
        orders=[row("o", "c"), row("n", "unnamed")],
        order_items=[
            row("o", 1, "p"),
            row("o", 1, "q", batch_no=2),
            row("o", 2),
            row("n", 1, "p"),
        ],
        products=[row("p"), row("q")],
    )
    output_columns = set()

    def memberships_spy(df, *columns):
        output_columns.update(joined_columns(df._jdf.queryExecution().optimizedPlan()))
        return memberships(df, *columns)

    monkeypatch.setattr(recommendations, "memberships", memberships_spy)
    actual = recommendations.product_recommendations(spark, source_dir).collect()
    assert actual == [("idle", 1, "q", 1.0, "best_seller")]
    assert {"basket", "item"} <= output_columns and not output_columns & {
        "customer_unique_id",
        "product_id",
    }


def test_pairs_of_rare_products_are_shuffled_once(spark):
    # Baskets are the rows and columns of a grid, so any two items share at most one basket.
    side = 60
    basket_expr = f"explode(array(id DIV {side}, {side} + id % {side})) AS basket"
    df = spark.range(side * side).selectExpr("id", basket_expr)
    members_df = materialize(memberships(df, "basket", "id"))
    with settings(spark, NO_BROADCAST):
        pairs_df = find_frequent_pairs(members_df)
        assert pairs_df.collect() == []
    num_pairs = side * side * (side - 1) // 2
    assert (
        num_pairs
        <= sum(get_shuffle_row_counts(pairs_df._jdf.queryExecution().executedPlan()))
        < 1.5 * num_pairs
    )


def test_surrogate_key_retries_with_new_salt_on_collision(spark, monkeypatch):
    real_hash = xxhash64
    # Stub the hash function so that all IDs collide for the first two salts.
    monkeypatch.setattr(
        F, "xxhash64", lambda salt, c: when(salt > 1, real_hash(c)).otherwise(0)
    )
    ids_df = create_small_df(spark, [("a",), ("b",), (None,)], "id string")
    assert ids_df.select(surrogate_key(ids_df, "id")).distinct().count() == 3
    with pytest.raises(ValueError, match="must not repeat"):
        surrogate_key(ids_df.union(ids_df), "id")
