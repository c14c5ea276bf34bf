"""Product recommendations based on co-purchases and popularity.

The model is a set of ranked lists. Each product has a co-purchase list: the products that two or
more of its buyers also bought, in any of their orders. An additional list ranks the best sellers.
A product's score for a buyer is its maximum score across that buyer's lists.

Buyers are never scored against the full catalogue. For a buyer who owns k products, the top ten
lie within the first 10 + k entries of each list, so truncating there gives the exact result. Most
buyers have small baskets, and their candidates are merged into one row per buyer. Candidates for
large baskets are distributed across tasks. Counts and pairs use compact surrogate keys, not ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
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
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    transform,
)

from orderloom.operators.baskets import memberships, find_frequent_pairs
from orderloom.operators.joins import build_key_hasher, skew_safe_join, surrogate_key
from orderloom.operators.ranks import add_row_numbers
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize
from orderloom.session import get_shuffle_partitions
from orderloom.tables import ORDER_ITEMS

# Smoothing pseudo-count for co-purchase scores, treated as extra sales of the product on its own.
PRIOR_SALES = 20
# Lists are split into pages of this many entries to distribute long scans across tasks.
PAGE_SIZE = 16
# Buyers with at most this many products have all their candidates merged into a single row.
MAX_SMALL_BASKET_SIZE = 64

_BUYER = "customer_unique_id"
_LIST_KEY = ["reason", "subject"]


@dataclass(frozen=True)
class SurrogateKeys:
    """Distinct `people` and `products`, with expressions mapping ids to `basket` and `item` keys."""

    people: DataFrame
    products: DataFrame
    basket: Column
    item_of: Callable[[Column | str], Column]

    @classmethod
    def of(cls, buyers: DataFrame, lines: DataFrame) -> SurrogateKeys:
        """Build keys for `buyers` (flagged as `listed`) and every buyer and product in `lines`."""
        all_buyers = buyers.select(_BUYER, lit(True).alias("listed"))
        if _BUYER in lines.columns:
            all_buyers = all_buyers.union(lines.select(_BUYER, lit(False)))
        all_buyers = materialize(
            all_buyers.groupBy(_BUYER).agg(F.max("listed").alias("listed"))
        )
        products = materialize(lines.select("product_id").dropna().distinct())
        basket = surrogate_key(all_buyers, _BUYER).alias("basket")
        return cls(
            all_buyers, products, basket, build_key_hasher(products, "product_id")
        )

    @property
    def item(self) -> Column:
        return self.item_of("product_id").alias("item")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unpurchased products to every buyer, including buyers with no purchases.

    Returns one row per buyer and `position`, with the product's `score` and a `reason`: either
    'bought_together' (with a product the buyer owns) or 'best_seller'.
    """
    staging = Staging(spark, folder)
    buyers = staging.customers("customer_unique_id").dropna()
    keys = SurrogateKeys.of(buyers, staging.versions(ORDER_ITEMS))
    lines = buyer_purchases(staging, keys.basket, keys.item)
    return recommend(buyers, lines, staging.products("product_id"), keys=keys)


def buyer_purchases(
    staging: Staging, buyer: Column | str = _BUYER, product: Column | str = "product_id"
) -> DataFrame:
    """Return the buyer and product, as ids or derived keys, of every order line that has both."""
    customers = (
        staging.customers("customer_id", _BUYER).dropna().select("customer_id", buyer)
    )
    orders = skew_safe_join(
        staging.orders("order_id", "customer_id"), customers, "customer_id"
    )
    lines = staging.lines("order_id", "product_id").dropna().select("order_id", product)
    return skew_safe_join(lines, orders, "order_id").select(
        customers.columns[1], lines.columns[1]
    )


def recommend(
    buyers: DataFrame,
    lines: DataFrame,
    catalogue: DataFrame,
    top_n: int = 10,
    keys: SurrogateKeys | None = None,
) -> DataFrame:
    """Return the `top_n` products for each buyer, given `lines` in the `buyer_purchases` schema.

    Only `catalogue` products with at least one purchase are recommended. If precomputed `keys` are
    passed for these buyers, `lines` must contain those keys instead of the ids.
    """
    if keys is None:
        lines = lines.select(_BUYER, "product_id").dropna()
        keys = SurrogateKeys.of(buyers, lines)
        lines = lines.select(keys.basket, keys.item)
    all_buyers = keys.people.select("*", keys.basket)
    products = keys.products.select("*", keys.item)
    basket_items = materialize(memberships(lines, "basket", "item"))

    eligible_products = skew_safe_join(
        products, catalogue.select("product_id"), "product_id", "semi"
    )
    scores = skew_safe_join(
        _co_purchase_scores(basket_items).unionByName(_popularity_scores(basket_items)),
        eligible_products,
        "item",
    )
    entries = materialize(
        add_row_numbers(scores.drop("item"), _LIST_KEY, _score_ordering())
    )

    is_large_basket = col("size") > MAX_SMALL_BASKET_SIZE
    large_basket_items = materialize(basket_items.filter(is_large_basket))
    large_baskets = materialize(large_basket_items.select("basket", "size").distinct())
    small_basket_buyers = all_buyers.join(large_baskets, "basket", "anti")
    large_basket_buyers = materialize(all_buyers.join(large_baskets, "basket"))
    recommendations = _recommend_for_small_baskets(
        small_basket_buyers,
        basket_items.filter(~is_large_basket),
        keys.item_of,
        entries,
        top_n,
    )
    entries = entries.select("*", keys.item).drop("product_id")
    return recommendations.union(
        _recommend_paginated(
            large_basket_buyers, large_basket_items, products, entries, top_n
        )
    )


def _score_ordering() -> list[Column]:
    return [desc("score"), asc("product_id")]


def _co_purchase_scores(basket_items: DataFrame) -> DataFrame:
    """Score each product by the smoothed fraction of the `subject`'s buyers who also bought it."""
    symmetric_pairs_expr = (
        "stack(2, item, partner, item_baskets, partner, item, partner_baskets)"
    )
    pairs = find_frequent_pairs(basket_items)
    pairs = pairs.selectExpr(
        f"{symmetric_pairs_expr} AS (subject, other, buyers)", "shared"
    )
    return pairs.selectExpr(
        "'bought_together' AS reason",
        "subject",
        "other AS item",
        f"shared / (buyers + {PRIOR_SALES}) AS score",
    )


def _popularity_scores(basket_items: DataFrame) -> DataFrame:
    """Score each product by the fraction of all buyers who bought it."""
    num_buyers = basket_items.agg(expr("round(sum(1 / size))")).first()[0] or 1
    scores = basket_items.groupBy("item").agg((count("*") / num_buyers).alias("score"))
    return scores.selectExpr(
        "'best_seller' AS reason", "0L AS subject", "item", "score"
    )


def _recommend_for_small_baskets(
    buyers: DataFrame,
    basket_items: DataFrame,
    item_key_fn: Callable,
    entries: DataFrame,
    top_n: int,
) -> DataFrame:
    """Recommend products to `buyers` with small baskets, whose candidates fit in a single row."""
    entries = entries.filter(col("position") <= MAX_SMALL_BASKET_SIZE + top_n)
    entry_struct = expr(
        "struct(-score AS rank, product_id, reason = 'best_seller' AS best_seller)"
    )
    top_entries = sort_array(collect_list(entry_struct)).alias("head")
    best_sellers = entries.filter("reason = 'best_seller'").agg(top_entries)
    entries_by_item = entries.filter("reason = 'bought_together'").groupBy(
        col("subject").alias("item")
    )
    best_sellers_expr = f"slice(head, 1, if(listed, size(owned) + {top_n}, 0))"
    # A product's first entry has its top score, and `array_except` keeps first occurrences in order.
    top_items_expr = f"slice(array_except(candidates, owned), 1, {top_n})"
    return (
        _gather_top_candidates(
            buyers, basket_items, entries_by_item.agg(top_entries), top_n
        )
        .crossJoin(best_sellers)
        .selectExpr(
            _BUYER,
            "owned",
            f"sort_array(concat(companions, {best_sellers_expr})) AS merged",
        )
        .withColumn(
            "candidates",
            transform("merged", lambda entry: item_key_fn(entry.product_id)),
        )
        .selectExpr("*", f"posexplode({top_items_expr}) AS (place, item)")
        .withColumn("entry", expr("merged[int(array_position(candidates, item)) - 1]"))
        .selectExpr(
            _BUYER,
            "place + 1 AS position",
            "entry.product_id",
            "-entry.rank AS score",
            "if(entry.best_seller, 'best_seller', 'bought_together') AS reason",
        )
    )


def _gather_top_candidates(
    buyers: DataFrame, basket_items: DataFrame, top_entries: DataFrame, top_n: int
) -> DataFrame:
    """Collect each buyer's `owned` products and the `companions` that could reach their `top_n`.

    Single-product buyers join directly to that product's list. Only the remaining buyers require
    shuffling the lists by basket.
    """
    # No product is in its own list, so a buyer owns at most `size` - 1 of its entries.
    candidates_expr = f"slice(head, 1, int(size) - 1 + {top_n}) AS companions"
    single_item_baskets = basket_items.filter("size = 1")
    single_item_candidates = skew_safe_join(
        buyers.join(single_item_baskets, "basket"), top_entries, "item", "left"
    ).selectExpr(_BUYER, "listed", "array(item) AS owned", candidates_expr)
    multi_item_candidates = (
        skew_safe_join(basket_items.filter("size > 1"), top_entries, "item", "left")
        .selectExpr("basket", "item", candidates_expr)
        # These groups are small, so partial aggregation before the shuffle would only add a sort.
        .repartition(get_shuffle_partitions(buyers.sparkSession), "basket")
        .groupBy("basket")
        .agg(
            collect_list("item").alias("owned"),
            flatten(collect_list("companions")).alias("companions"),
        )
    )
    remaining_buyers = buyers.join(single_item_baskets, "basket", "anti").join(
        multi_item_candidates, "basket", "left"
    )
    coalesced_cols = {name: coalesce(name, array()) for name in ("owned", "companions")}
    return single_item_candidates.unionByName(
        remaining_buyers.drop("basket")
    ).withColumns(coalesced_cols)


def _recommend_paginated(
    buyers: DataFrame,
    basket_items: DataFrame,
    products: DataFrame,
    entries: DataFrame,
    top_n: int,
) -> DataFrame:
    """Recommend products to `buyers` with baskets of any size, using one row per candidate entry."""
    rank_window = Window.partitionBy("basket").orderBy(*_score_ordering())
    candidates = (
        _join_candidate_lists(buyers.filter("listed"), basket_items, entries, top_n)
        .groupBy("basket", "item")
        .agg(
            F.max("score").alias("score"),
            expr("max(score) FILTER (WHERE reason = 'bought_together') AS together"),
        )
        .join(basket_items, ["basket", "item"], "anti")
    )
    return (
        skew_safe_join(candidates, products, "item")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn(
            "reason", expr("if(together = score, 'bought_together', 'best_seller')")
        )
        .join(buyers, "basket")
        .select(_BUYER, "position", "product_id", "score", "reason")
    )


def _join_candidate_lists(
    buyers: DataFrame, basket_items: DataFrame, entries: DataFrame, top_n: int
) -> DataFrame:
    """Join each buyer to the list entries that could reach their `top_n`.

    The best-seller list is a hot key, so lookups are salted and each page is replicated per salt.
    """
    list_sizes = entries.filter("position = 1 AND reason = 'bought_together'")
    co_purchase_lookups = skew_safe_join(
        basket_items.withColumnRenamed("item", "subject"),
        list_sizes.select(*_LIST_KEY, "group_size"),
        "subject",
    ).selectExpr("basket", *_LIST_KEY, f"least(group_size, size + {top_n}) AS depth")
    best_seller_lookups = buyers.selectExpr(
        "basket", "'best_seller' AS reason", "0L AS subject", f"size + {top_n} AS depth"
    )
    num_salts = 4 * get_shuffle_partitions(buyers.sparkSession)
    page_lookups = materialize(
        co_purchase_lookups.union(best_seller_lookups)
        .withColumn("page", explode(expr(f"sequence(0, (depth - 1) DIV {PAGE_SIZE})")))
        .withColumn("salt", pmod("basket", lit(num_salts)))
    )
    join_keys = [*_LIST_KEY, "page", "salt"]
    pages = entries.withColumn("page", expr(f"(position - 1) DIV {PAGE_SIZE}"))
    pages = page_lookups.select(*join_keys).distinct().join(pages, [*_LIST_KEY, "page"])
    return page_lookups.join(pages, join_keys).filter("position <= depth")
