"""Co-purchase analysis of products and categories. A basket is the set of items in one order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from orderloom.operators.baskets import (
    memberships,
    count_distinct_partners,
    find_frequent_pairs,
)
from orderloom.operators.graphs import basket_communities
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.pagerank import basket_pagerank
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize
from orderloom.session import run_in_parallel, get_shuffle_partitions, create_small_df

# A frequent itemset occurs in at least MIN_BASKETS baskets and 1/MIN_SUPPORT_DIVISOR of the total.
MIN_BASKETS = 5
MIN_SUPPORT_DIVISOR = 1000
ITEMSET_DDL = "categories array<string>, set_size int, baskets bigint, support double"


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    `confidence` is the fraction of product_a's baskets that also contain product_b. `lift` is the
    ratio of observed co-occurrences to the number expected under independence.
    """
    members = materialize(_products_by_order(Staging(spark, data_dir)))
    basket_count = (
        members.groupBy("size").count().agg(expr("sum(count DIV size)")).first()[0] or 0
    )
    return (
        find_frequent_pairs(members)
        .select("item", "partner", "shared", "item_baskets", "partner_baskets")
        .toDF("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("confidence", col("baskets_both") / col("baskets_a"))
        .withColumn("lift", col("confidence") * basket_count / col("baskets_b"))
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's neighbour count and PageRank in the co-purchase graph.

    Two products are neighbours if they share an order, and the edge weight is the number of shared
    orders. Products that were only ever bought alone are excluded. The scores sum to 1.
    """
    order_products = materialize(
        _products_by_order(Staging(spark, data_dir)).filter("size > 1")
    )

    def assign_numeric_ids(column: str) -> DataFrame:
        # Numeric ids are cheaper to shuffle. Materialize them so they are stable across retries.
        ids = order_products.select(column).distinct()
        return materialize(
            ids.withColumn(f"{column}_no", monotonically_increasing_id())
        )

    products, orders = run_in_parallel(spark, assign_numeric_ids, ["item", "basket"])
    members = skew_safe_join(
        skew_safe_join(order_products, products, "item"), orders, "basket"
    )
    members = materialize(
        members.selectExpr("basket_no AS basket", "item_no AS item", "size")
    )
    return (
        count_distinct_partners(members)
        .join(basket_pagerank(members, iterations, damping), "item")
        .join(products.toDF("product_id", "item"), "item")
        .selectExpr("product_id", "partners AS neighbours", "score")
    )


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category itemsets of any size found in at least 5 baskets and 0.1% of all baskets.

    Infrequent categories are dropped before baskets are collected. This bounds the basket length
    without changing the result, since an itemset containing one cannot be frequent.
    """
    staging = Staging(spark, data_dir)
    products = staging.products("product_id", "category_name").filter(
        "category_name IS NOT NULL"
    )
    order_categories = skew_safe_join(
        staging.lines("order_id", "product_id"), products, "product_id"
    )
    order_categories = materialize(
        order_categories.select("order_id", "category_name").distinct()
    )
    basket_count = order_categories.select("order_id").distinct().count()
    min_count = max(MIN_BASKETS, math.ceil(basket_count / MIN_SUPPORT_DIVISOR))
    if basket_count < min_count:
        return create_small_df(spark, [], ITEMSET_DDL)

    frequent_category = when(col("count") >= min_count, col("category_name"))
    baskets = (
        skew_safe_join(
            order_categories,
            order_categories.groupBy("category_name").count(),
            "category_name",
        )
        .groupBy("order_id")
        .agg(collect_list(frequent_category).alias("items"))
    )
    # FP-growth uses ceil(minSupport * basket_count). Subtracting 0.5 makes that exactly min_count.
    min_support = (min_count - 0.5) / basket_count
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(spark)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").cast("array<string>").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-purchased products into communities to validate their categories.

    Returns one row per co-purchased product: its `community_id` (the smallest product_id in it),
    the community's size and most common category, that category's share, and whether the product
    belongs to it. A mismatch where the share is high suggests a miscategorized product.
    """
    staging = Staging(spark, data_dir)
    communities = basket_communities(
        materialize(_products_by_order(staging).filter("size > 1"))
    )
    catalogue = staging.products("product_id", "category_name")
    assignments = communities.toDF("product_id", "community_id").join(
        catalogue, "product_id", "left"
    )
    assignments = materialize(assignments)
    category_count = when(isnotnull("category_name"), struct("count", "category_name"))
    summaries = (
        assignments.groupBy("community_id", "category_name")
        .count()
        .groupBy("community_id")
        .agg(
            F.sum("count").alias("community_size"), F.max(category_count).alias("main")
        )
    )
    return skew_safe_join(assignments, summaries, "community_id").select(
        "product_id",
        "category_name",
        "community_id",
        "community_size",
        col("main.category_name").alias("main_category"),
        (col("main.count") / col("community_size")).alias("main_category_share"),
        (col("category_name") == col("main.category_name")).alias("in_main_category"),
    )


def _products_by_order(staging: Staging) -> DataFrame:
    return memberships(
        staging.lines("order_id", "product_id"), "order_id", "product_id"
    )
