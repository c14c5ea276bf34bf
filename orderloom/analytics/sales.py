"""Sales reports: revenue by category, product, month and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    last,
    lit,
    row_number,
    struct,
)

from orderloom.functions.numbers import MONEY_TOTAL, money_total, rounded_ratio_sql
from orderloom.functions.times import month_of
from orderloom.operators.dedup import current_rows, smallest_rows
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.totals import sum_by_key
from orderloom.plans.staging import Staging
from orderloom.session import create_small_df
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.tables import BATCH, ORDER_ITEMS, PRODUCTS

# Aggregation levels of the revenue cube, indexed by Spark's grouping_id.
LEVELS = ["month_state", "month", "state", "total"]


def revenue_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and volume by category, using the English name where available.

    Order lines with an unknown or uncategorized product are grouped under a null category.
    """
    staging = Staging(spark, folder)
    products = staging.products("product_id", "category_name")
    products = skew_safe_join(
        products, staging.categories(), "category_name", "left"
    ).select(
        "product_id",
        coalesce("category_name_english", "category_name").alias("category"),
    )
    lines = staging.lines(
        "order_id", "product_id", "seller_id", "price", "freight_value"
    )
    return (
        skew_safe_join(lines, products, "product_id", "left")
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("qty_orders"),
            count_distinct("seller_id").alias("qty_sellers"),
            count("*").alias("qty_items_sold"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight"),
            expr(rounded_ratio_sql("sum(price)", "count(price)", 12, 2)).alias(
                "avg_ticket"
            ),
        )
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of order lines, orders, distinct buyers and revenue over month and state.

    `level` distinguishes subtotals from unknown months or states, since both appear as null. Each
    order has one month and state, so order counts are additive; only buyers need a distinct count.
    """
    staging = Staging(spark, folder)
    order_totals = (
        staging.lines("order_id", "price")
        .groupBy("order_id")
        .agg(count("*").alias("items"), F.sum("price").alias("revenue"))
        .join(staging.orders("order_id", "customer_id", "purchased_at"), "order_id")
        .withColumn("purchase_month", month_of("purchased_at"))
    )
    customers = staging.customers("customer_id", "customer_unique_id", "state")
    cube_df = (
        skew_safe_join(order_totals, customers, "customer_id", "left")
        .cube("purchase_month", "state")
        .agg(
            lit(LEVELS)[grouping_id()].alias("level"),
            F.sum("items").alias("qty_items"),
            count("*").alias("qty_orders"),
            count_distinct("customer_unique_id").alias("qty_buyers"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    # cube() returns no rows for empty input, but the report must always include a grand total.
    default_total = create_small_df(
        spark, [(None, None, "total", 0, 0, 0, None)], cube_df.schema
    )
    return sum_by_key(
        cube_df.union(default_total), ["level", "purchase_month", "state"]
    )


def top_products_per_category(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue in each category, breaking ties by smallest id.

    Each task keeps only its local top N before the shuffle, so large categories do not cause skew.
    """
    staging = Staging(spark, folder)
    rank_window = Window.partitionBy("category_name").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        staging.lines("product_id", "price")
        .groupBy("product_id")
        .agg(money_total("price").alias("revenue"), count("*").alias("qty_items"))
        .join(staging.products("product_id", "category_name"), "product_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("category_name", "position", "product_id", "revenue", "qty_items")
    )


def category_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines and revenue by product category at ingestion and by current category.

    Shows how catalogue updates reclassify historical revenue. This requires catalogue history, so
    `folder` must contain typed input batches. Sales and product versions are unioned into one
    timeline per product, with at most two rows per batch regardless of sales volume.
    """
    deliveries = TypedDeliveries(spark, folder)
    lines = deliveries.deciding(ORDER_ITEMS, ["product_id", "price"])
    sales = (
        current_rows(lines, ORDER_ITEMS.key, arrival=F.min(BATCH))
        .groupBy("product_id", col("arrival").alias(BATCH))
        .agg(count("*").alias("items"), F.sum("price").alias("revenue"))
    )
    catalogue = deliveries.deciding(PRODUCTS, ["product_category_name"])
    product_versions = smallest_rows(catalogue, ["product_id", BATCH]).select(
        "product_id", BATCH, struct("product_category_name").alias("entry")
    )
    product_window = Window.partitionBy("product_id").orderBy(
        BATCH, col("entry").isNull()
    )
    as_of_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_entry = last("entry", ignorenulls=True)
    return (
        sales.unionByName(product_versions, allowMissingColumns=True)
        .withColumns(
            {
                "then": latest_entry.over(as_of_window),
                "now": latest_entry.over(full_window),
            }
        )
        .filter("entry IS NULL")
        .groupBy(
            col("then.product_category_name").alias("category_then"),
            col("now.product_category_name").alias("category_now"),
            col("then").isNotNull().alias("known_then"),
        )
        .agg(F.sum("items").alias("qty_items"), money_total("revenue").alias("revenue"))
    )
