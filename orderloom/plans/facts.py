"""Denormalized fact table with one row per order, for tools that need a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from orderloom.functions.times import month_of
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.sources.warehouse import Warehouse

# Sort key for an order's reviews: answered_at descending with nulls last, then review_id.
_REVIEW_RANK = (
    "struct(answered_at IS NULL, TIMESTAMP_NTZ '1970-01-01' - answered_at, review_id)"
)


def build_wide_orders(staging: Staging) -> DataFrame:
    """Build the order facts, pre-aggregating items, payments and reviews to avoid join fan-out."""
    item_totals = (
        staging.lines("order_id", "seller_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            count("*").alias("qty_items"),
            count_distinct("seller_id").alias("qty_sellers"),
            F.sum("price").alias("item_total"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    payment_totals = (
        staging.payments("order_id", "payment_value")
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid_total"))
    )
    latest_reviews = (
        staging.reviews("review_id", "order_id", "review_score", "answered_at")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(expr(f"min_by(review_score, {_REVIEW_RANK}) AS review_score"))
    )
    orders = staging.orders("order_id", "customer_id", "order_status", "purchased_at")
    for agg_df in (item_totals, payment_totals, latest_reviews):
        orders = orders.join(agg_df, "order_id", "left")
    customers = staging.customers("customer_id", "customer_unique_id", "state")
    return skew_safe_join(orders, customers, "customer_id", "left").select(
        "order_id",
        "order_status",
        month_of("purchased_at").alias("purchase_month"),
        "customer_unique_id",
        "state",
        coalesce("qty_items", lit(0)).alias("qty_items"),
        coalesce("qty_sellers", lit(0)).alias("qty_sellers"),
        "item_total",
        "freight_total",
        "paid_total",
        "review_score",
    )


def order_facts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the `order_facts` table, partitioned by purchase month, and return it.

    Each row has the order's customer and state, its item and payment totals, and the score of its
    most recently answered review.
    """
    warehouse = Warehouse.at(spark, location)
    facts_df = build_wide_orders(Staging(spark, folder))
    return warehouse.store("order_facts", facts_df, partition_by=("purchase_month",))
