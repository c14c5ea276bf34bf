"""Reports on seller performance and revenue concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    try_divide,
    unix_date,
)

from orderloom.functions.numbers import MONEY_TOTAL, money_total, share
from orderloom.functions.times import date_of
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.ranks import add_row_numbers
from orderloom.plans.staging import Staging


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery rate, missed deadlines and review scores per seller.

    Each order is counted once per seller. A carrier handover is late if it occurs after the
    earliest shipping deadline of the seller's lines in the order. Null timestamps never count
    as late.
    """
    staging = Staging(spark, folder)
    shipments = (
        staging.lines("order_id", "seller_id", "shipping_limit_at")
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_at").alias("deadline"))
    )
    reviews = (
        staging.reviews("order_id", "review_score")
        .filter("review_score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    is_late_handover = col("delivered_carrier_at") > col("deadline")
    is_late_delivery = col("delivered_customer_at") > col("estimated_delivery_at")
    return (
        skew_safe_join(
            shipments, staging.orders().join(reviews, "order_id", "left"), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("qty_orders"),
            share("is_delivered").alias("delivered_share"),
            count_if(is_late_handover).alias("late_handovers"),
            count_if(is_late_delivery).alias("late_deliveries"),
            coalesce(F.sum("reviews"), lit(0)).alias("qty_reviews"),
            (F.sum("points") / F.sum("reviews")).alias("avg_review_score"),
        )
        .join(staging.sellers("seller_id"), "seller_id")
    )


def seller_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by descending revenue, with cumulative revenue and cumulative share."""
    staging = Staging(spark, folder)
    lines = staging.lines("order_id", "seller_id", "price")
    revenue = (
        skew_safe_join(lines, staging.orders("order_id"), "order_id")
        .groupBy("seller_id")
        .agg(money_total("price").alias("revenue"))
        .join(staging.sellers("seller_id"), "seller_id")
    )
    running_total = col("running_revenue")
    grand_total = col("total_revenue")
    return add_row_numbers(
        revenue, [], [desc("revenue"), asc("seller_id")], ["revenue"]
    ).select(
        "seller_id",
        "revenue",
        "position",
        running_total.cast(MONEY_TOTAL).alias("cumulative_revenue"),
        try_divide(running_total.cast("double"), grand_total.cast("double")).alias(
            "cumulative_share"
        ),
    )


def seller_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling 7- and 30-calendar-day revenue per seller, for days with sales.

    Windows run over daily totals, so partition size is bounded by the number of days rather than
    by the seller's sales volume.
    """
    staging = Staging(spark, folder)
    orders = staging.orders("order_id", "purchased_at").filter(
        "purchased_at IS NOT NULL"
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")

    def compute_rolling_revenue(days: int) -> Column:
        total = F.sum("revenue").over(seller_window.rangeBetween(1 - days, 0))
        return total.cast(MONEY_TOTAL).alias(f"revenue_{days}d")

    return (
        skew_safe_join(
            staging.lines("order_id", "seller_id", "price"), orders, "order_id"
        )
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id", date_of("purchased_at").alias("purchase_date"))
        .agg(
            money_total("price").alias("revenue"),
            count_distinct("order_id").alias("qty_orders"),
        )
        .withColumn("day", unix_date("purchase_date"))
        .select(
            "*",
            compute_rolling_revenue(7),
            compute_rolling_revenue(30),
            (col("day") - lag("day").over(seller_window)).alias("days_since_last_sale"),
        )
        .drop("day")
    )
