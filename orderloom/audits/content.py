"""Data quality checks for values that pass all constraints but still distort the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from orderloom.functions.text import normalize_spelling
from orderloom.functions.times import seconds_between
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.ranks import exact_quantiles
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize

# Maps each check to its timestamp columns, in the expected order: (earlier, later).
TIMESTAMP_ORDER_CHECKS = {
    "approval_before_purchase": ("purchased_at", "approved_at"),
    "carrier_before_approval": ("approved_at", "delivered_carrier_at"),
    "delivery_before_carrier": ("delivered_carrier_at", "delivered_customer_at"),
}
STATUS_CHECKS = {
    "delivered_without_time": "is_delivered AND delivered_customer_at IS NULL",
    "time_without_delivered": "is_delivered IS NOT TRUE AND delivered_customer_at IS NOT NULL",
}

OUTLIER_FACTOR = 5
MIN_PRICES = 5
PRICE_BUCKET_WIDTH = 50


def order_timeline_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order and failed timestamp or status consistency check.

    `gap_seconds` is how far the timestamps are out of order; it is null for status violations.
    """

    def build_violation(name: str, condition: Column, gap: Column) -> Column:
        fields = lit(name).alias("fault"), gap.cast("double").alias("gap_seconds")
        return when(condition, struct(*fields))

    violations = array(
        *(
            build_violation(
                name, col(end_col) < col(start_col), seconds_between(end_col, start_col)
            )
            for name, (start_col, end_col) in TIMESTAMP_ORDER_CHECKS.items()
        ),
        *(
            build_violation(name, expr(sql), lit(None))
            for name, sql in STATUS_CHECKS.items()
        ),
    )
    orders = Staging(spark, folder).orders()
    return orders.select("order_id", inline(violations)).filter("fault IS NOT NULL")


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find city names within a state that differ only in accents and whitespace.

    These variants split a city across several rows in the delivery mart. `preferred_city` is the
    most frequent spelling. Spellings are aggregated first, so normalization runs once per spelling
    rather than once per customer.
    """
    spelling_counts = materialize(
        Staging(spark, folder)
        .customers("state", "city")
        .filter("city IS NOT NULL")
        .groupBy("state", "city")
        .agg(count("*").alias("customers"))
        .withColumn("folded", normalize_spelling(col("city")))
    ).withColumn("place", struct("state", "folded"))
    most_frequent = F.min(struct(-col("customers"), "city"))["city"]
    preferred_spellings = (
        spelling_counts.groupBy("place")
        .agg(count("*").alias("spellings"), most_frequent.alias("preferred_city"))
        .filter("spellings > 1")
    )
    variants = skew_safe_join(spelling_counts, preferred_spellings, "place")
    return variants.select("state", "city", "folded", "customers", "preferred_city")


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines priced above 5x or below 1/5 of their product's exact median price.

    Only products with at least five non-null prices and a positive median are checked.
    """
    lines = (
        Staging(spark, folder)
        .lines("order_id", "order_item_id", "product_id", "seller_id", "price")
        .filter("product_id IS NOT NULL AND price IS NOT NULL")
    )
    price = col("price")
    median = col("median_price")
    medians = (
        exact_quantiles(
            lines, ["product_id"], "price", {"median_price": 0.5}, PRICE_BUCKET_WIDTH
        )
        .filter((col("n") >= MIN_PRICES) & (median > 0))
        .select("product_id", median.cast("decimal(13,3)"))
    )
    return (
        skew_safe_join(lines, medians, "product_id")
        .filter((price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median))
        .select(*lines.columns, median)
    )
