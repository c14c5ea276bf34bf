"""Sketch-based aggregations for metrics that would otherwise require shuffling every value."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from orderloom.analytics.delivery import completed_deliveries
from orderloom.functions.times import SECONDS_PER_DAY, month_of
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import CUSTOMERS, ORDER_ITEMS

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use far less space.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_COLUMNS = {
    ORDER_ITEMS: ("seller_id", "product_id"),
    CUSTOMERS: ("customer_unique_id", "customer_city"),
}
# A heavy hitter accounts for at least 1 / HEAVY_HITTER_DIVISOR of its column's non-null rows.
HEAVY_HITTER_DIVISOR = 200
HASH_BUCKETS = 8192


def approx_distinct_buyers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per seller, for each month and overall (period 'all').

    Writes one HyperLogLog sketch per seller and month to `buyer_sketches`. Sketches can be merged
    across any set of months, which is how the 'all' estimate is computed.
    """
    staging = Staging(spark, folder)
    orders = skew_safe_join(
        staging.orders("order_id", "customer_id", "purchased_at"),
        staging.customers("customer_id", "customer_unique_id"),
        "customer_id",
    ).filter("purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL")
    # Hash the id because sketches ignore empty strings. Hashes are also cheaper to shuffle.
    buyer_hash = xxhash64("customer_unique_id").alias("buyer")
    orders = orders.select(
        "order_id", month_of("purchased_at").alias("month"), buyer_hash
    )
    sketches = (
        skew_safe_join(staging.lines("order_id", "seller_id"), orders, "order_id")
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "month")
        .agg(
            count("*").alias("qty_items"),
            hll_sketch_agg("buyer", REGISTER_BITS).alias("sketch"),
        )
    )
    return estimate_buyers(
        Warehouse.at(spark, location).store("buyer_sketches", sketches)
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct buyers per seller using only the stored sketches."""
    monthly = sketches.withColumn("period", expr("left(string(month), 7)")).drop(
        "month"
    )
    overall = sketches.groupBy("seller_id").agg(
        F.sum("qty_items").alias("qty_items"),
        hll_union_agg("sketch").alias("sketch"),
        lit("all").alias("period"),
    )
    buyer_count = hll_sketch_estimate("sketch").alias("buyers")
    return monthly.unionByName(overall).select(
        "seller_id", "period", "qty_items", buyer_count
    )


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per customer state."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    duration_days = col("seconds").cast("double") / SECONDS_PER_DAY
    estimates = percentile_approx(
        duration_days, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        completed_deliveries(Staging(spark, folder))
        .groupBy("state")
        .agg(
            count("*").alias("qty_orders"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find sellers, products, buyers and cities that make up at least 0.5% of non-null input rows.

    The first pass counts rows in a fixed number of hash buckets. Any bucket containing a heavy
    hitter also meets the threshold, and at most 200 buckets per column can, which bounds the
    broadcast size. The second pass counts only the values in those buckets. There are no false
    negatives, and the reported counts are exact.
    """
    deliveries = TypedDeliveries(spark, folder)
    unpivoted_dfs = (
        deliveries.rows(table).unpivot([], list(columns), "column_name", "value")
        for table, columns in HEAVY_HITTER_COLUMNS.items()
    )
    bucketed_values = (
        functools.reduce(DataFrame.union, unpivoted_dfs)
        .filter("value IS NOT NULL")
        .withColumn("cell", pmod(xxhash64("value"), lit(HASH_BUCKETS)))
    )
    meets_threshold = col("count") * HEAVY_HITTER_DIVISOR >= col("total_rows")
    candidate_buckets = (
        bucketed_values.groupBy("column_name", "cell")
        .count()
        .withColumn(
            "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(meets_threshold)
        .drop("count")
    )
    return (
        bucketed_values.join(broadcast(candidate_buckets), ["column_name", "cell"])
        .groupBy("column_name", "value", "total_rows")
        .count()
        .filter(meets_threshold)
        .select(
            "column_name", "value", col("count").alias("estimated_rows"), "total_rows"
        )
    )
