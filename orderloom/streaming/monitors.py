"""Streaming jobs that monitor incoming batches for late-arriving data and data quality issues."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    unix_date,
    when,
)

from orderloom.functions.times import date_of
from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import ScratchSpace
from orderloom.session import create_small_df
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.update import WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import Pace, start_stream
from orderloom.tables import BATCH, ORDERS, REVIEWS


def _daily_report(order_counts: DataFrame) -> DataFrame:
    """Build the daily report from the `orders` count per purchase date and arrival batch.

    A batch's `horizon` is the latest purchase date across all earlier batches.
    """
    purchase_day = unix_date("purchase_date")
    max_day_by_batch = dict(
        sorted(order_counts.groupBy(BATCH).agg(F.max(purchase_day)).collect())
    )
    horizons = zip(
        max_day_by_batch, [None, *itertools.accumulate(max_day_by_batch.values(), max)]
    )
    horizons = create_small_df(
        order_counts.sparkSession, horizons, f"{BATCH} int, horizon int"
    )
    late_orders = when(col("horizon") > purchase_day, col("orders")).otherwise(0)
    return (
        order_counts.join(horizons, BATCH)
        .groupBy("purchase_date")
        .agg(
            F.sum("orders").alias("qty_orders"),
            F.sum(late_orders).alias("late_orders"),
            F.max(BATCH).alias("complete_at_batch"),
        )
    )


def stream_daily_orders(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain exact order counts per purchase date in `daily_orders`, revising past dates.

    An order is late if an earlier batch contained a later purchase date. A watermark would drop it;
    this job counts it and reports it as late. The report has one row per day and is fully
    overwritten in each micro-batch.
    """
    warehouse = Warehouse.at(spark, location)
    arrival_key = ["purchase_date", BATCH]

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        changes = txn.keep_first_batch(
            "daily_orders_seen", ["order_id", "purchase_date"], batch_df
        )
        deltas = changes.net(
            arrival_key, lambda df: df.selectExpr(*arrival_key, "1L AS orders")
        )
        txn.keep_totals("daily_orders_arrivals", arrival_key, deltas, "orders")
        txn.replace("daily_orders", _daily_report(txn.read("daily_orders_arrivals")))

    stream = (
        pace.read_deliveries(spark, folder, ORDERS)
        .filter("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
        .select(
            "order_id",
            date_of("order_purchase_timestamp").alias("purchase_date"),
            BATCH,
        )
    )
    start_stream(
        "daily_orders", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read("daily_orders")


def _count_review_failures(
    reviews: DataFrame, order_first_batches: DataFrame
) -> DataFrame:
    """Count check failures per batch, provisionally treating every non-null ID as a duplicate."""
    has_null = isnull("review_id") | isnull("order_id") | isnull("review_score")
    order_missing = isnull("order_batch") | (col("order_batch") > col(BATCH))
    return (
        skew_safe_join(reviews, order_first_batches, "order_id", "left")
        .groupBy(BATCH)
        .agg(
            count("*").alias("row_count"),
            count_if(has_null).alias("null_rows"),
            count_if(~col("review_score").between(1, 5)).alias("bad_score_rows"),
            count_if(isnotnull("order_id") & order_missing).alias("orphan_rows"),
            count("review_id").alias("repeated_id_rows"),
        )
    )


def stream_quality_monitor(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Check incoming reviews for nulls, out-of-range scores, unknown orders and duplicate IDs.

    `review_quality` has one row per source batch. The first occurrence of each ID, in its lowest
    batch so far, is excluded from the duplicate count.
    """
    warehouse = Warehouse.at(spark, location)
    orders = TypedDeliveries(spark, folder).rows(ORDERS)
    order_first_batches = orders.groupBy("order_id").agg(
        F.min(BATCH).alias("order_batch")
    )

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        reviews_with_id = batch_df.filter("review_id IS NOT NULL")
        changes = txn.keep_first_batch(
            "review_quality_seen", REVIEWS.key, reviews_with_id
        )
        duplicate_adjustments = changes.net(
            [BATCH], lambda df: df.selectExpr(BATCH, "-1L AS repeated_id_rows")
        )
        failure_counts = _count_review_failures(batch_df, known_orders)
        deltas = failure_counts.unionByName(
            duplicate_adjustments, allowMissingColumns=True
        )
        txn.keep_totals("review_quality", [BATCH], deltas, "row_count")

    stream = pace.read_deliveries(spark, folder, REVIEWS)
    stream = stream.select("review_id", "order_id", "review_score", BATCH)
    with ScratchSpace(spark) as scratch:
        known_orders = scratch.store(order_first_batches)
        start_stream(
            "quality_monitor", stream, warehouse, pace, process_batch
        ).awaitTermination()
    return warehouse.read("review_quality")
