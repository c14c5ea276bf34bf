"""Streaming jobs that maintain aggregates. An updated row retracts its previous contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from orderloom.functions.numbers import money_or_zero, money_total
from orderloom.operators.dedup import current_rows, dedup_sort_key
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.marts import DELIVERY_MEASURES, DELIVERY_METRICS, to_select_exprs
from orderloom.plans.staging import STG_ORDERS, Staging
from orderloom.session import get_shuffle_partitions
from orderloom.sources.update import WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import Pace, start_stream
from orderloom.tables import BATCH, FIRST_BATCH, ORDER_ITEMS, ORDERS, PAYMENTS


def stream_delivery_performance(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update `delivery_mart` from the orders stream.

    The first run stores customer locations in a bucketed lookup table, which is joined only to
    incoming orders. Each order is stored with its location, so it is always retracted from the
    location it was added to. A location is deleted once it has no delivered orders left.
    """
    warehouse = Warehouse.at(spark, location)
    location_cols = ["state", "city"]
    if "delivery_mart_customers" not in warehouse.table_names():
        customer_locations = Staging(spark, folder).customers(
            "customer_id", *location_cols
        )
        buckets = warehouse.buckets or get_shuffle_partitions(spark)
        warehouse.store(
            "delivery_mart_customers",
            customer_locations,
            key=("customer_id",),
            buckets=buckets,
        )
    customers = warehouse.read("delivery_mart_customers")

    def sum_measures(orders: DataFrame) -> DataFrame:
        staged = orders.filter("place IS NOT NULL").selectExpr(
            *STG_ORDERS.expressions(), "place.*"
        )
        agg_exprs = (
            expr(f"sum({sql}) AS {name}") for name, sql in DELIVERY_MEASURES.items()
        )
        return staged.filter("is_delivered").groupBy(*location_cols).agg(*agg_exprs)

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        batch_df = with_customer_location(
            txn.scratch.store(current_rows(batch_df, ORDERS.key)), customers
        )
        deltas = txn.keep_current("delivery_mart_orders", ORDERS.key, batch_df).net(
            location_cols, sum_measures
        )
        totals_changes = txn.keep_totals(
            "delivery_mart_totals", location_cols, deltas, "qty_orders"
        )
        txn.mirror(
            "delivery_mart",
            location_cols,
            totals_changes,
            to_select_exprs(DELIVERY_METRICS),
        )

    stream = pace.read_deliveries(spark, folder, ORDERS)
    start_stream(
        "delivery_performance", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read("delivery_mart")


def with_customer_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `place` to orders, looking up each customer once without shuffling bucketed customers."""
    matched_customers = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "semi"
    )
    locations = matched_customers.select(
        "customer_id", struct("state", "city").alias("place")
    )
    return skew_safe_join(orders, locations, "customer_id", "left").select(
        *orders.columns, "place"
    )


def stream_seller_revenue(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain running sales totals per seller in `seller_sales` from the order items stream.

    Items are first aggregated by seller and order. Inserts and deletes in that intermediate table
    drive each seller's exact distinct order count.
    """
    warehouse = Warehouse.at(spark, location)
    seller_key = ["seller_id"]
    shipment_key = ["seller_id", "order_id"]

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        line_changes = txn.keep_current("seller_sales_lines", ORDER_ITEMS.key, batch_df)
        deltas = line_changes.net(shipment_key, _line_measures)
        shipment_changes = txn.keep_totals(
            "seller_sales_orders", shipment_key, deltas, "qty_items_sold", large=True
        )
        deltas = shipment_changes.net(seller_key, _shipment_measures)
        txn.keep_totals("seller_sales", seller_key, deltas, "qty_items_sold")

    stream = pace.read_deliveries(spark, folder, ORDER_ITEMS)
    start_stream(
        "seller_revenue", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read("seller_sales")


def _line_measures(lines: DataFrame) -> DataFrame:
    return lines.filter("seller_id IS NOT NULL").select(
        "seller_id",
        "order_id",
        lit(1).cast("bigint").alias("qty_items_sold"),
        money_or_zero("price").alias("total_revenue"),
        money_or_zero("freight_value").alias("total_freight"),
    )


def _shipment_measures(shipments: DataFrame) -> DataFrame:
    return shipments.selectExpr(
        "seller_id",
        "qty_items_sold",
        "1L AS qty_orders",
        "total_revenue",
        "total_freight",
    )


def stream_order_payment_match(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Match orders with payments in `order_payment_match`. Unmatched rows never expire.

    `match_state` is 'matched', 'no_payment' or 'no_order', and the two batch columns record when
    each side first arrived. Both streams are unioned and aggregated to one row per order, which
    avoids the buffering that a stream-stream join would need.
    """
    warehouse = Warehouse.at(spark, location)

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        payment_updates = batch_df.select(
            *PAYMENTS.columns, BATCH, col(BATCH).alias(FIRST_BATCH)
        )
        payment_updates = txn.fold(
            "order_payment_match_payments",
            PAYMENTS.key,
            payment_updates,
            _current_payments,
        )
        order_updates = batch_df.filter("is_order").select(
            "order_id",
            col(BATCH).alias("order_batch"),
            dedup_sort_key(["customer_id", "order_status"]).alias("order_version"),
        )
        deltas = payment_updates.net(["order_id", "payment_batch"], _payment_measures)
        parts = deltas.unionByName(order_updates, allowMissingColumns=True)
        txn.fold("order_payment_match", ORDERS.key, parts, _merge_order_payments)

    orders = pace.read_deliveries(spark, folder, ORDERS).select(
        "order_id", "customer_id", "order_status", BATCH, lit(True).alias("is_order")
    )
    payments = pace.read_deliveries(spark, folder, PAYMENTS)
    stream = orders.unionByName(payments, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    start_stream(
        "order_payment_match", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read("order_payment_match").drop("order_version")


def _current_payments(payments: DataFrame) -> DataFrame:
    return current_rows(payments, PAYMENTS.key, first_batch=F.min(FIRST_BATCH))


def _payment_measures(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id",
        col(FIRST_BATCH).alias("payment_batch"),
        lit(1).cast("bigint").alias("qty_payments"),
        money_or_zero("payment_value").alias("paid_total"),
    )


def _merge_order_payments(parts: DataFrame) -> DataFrame:
    """Aggregate any mix of incoming orders, payment deltas and prior results to one row per order."""
    match_state = (
        when(F.min("order_batch").isNull(), "no_order")
        .when(F.min("payment_batch").isNull(), "no_payment")
        .otherwise("matched")
    )
    return parts.groupBy("order_id").agg(
        match_state.alias("match_state"),
        F.min("order_batch").alias("order_batch"),
        F.min("payment_batch").alias("payment_batch"),
        F.min("order_version")["order_status"].alias("order_status"),
        coalesce(F.sum("qty_payments"), lit(0)).alias("qty_payments"),
        money_total("paid_total").alias("paid_total"),
        F.min("order_version").alias("order_version"),
    )
