"""Reports on payment methods, payment reconciliation and seller payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    try_divide,
    when,
)

from orderloom.functions.numbers import MONEY_TOTAL, money_total
from orderloom.functions.times import month_of
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or that lack items or payments.

    Null amounts count as 0. Order lines and payments are unioned and aggregated to avoid a join.
    """
    staging = Staging(spark, folder)
    lines = staging.lines("order_id", "order_item_id", "price", "freight_value")
    payments = staging.payments("order_id", "payment_sequential", "payment_value")
    difference = (col("paid") - col("due")).cast(MONEY_TOTAL)
    status = (
        when(col("payments") == 0, "no_payment")
        .when(col("lines") == 0, "no_items")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        lines.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count("order_item_id").alias("lines"),
            count("payment_sequential").alias("payments"),
            (money_total("price") + money_total("freight_value"))
            .cast(MONEY_TOTAL)
            .alias("due"),
            money_total("payment_value").alias("paid"),
        )
        .select(
            "order_id",
            "due",
            "paid",
            difference.alias("difference"),
            status.alias("status"),
        )
        .filter("status IS NOT NULL")
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, installments and share of value by purchase month and payment type."""
    staging = Staging(spark, folder)
    orders = staging.orders("order_id", "purchased_at").filter(
        "purchased_at IS NOT NULL"
    )
    month_total = (
        F.sum("total_value").over(Window.partitionBy("purchase_month")).cast("double")
    )
    return (
        skew_safe_join(staging.payments(), orders, "order_id")
        .groupBy(month_of("purchased_at").alias("purchase_month"), "payment_type")
        .agg(
            count("*").alias("qty_payments"),
            count_distinct("order_id").alias("qty_orders"),
            money_total("payment_value").alias("total_value"),
            avg("payment_installments").alias("avg_installments"),
        )
        .withColumn(
            "value_share", try_divide(col("total_value").cast("double"), month_total)
        )
    )


def seller_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments pro rata to its sellers, reconciling to the cent.

    Returns one row per seller. `due` is total price plus freight, and `payout` is the total
    allocated. Allocations are proportional to the amount due and truncated to whole cents; each
    order's remainder goes to the seller owed the most. Only positive amounts due on orders with a
    payment are eligible. Payments for orders with no eligible seller are unallocated and reported
    as the `payout` of a row with a null `seller_id`.
    """
    staging = Staging(spark, folder)
    amount_due = (money_total("price") + money_total("freight_value")).cast(MONEY_TOTAL)
    payables = materialize(
        staging.lines("order_id", "seller_id", "price", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(amount_due.alias("due"))
        .filter("seller_id IS NOT NULL AND due > 0")
    )
    payments = staging.payments("order_id", "payment_value").groupBy("order_id")
    order_totals = materialize(
        payables.groupBy("order_id")
        .agg(money_total("due").alias("claimed"))
        .join(
            payments.agg(money_total("payment_value").alias("paid")),
            "order_id",
            "right",
        )
    )
    unallocated = order_totals.filter("claimed IS NULL").selectExpr(
        "0 AS due", "paid AS payout"
    )
    payout_cents_sql = (
        f"{_cents_sql('paid')} * {_cents_sql('due')} DIV {_cents_sql('claimed')}"
    )
    allocations = materialize(
        skew_safe_join(payables, order_totals, "order_id").selectExpr(
            "order_id",
            "seller_id",
            "paid",
            "due",
            f"({payout_cents_sql}) * 0.01 AS payout",
        )
    )
    remainders = allocations.groupBy("order_id").agg(
        expr("min_by(seller_id, struct(-due, seller_id)) AS seller_id"),
        expr("max(paid) - sum(payout) AS payout"),
    )
    return (
        allocations.unionByName(remainders, allowMissingColumns=True)
        .unionByName(unallocated, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(
            count("due").alias("qty_orders"),
            money_total("due").alias("due"),
            money_total("payout").alias("payout"),
        )
    )


def _cents_sql(amount_col: str) -> str:
    return f"CAST({amount_col} * 100 AS DECIMAL(19,0))"
