"""Reports on delivery times, order backlog and the impact of delays on review scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    product,
    sequence,
    unix_date,
    when,
)

from orderloom.functions.numbers import share
from orderloom.functions.times import SECONDS_PER_DAY, date_of, seconds_between
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.ranks import exact_quantiles, running_sum
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize

DURATION_BUCKET_SECONDS = 3600
NEVER_SHIPPED = ("canceled", "unavailable")


def completed_deliveries(staging: Staging) -> DataFrame:
    """Return known customers' delivered orders, with customer `state` and duration in `seconds`."""
    orders = (
        staging.orders()
        .filter(
            "is_delivered AND purchased_at IS NOT NULL AND delivered_customer_at IS NOT NULL"
        )
        .withColumn("seconds", seconds_between("purchased_at", "delivered_customer_at"))
    )
    return skew_safe_join(
        orders, staging.customers("customer_id", "state"), "customer_id"
    )


def delivery_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median and p90 delivery days per lane (seller state, customer state).

    An order is counted once per distinct seller state. Orders without an estimate count as late.
    """
    staging = Staging(spark, folder)
    sellers = staging.sellers("seller_id", "state").withColumnRenamed(
        "state", "seller_state"
    )
    is_on_time = col("delivered_customer_at") <= col("estimated_delivery_at")
    shipments = materialize(
        skew_safe_join(staging.lines("order_id", "seller_id"), sellers, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
        .join(completed_deliveries(staging), "order_id")
        .select(
            "seller_state",
            col("state").alias("customer_state"),
            "seconds",
            when(is_on_time, 1).otherwise(0).alias("on_time"),
        )
    )
    lane_keys = ["seller_state", "customer_state"]
    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    lane_stats = exact_quantiles(
        shipments, lane_keys, "seconds", quantiles, DURATION_BUCKET_SECONDS, ["on_time"]
    )
    return lane_stats.select(
        *lane_keys,
        col("n").alias("qty_orders"),
        *(
            (col(name).cast("double") / SECONDS_PER_DAY).alias(name)
            for name in quantiles
        ),
        (col("on_time") / col("n")).alias("on_time_share"),
    )


def delivery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of orders delivered within `days` calendar days, per customer state.

    The delivery mart only includes delivered orders, which understates delivery times in slow
    regions. This Kaplan-Meier estimate also includes open orders, right-censored at the latest
    purchase date. `waiting` is the number at risk (duration of at least `days`), and `delivered`
    is the number delivered in exactly `days`. Delivered orders with no delivery timestamp are
    excluded rather than censored; `undated` counts them per state. Windows run over daily
    aggregates.
    """
    staging = Staging(spark, folder)
    orders = staging.orders(
        "customer_id", "order_status", "purchased_at", "delivered_customer_at"
    )
    orders = orders.filter(_is_deliverable()).select(
        "customer_id",
        date_of("purchased_at").alias("bought"),
        date_of("delivered_customer_at").alias("arrived"),
        expr(
            "order_status <=> 'delivered' AND delivered_customer_at IS NULL AS is_undated"
        ),
    )
    orders_with_state = skew_safe_join(
        orders, staging.customers("customer_id", "state"), "customer_id", "left"
    )
    order_counts = materialize(
        orders_with_state.groupBy("state", "bought", "arrived", "is_undated").count()
    )
    as_of_day = lit(order_counts.agg(F.max(unix_date("bought"))).first()[0]).cast("int")
    duration_days = coalesce(unix_date("arrived"), as_of_day) - unix_date("bought")
    state_window = Window.partitionBy("state")
    survival_prob = product(1 - col("delivered") / col("waiting"))
    return (
        order_counts.groupBy("state", duration_days.alias("days"))
        .agg(
            expr("sum(if(is_undated, 0, count)) AS ended"),
            expr("sum(if(arrived IS NULL, 0, count)) AS delivered"),
            expr("sum(if(is_undated, count, 0)) AS undated"),
        )
        .withColumn("undated", F.sum("undated").over(state_window))
        .withColumn("waiting", running_sum("ended", state_window.orderBy(desc("days"))))
        .filter("days >= 0 AND delivered > 0")
        .withColumn(
            "delivered_share", 1 - survival_prob.over(state_window.orderBy("days"))
        )
        .select("state", "days", "waiting", "delivered", "delivered_share", "undated")
    )


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by calendar days past the estimated delivery (negative if early).

    Only scores from 1 to 5 are included. `low_share` is the fraction of reviews scoring 1 or 2.
    """
    staging = Staging(spark, folder)
    delay = datediff(date_of("delivered_customer_at"), date_of("estimated_delivery_at"))
    delays = staging.orders().select("order_id", delay.alias("days_late"))
    reviews = (
        staging.reviews("order_id", "review_score", "comment_message")
        .filter("review_score BETWEEN 1 AND 5")
        .withColumn("commented", col("comment_message") != "")
    )
    return (
        skew_safe_join(reviews, delays, "order_id")
        .groupBy("days_late")
        .agg(
            count("*").alias("qty_reviews"),
            avg("review_score").alias("avg_score"),
            share(col("review_score") <= 2).alias("low_share"),
            share("commented").alias("comment_share"),
        )
    )


def open_order_backlog(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Count open and overdue orders at the end of each day, per customer state.

    An order is open from its purchase date through the day before delivery. Each interval emits
    +1 at its start and -1 at its end, and running sums of these deltas give the daily counts.
    This keeps the cost independent of how long orders stay open.
    """
    state_window = Window.partitionBy("state").orderBy("day")
    interval_end = coalesce(date_sub(lead("day").over(state_window), 1), lit(end_date))
    return (
        _backlog_deltas(Staging(spark, folder), start_date)
        .filter(col("day") <= end_date)
        .select(
            "state",
            sequence("day", interval_end).alias("days"),
            F.sum("open_step").over(state_window).alias("open_orders"),
            F.sum("overdue_step").over(state_window).alias("overdue_orders"),
        )
        .filter("open_orders > 0")
        .select(
            explode("days").alias("report_date"),
            "state",
            "open_orders",
            "overdue_orders",
        )
    )


def _is_deliverable() -> Column:
    """Check that an order has a purchase timestamp and is not canceled or unavailable."""
    status = col("order_status")
    return col("purchased_at").isNotNull() & (
        status.isNull() | ~status.isin(*NEVER_SHIPPED)
    )


def _backlog_deltas(staging: Staging, start_date: date) -> DataFrame:
    """Compute the net change in open and overdue order counts per state and day."""
    open_date = greatest(date_of("purchased_at"), lit(start_date))
    overdue_date = date_add(date_of("estimated_delivery_at"), 1)
    orders = (
        staging.orders()
        .filter(_is_deliverable())
        .select(
            "customer_id",
            date_of("delivered_customer_at").alias("ended"),
            open_date.alias("open"),
            when(overdue_date.isNotNull(), greatest(open_date, overdue_date)).alias(
                "overdue"
            ),
        )
    )
    periods = ["open", "overdue"]
    delta_aggs = (
        F.sum(when(col("period") == name, col("step")).otherwise(0)).alias(
            f"{name}_step"
        )
        for name in periods
    )
    return (
        skew_safe_join(
            orders, staging.customers("customer_id", "state"), "customer_id", "left"
        )
        .unpivot(["state", "ended"], periods, "period", "began")
        .filter("began IS NOT NULL AND (ended IS NULL OR ended > began)")
        .selectExpr("state", "period", "stack(2, began, 1, ended, -1) AS (day, step)")
        .groupBy("state", "day")
        .agg(*delta_aggs)
    )
