"""Buyer retention and RFM reports. One buyer can map to multiple customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, month, unix_date, year

from orderloom.functions.numbers import money_total
from orderloom.functions.times import date_of, month_of
from orderloom.operators.ranks import order_statistics
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize

NUM_SCORE_BINS = 5
RANK_BUCKET_WIDTH = 50


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month.

    Returns one row per (`cohort_month`, `months_since`) with at least one order of any status.
    Windows run over monthly aggregates, so partition size is bounded by the number of months
    rather than by buyer activity or cohort size.
    """
    staging = Staging(spark, folder)
    active_months = (
        staging.orders("customer_id", "purchased_at")
        .filter("purchased_at IS NOT NULL")
        .groupBy("customer_id", month_of("purchased_at").alias("month"))
        .count()
        .join(_buyer_records(staging), "customer_id")
        .groupBy("customer_unique_id", "month")
        .agg(F.sum("count").alias("orders"))
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months_since = _month_number("month") - _month_number("cohort_month")
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("qty_orders"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) by quintile, 1 to 5 (best).

    Ties get the same score. A buyer strictly outranks at least k/5 of all n buyers if and only if
    their value exceeds the one at rank ceil(kn/5). Four cutoffs per metric therefore determine
    all scores, which avoids a global sort of the buyers.
    """
    buyers = buyer_activity(Staging(spark, folder))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    ranks = {
        f"cut_{k}": expr(f"({k} * n + {NUM_SCORE_BINS - 1}) DIV {NUM_SCORE_BINS}")
        for k in range(1, NUM_SCORE_BINS)
    }
    statistics = order_statistics(
        metric_values, ["score"], "merit", ranks, RANK_BUCKET_WIDTH
    )
    cutoffs = {row.score: [row[name] for name in ranks] for row in statistics.collect()}

    def compute_score(score_col: str) -> Column:
        return sum(
            (
                (metrics[score_col] > cutoff).cast("int")
                for cutoff in cutoffs.get(score_col, [])
            ),
            lit(1),
        )

    return buyers.withColumns(
        {score_col: compute_score(score_col) for score_col in metrics}
    )


def buyer_activity(staging: Staging) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer from delivered orders.

    Recency is the number of days from the buyer's last purchase to the latest purchase by any
    buyer. The aggregates are materialized, so the result is cheap to reuse.
    """
    lines = staging.lines("order_id", "price")
    buyers = materialize(
        staging.orders("order_id", "customer_id", "is_delivered", "purchased_at")
        .filter("is_delivered AND purchased_at IS NOT NULL")
        .join(
            lines.groupBy("order_id").agg(F.sum("price").alias("spend")),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.max(unix_date(date_of("purchased_at"))).alias("last_day"),
            count("*").alias("orders"),
            F.sum("spend").alias("spend"),
        )
        .join(_buyer_records(staging), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("orders").alias("frequency"),
            money_total("spend").alias("monetary"),
        )
    )
    as_of_day = lit(buyers.agg(F.max("last_day")).first()[0]).cast("int")
    recency = (as_of_day - col("last_day")).alias("recency_days")
    return buyers.select("customer_unique_id", recency, "frequency", "monetary")


def _buyer_records(staging: Staging) -> DataFrame:
    customers = staging.customers("customer_id", "customer_unique_id")
    return customers.filter("customer_unique_id IS NOT NULL")


def _month_number(date_col: str) -> Column:
    return 12 * year(date_col) + month(date_col)
