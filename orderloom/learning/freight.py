"""Estimate freight rates per destination state by least squares, using a single aggregation."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, udf

from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging

MIN_LINES = 30
# Exact sufficient statistics for weight (w), price (p) and freight (f). Squared weights are summed
# in two parts, whole kilograms and the remainder, to avoid decimal overflow.
SUMS = {
    "w": "weight_g",
    "p": "price",
    "f": "freight_value",
    "w_kilos": "weight_g * CAST(weight_g DIV 1000 AS DECIMAL(9,0))",
    "w_rest": "weight_g * (weight_g % 1000)",
    "wp": "weight_g * price",
    "wf": "weight_g * freight_value",
    "pp": "price * price",
    "pf": "price * freight_value",
    "ff": "freight_value * freight_value",
}


def _solve_normal_equations(line_count: Column, sums: list[Column]) -> Column:
    """Solve the normal equations, or return null if singular. Fractions make that check exact."""

    @udf(
        "intercept double, per_kg double, per_price double, rmse double", useArrow=True
    )
    def solve(n, *totals):
        n = int(n)
        w, p, f, w_kilos, w_rest, wp, wf, pp, pf, ff = map(Fraction, totals)
        ww = 1000 * w_kilos + w_rest - w * w / n
        pp = pp - p * p / n
        ff = ff - f * f / n
        wp = wp - w * p / n
        wf = wf - w * f / n
        pf = pf - p * f / n
        determinant = ww * pp - wp * wp
        if not determinant:
            return None
        per_gram = (wf * pp - pf * wp) / determinant
        per_price = (pf * ww - wf * wp) / determinant
        intercept = (f - per_gram * w - per_price * p) / n
        mse = (ff - per_gram * wf - per_price * pf) / n
        return (
            float(intercept),
            float(1000 * per_gram),
            float(per_price),
            math.sqrt(mse),
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a downstream filter.
    return solve.asNondeterministic()(line_count, *sums)


def freight_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit freight = intercept + per_kg * kilograms + per_price * price for each customer state.

    States with fewer than 30 order lines, or with no unique solution, are excluded.
    """
    staging = Staging(spark, folder)
    customers = staging.customers("customer_id", "state")
    destinations = skew_safe_join(
        staging.orders("order_id", "customer_id"), customers, "customer_id"
    )
    lines = staging.lines("order_id", "product_id", "price", "freight_value")
    lines = skew_safe_join(
        lines, staging.products("product_id", "weight_g"), "product_id"
    )
    return (
        skew_safe_join(lines, destinations, "order_id")
        .filter(
            "price IS NOT NULL AND freight_value IS NOT NULL AND weight_g IS NOT NULL"
        )
        .groupBy("state")
        .agg(
            count("*").alias("qty_items"),
            *(F.sum(expr(term)).alias(name) for name, term in SUMS.items()),
        )
        .filter(col("qty_items") >= MIN_LINES)
        .withColumn(
            "fit",
            _solve_normal_equations(col("qty_items"), [col(name) for name in SUMS]),
        )
        .select("state", "qty_items", "fit.*")
        .filter("intercept IS NOT NULL")
    )
