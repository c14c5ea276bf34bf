"""Top-down weekly demand forecast: marketplace trend and seasonality, scaled by category share.

Individual categories are too noisy to fit their own trends. Only the marketplace series, with one
value per calendar week, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
)

from orderloom.functions.times import date_of
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.scratch import materialize

FIRST_WEEK = date(2025, 9, 1)
# Exponential decay: the weight of each week relative to the following week.
TREND_DECAY = 0.98
SHARE_DECAY = 0.98
WEEKS_PER_YEAR = 52
# Exponent applied to last year's actual-to-trend ratio to get the seasonal factor.
SEASONAL_WEIGHT = 0.5
# Orders with this many lines get half weight; much larger orders get almost none.
BULK_LINES = 40
# A week whose residual is this many times the median absolute residual gets about half weight.
OUTLIER_SCALE = 3
IRLS_ITERATIONS = 10


def marketplace_forecast(history: Mapping[int, float], weeks: int) -> list[float]:
    """Forecast units for weeks 0, 1, ... from weeks -1, -2, ...; missing weeks count as zero.

    The linear trend is fitted with Cauchy loss, which makes it robust to outlier weeks.
    """
    past_weeks = np.arange(min(history, default=-1), 0)
    units = np.array([history.get(week, 0) for week in past_weeks], dtype=float)
    degree = 1 if len(past_weeks) >= weeks else 0
    weights = 1.0
    for _ in range(IRLS_ITERATIONS):
        trend = np.poly1d(
            np.polyfit(
                past_weeks, units, degree, w=np.sqrt(weights * TREND_DECAY**-past_weeks)
            )
        )
        residuals = np.abs(units - trend(past_weeks))
        weights = 1 / (
            1
            + (residuals / (OUTLIER_SCALE * np.median(residuals[-WEEKS_PER_YEAR:]) + 1))
            ** 2
        )

    def get_seasonal_factor(week: int) -> float:
        year_ago = week - WEEKS_PER_YEAR
        if not past_weeks[0] <= year_ago < 0 or trend(year_ago) < 1:
            return 1.0
        return (
            (history.get(year_ago, 0) + 1) / (trend(year_ago) + 1)
        ) ** SEASONAL_WEIGHT

    return [
        float(max(trend(week), 0) * get_seasonal_factor(week)) for week in range(weeks)
    ]


def category_demand_forecast(
    spark: SparkSession, folder: str, first_week: date = FIRST_WEEK, weeks: int = 8
) -> DataFrame:
    """Forecast weekly units per category, alongside the actual units sold.

    The forecast starts on `first_week`, a Monday. Only earlier purchases are used for training.
    """
    weekly_df = materialize(_weekly_units(Staging(spark, folder), first_week))
    train_df = weekly_df.filter("week < 0")
    history = dict(train_df.groupBy("week").sum("demand").collect())
    last_week = max(history, default=0)
    weighted_demand = col("demand") * F.pow(lit(SHARE_DECAY), last_week - col("week"))
    weighted_total = (
        sum(
            units * SHARE_DECAY ** (last_week - week) for week, units in history.items()
        )
        or 1
    )
    forecast = lit(marketplace_forecast(history, weeks))
    return (
        train_df.groupBy("category_name")
        .agg((F.sum(weighted_demand) / weighted_total).alias("share"))
        .select("*", posexplode(forecast).alias("week", "all_units"))
        .join(weekly_df, ["category_name", "week"], "left")
        .select(
            "category_name",
            date_add(lit(first_week), 7 * col("week")).alias("week_start"),
            coalesce("units", lit(0)).alias("actual_items"),
            (col("share") * col("all_units")).alias("forecast_items"),
        )
    )


def _weekly_units(staging: Staging, first_week: date) -> DataFrame:
    """Sum `units` per category and `week` (0 at `first_week`); `demand` downweights bulk orders."""
    week = floor(datediff(date_of("purchased_at"), lit(first_week)) / 7).cast("int")
    lines = staging.lines("order_id", "product_id")
    lines = materialize(lines.groupBy("order_id", "product_id").count())
    damping = 1 / (1 + (F.sum("count") / BULK_LINES) ** 4)
    orders = staging.orders("order_id", "purchased_at").select(
        "order_id", week.alias("week")
    )
    orders = orders.join(
        lines.groupBy("order_id").agg(damping.alias("damping")), "order_id"
    )
    return (
        skew_safe_join(lines, orders, "order_id")
        .groupBy("product_id", "week")
        .agg(F.sum("count").alias("units"), expr("sum(count * damping) AS demand"))
        .join(staging.products("product_id", "category_name"), "product_id")
        .filter("week IS NOT NULL AND category_name IS NOT NULL")
        .groupBy("category_name", "week")
        .agg(F.sum("units").alias("units"), F.sum("demand").alias("demand"))
    )
