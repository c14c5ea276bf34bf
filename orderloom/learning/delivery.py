"""Predict an order's delivery time and probability of late delivery at purchase time.

Both models are linear in the promised delivery time and in target encodings of the seller, lane,
origin and destination states, and week of year. The encodings grow with the number of sellers, so
they are stored as a table and joined; only a few coefficients are collected to the driver.
Training uses out-of-fold encodings to avoid overfitting from target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    weekofyear,
    when,
    xxhash64,
)

from orderloom.functions.times import date_of, days_between
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.staging import Staging
from orderloom.scratch import ScratchSpace, materialize
from orderloom.session import create_small_df
from orderloom.sources.warehouse import Warehouse

CUTOFF = date(2025, 7, 1)
NUM_FOLDS = 5
# Smoothing strength: each target encoding includes this many pseudo-orders at the global mean.
PRIOR_ORDERS = 8
# Weight of the two pseudo-observations that keep the fit well defined on any training set.
PRIOR_WEIGHT = 0.01
# Upper bound on predicted log days, to keep predictions finite.
MAX_LOG_DAYS = 16.0

# Categorical factors to target-encode, and the columns that identify a level of each.
FACTORS = {
    "seller": ("seller_id",),
    "lane": ("seller_state", "customer_state"),
    "origin": ("seller_state",),
    "destination": ("customer_state",),
    "season": ("week_of_year",),
}
# Order features available at purchase time. Nulls are imputed with the training mean.
BASE_FEATURES = ("log_promise", "same_state")


@dataclass(frozen=True)
class DeliveryModel:
    """A generalised linear model of the column `label`, stored as the warehouse table `table`.

    `tracked` lists the target columns used for target encoding.
    """

    table: str
    label: str
    family: str
    tracked: tuple[str, ...]

    def train(self, warehouse: Warehouse, shipments: DataFrame) -> None:
        """Train on delivered `shipments`; store target encodings and coefficients in one commit."""
        means = shipments.agg(
            *(avg(c).alias(c) for c in (*BASE_FEATURES, *self.tracked))
        )
        means = means.fillna(0.0).first().asDict()
        encodings = self._track_records(shipments, means)
        model_table = warehouse.define(self.table, encodings.schema).replace(encodings)
        train_df = self._features(
            shipments, model_table.read(), means, _assign_fold(), self.label
        )
        warehouse.commit(
            model_table.with_properties(means=means, **self._fit(train_df))
        )

    def score(
        self, warehouse: Warehouse, shipments: DataFrame, *keep_cols: str
    ) -> DataFrame:
        """Return each order's linear `score` from the stored model, along with `keep_cols`."""
        model_table = warehouse.table(self.table)
        params = model_table.properties
        features = self._features(
            shipments, model_table.read(), params["means"], lit(NUM_FOLDS), *keep_cols
        )
        terms = (col(name) * weight for name, weight in params["weights"].items())
        return features.select(
            "order_id", *keep_cols, (sum(terms) + params["intercept"]).alias("score")
        )

    def _track_records(
        self, shipments: DataFrame, means: Mapping[str, float]
    ) -> DataFrame:
        """Target-encode each factor level as its smoothed deviation from the global mean.

        Each array holds one out-of-fold encoding per fold, followed by the encoding over all folds.
        """

        def encode_target(target: str, holdout_fold: int) -> Column:
            deviation = when(col("fold") != holdout_fold, col(target) - means[target])
            return F.sum(deviation) / (count(deviation) + PRIOR_ORDERS)

        encodings = (
            array(
                *(encode_target(target, fold) for fold in range(NUM_FOLDS + 1))
            ).alias(target)
            for target in self.tracked
        )
        return (
            _explode_factors(shipments.withColumn("fold", _assign_fold()))
            .groupBy("subject")
            .agg(*encodings)
        )

    def _features(
        self,
        shipments: DataFrame,
        encodings: DataFrame,
        means: Mapping[str, float],
        fold: Column,
        *keep_cols: str,
    ) -> DataFrame:
        """Return one row per order: its id, `keep_cols` and each feature's max across sellers."""
        features = {name: col(name) - means[name] for name in BASE_FEATURES}
        for index, factor in enumerate(FACTORS):
            for target in self.tracked:
                encoding = col(f"record.{target}")[fold]
                features[f"{factor}_{target}"] = when(col("factor") == index, encoding)
        encodings = encodings.select("subject", struct(*self.tracked).alias("record"))
        return (
            skew_safe_join(_explode_factors(shipments), encodings, "subject", "left")
            .groupBy("order_id", *keep_cols)
            .agg(*(F.max(value).alias(name) for name, value in features.items()))
            .fillna(0.0, list(features))
        )

    def _fit(self, train_df: DataFrame) -> dict:
        """Fit and return `intercept` and `weights`. Takes a few iterations, one aggregation each."""
        spark = train_df.sparkSession
        feature_cols = train_df.drop("order_id", self.label).columns
        train_df = train_df.select(
            col(self.label).alias("label"),
            array(*feature_cols).alias("x"),
            lit(1.0).alias("weight"),
        )
        priors = (
            (label, [0.0] * len(feature_cols), PRIOR_WEIGHT) for label in (0.0, 1.0)
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=0.001, tol=0.01
        )
        with ScratchSpace(spark) as scratch:
            train_df = scratch.store(train_df).union(
                create_small_df(spark, priors, train_df.schema)
            )
            model = estimator.fit(
                train_df.withColumn("features", array_to_vector(col("x")))
            )
        weights = dict(
            zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        return {"intercept": model.intercept, "weights": weights}


# Fitting in log space targets the median, which keeps the absolute error low.
DAYS_MODEL = DeliveryModel(
    "delivery_days_model", "log_days", "gaussian", ("log_days", "overrun")
)
LATENESS_MODEL = DeliveryModel(
    "late_delivery_model", "lateness", "binomial", ("lateness", "log_days", "overrun")
)


def delivery_days_model(
    spark: SparkSession, folder: str, location: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on delivered orders purchased before `cutoff`; predict delivery days for the rest."""
    scored = _backtest(
        DAYS_MODEL, "actual_days", Warehouse.at(spark, location), folder, cutoff
    )
    log_days = least(greatest("score", lit(0.0)), lit(MAX_LOG_DAYS))
    return scored.select(
        "order_id", "actual_days", expm1(log_days).alias("predicted_days")
    )


def late_delivery_model(
    spark: SparkSession, folder: str, location: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on delivered orders purchased before `cutoff`; predict lateness risk for the rest."""
    scored = _backtest(
        LATENESS_MODEL, "is_late", Warehouse.at(spark, location), folder, cutoff
    )
    probability = 1 / (1 + exp(-col("score")))
    return scored.select("order_id", "is_late", probability.alias("late_probability"))


def build_shipments(staging: Staging, orders: DataFrame) -> DataFrame:
    """Build the input for both models from staged `orders`, with one row per order and seller.

    Orders without lines get a single row. Undelivered orders have null targets but can be scored.
    """
    sellers = staging.sellers("seller_id", "state").toDF("seller_id", "seller_state")
    customers = staging.customers("customer_id", "state").toDF(
        "customer_id", "customer_state"
    )
    actual_days = days_between("purchased_at", "delivered_customer_at")
    orders = skew_safe_join(orders, customers, "customer_id", "left").select(
        "order_id",
        "customer_state",
        date_of("purchased_at").alias("purchase_date"),
        _log_days(days_between("purchased_at", "estimated_delivery_at")).alias(
            "log_promise"
        ),
        actual_days.alias("actual_days"),
        (col("delivered_customer_at") > col("estimated_delivery_at")).alias("is_late"),
    )
    order_sellers = staging.lines("order_id", "seller_id").distinct()
    matched_df = skew_safe_join(
        skew_safe_join(order_sellers, sellers, "seller_id", "left"), orders, "order_id"
    )
    unmatched_df = skew_safe_join(
        orders, order_sellers.select("order_id").distinct(), "order_id", "anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).withColumns(
        {
            "week_of_year": weekofyear("purchase_date"),
            "same_state": (col("seller_state") == col("customer_state")).cast("double"),
            "lateness": col("is_late").cast("double"),
            "log_days": _log_days(col("actual_days")),
            "overrun": _log_days(col("actual_days")) - col("log_promise"),
        }
    )


def _backtest(
    model: DeliveryModel, target: str, warehouse: Warehouse, folder: str, cutoff: date
) -> DataFrame:
    staging = Staging(warehouse.spark, folder)
    delivered_df = build_shipments(staging, staging.orders().filter("is_delivered"))
    delivered_df = materialize(delivered_df.dropna(subset=["actual_days", target]))
    before_cutoff = col("purchase_date") < cutoff
    model.train(warehouse, delivered_df.filter(before_cutoff))
    return model.score(warehouse, delivered_df.filter(~before_cutoff), target)


def _log_days(days: Column) -> Column:
    return log1p(when(days < 0, 0.0).otherwise(days))


def _assign_fold() -> Column:
    return pmod(xxhash64("order_id"), lit(NUM_FOLDS)).cast("int")


def _explode_factors(shipments: DataFrame) -> DataFrame:
    """Explode each shipment into one row per `factor`, with the hashed level as `subject`."""

    def hash_level(factor: str) -> Column:
        # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
        columns = FACTORS[factor]
        return xxhash64(lit(factor), *columns, *map(isnull, columns))

    level_hashes = array(*map(hash_level, FACTORS))
    return shipments.select("*", posexplode(level_hashes).alias("factor", "subject"))
