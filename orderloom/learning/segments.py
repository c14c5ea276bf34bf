"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderloom.analytics.buyers import buyer_activity
from orderloom.plans.staging import Staging
from orderloom.session import run_in_parallel

MEASURES = ("recency_days", "frequency", "monetary")
# A poor initialisation can waste a cluster on a single outlier, so keep the best of several runs.
NUM_RESTARTS = 4


def customer_segments(
    spark: SparkSession, folder: str, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a `segment` by clustering the log-transformed, standardised RFM measures."""
    buyers = buyer_activity(Staging(spark, folder))
    log_features = [
        log1p(greatest(col(measure).cast("double"), lit(0.0))) for measure in MEASURES
    ]
    num_buyers, *feature_stats = buyers.agg(
        count("*"),
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features),
    ).first()
    if not num_buyers:
        return buyers.withColumn("segment", lit(0))

    scaled_features = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            log_features, feature_stats, strict=True
        )
    )
    buyer_features = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        )
        return kmeans.fit(buyer_features)

    models = run_in_parallel(spark, fit_kmeans, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(buyer_features).drop("features")
