"""Identity resolution: map the buyer ids of merged accounts to one id per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import materialize
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.tables import CUSTOMERS


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer ids that have ever shared a customer record, directly or transitively.

    A group is identified by its smallest id. Each id of a record is linked only to that record's
    smallest id. Most ids have no links and are excluded from the connected components step.
    """
    id_pairs = (
        TypedDeliveries(spark, data_dir)
        .rows(CUSTOMERS)
        .selectExpr("customer_id", "customer_unique_id AS node")
        .filter("customer_id IS NOT NULL AND node IS NOT NULL")
        .distinct()
    )
    min_ids = id_pairs.groupBy("customer_id").agg(F.min("node").alias("smallest"))
    edges = materialize(
        skew_safe_join(id_pairs, min_ids, "customer_id").select("node", "smallest")
    )
    buyers = (
        edges.groupBy("node")
        .agg(expr("count_if(node = smallest) AS records"))
        .join(connected_components(edges.toDF("a", "b")), "node", "left")
        .selectExpr(
            "node AS customer_unique_id", "coalesce(group, node) AS group_id", "records"
        )
    )
    groups = buyers.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("records").alias("group_records")
    )
    return skew_safe_join(buyers, groups, "group_id").select(
        "customer_unique_id", "group_id", "group_size", "group_records"
    )
