"""Reconcile the source deliveries against the warehouse and the marts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from orderloom.functions.numbers import money_or_zero, money_total
from orderloom.operators.dedup import current_rows, key_is_not_null
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.ingest import create_typed_loader
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.targets import WarehouseTarget
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, ORDER_ITEMS, ORDERS, SELLERS, TABLES, Table


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source order lines with the seller mart, reporting rows and revenue by `outcome`.

    Each source row gets the first matching outcome: 'null_key', 'replaced' (by another row with the
    same key), 'unknown_order', 'unknown_seller' or 'in_mart'. The 'in_mart' totals equal the mart's.
    """
    deliveries = TypedDeliveries(spark, folder)
    source_df = deliveries.deciding(ORDER_ITEMS, ["seller_id", "price"])
    lines = current_rows(
        source_df, ORDER_ITEMS.key, copies=count("*"), sent=money_total("price")
    )
    for parent in (ORDERS, SELLERS):
        parent_keys = deliveries.rows(parent).select(*parent.key).distinct()
        lines = skew_safe_join(
            lines, parent_keys.withColumn(parent.name, lit(True)), *parent.key, "left"
        )
    outcome = (
        when(isnull(ORDERS.name), "unknown_order")
        .when(isnull(SELLERS.name), "unknown_seller")
        .otherwise("in_mart")
    )
    totals = lines.groupBy(outcome.alias("fate")).agg(
        count("*").alias("kept_rows"),
        money_total("price").alias("kept"),
        F.sum(col("copies") - 1).alias("replaced_rows"),
        money_total(col("sent") - money_or_zero("price")).alias("replaced"),
    )
    unpivot_sql = "stack(2, fate, kept_rows, kept, 'replaced', replaced_rows, replaced)"
    return (
        totals.selectExpr(f"{unpivot_sql} AS (outcome, rows, revenue)")
        .union(
            source_df.filter(~key_is_not_null(ORDER_ITEMS.key)).selectExpr(
                "'null_key'", "1", "price"
            )
        )
        .filter("rows > 0")
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            money_total("revenue").alias("revenue"),
        )
    )


def warehouse_gaps(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the typed deliveries, and list the keys left missing or stale by rejected batches.

    `gap` is 'missing' if the key is not in the warehouse, and 'stale' if its stored values differ
    from the latest source values, delivered in `batch_no`. These rows need to be redelivered.
    """
    warehouse = Warehouse.at(spark, location)
    deliveries = TypedDeliveries(spark, folder)
    create_typed_loader(warehouse, folder).load()
    read_target = WarehouseTarget(warehouse).read
    gaps = (
        _find_gaps(table, deliveries.rows(table), read_target(table))
        for table in TABLES.values()
    )
    return functools.reduce(DataFrame.union, gaps)


def _find_gaps(table: Table, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    values = struct(*table.values)
    return (
        current_rows(source_df, table.key)
        .join(
            target_df.select(*table.key, values.alias("stored")),
            list(table.key),
            "left",
        )
        .filter(~values.eqNullSafe(col("stored")))
        .selectExpr(
            f"'{table.name}' AS table_name",
            *table.uniform_key_sql,
            "if(stored IS NULL, 'missing', 'stale') AS gap",
            BATCH,
        )
    )
