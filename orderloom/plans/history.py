"""Order history (SCD Type 2), which preserves the versions that an upsert overwrites.

Rows are deduplicated by order and batch before any window function runs, so a window partition
has at most one row per delivery, no matter how often an order was sent.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from orderloom.operators.dedup import smallest_rows
from orderloom.scratch import ScratchSpace
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.update import ChangeSet, WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, ORDERS

HISTORY_DDL = f"{ORDERS.ddl}, version int, valid_from_batch int, valid_to_batch int"
SNAPSHOTS_TABLE = "order_history_sendings"
HISTORY_KEY = ("order_id", "version")


def _build_versions(snapshots: DataFrame) -> DataFrame:
    """Build each order's versions from all of its snapshots (one row per order and batch)."""
    order_window = Window.partitionBy("order_id").orderBy(BATCH)
    values = struct(*ORDERS.columns)
    return (
        snapshots.withColumn(
            "resent", values.eqNullSafe(lag(values).over(order_window))
        )
        .filter("NOT resent")
        .select(
            *ORDERS.columns,
            row_number().over(order_window).alias("version"),
            col(BATCH).alias("valid_from_batch"),
            lead(BATCH).over(order_window).alias("valid_to_batch"),
        )
    )


def _diff_versions(changes: ChangeSet) -> DataFrame:
    """Return the inserted, updated and deleted versions, with deletes flagged as `gone`."""
    old = _build_versions(changes.before)
    new = _build_versions(changes.after)
    values = struct(*(column for column in new.columns if column not in HISTORY_KEY))
    return (
        old.select(*HISTORY_KEY, values.alias("old"))
        .join(new.select(*HISTORY_KEY, values.alias("new")), list(HISTORY_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*HISTORY_KEY, "new.*", "new IS NULL AS gone")
    )


def update_order_history(
    warehouse: Warehouse, deliveries: TypedDeliveries
) -> DataFrame:
    """Incrementally update the stored history from unprocessed files and return it.

    `order_history_sendings` stores one snapshot per order and batch. Versions of the affected
    orders are recomputed from it, so rows may arrive out of order or arbitrarily late.
    """
    history = warehouse.open(
        "order_history", HISTORY_DDL, key=HISTORY_KEY, buckets=warehouse.buckets
    )
    new_rows, read_state = deliveries.unread(ORDERS, history.properties.get("read", {}))
    if read_state != history.properties.get("read"):
        with ScratchSpace(warehouse.spark) as scratch:
            txn = WarehouseTransaction(warehouse, scratch)
            snapshot_key = ("order_id", BATCH)
            deduplicate = functools.partial(smallest_rows, key=snapshot_key)
            changes = txn.fold(
                SNAPSHOTS_TABLE,
                snapshot_key,
                new_rows,
                deduplicate,
                group_by=ORDERS.key,
            )
            history = history.upsert(_diff_versions(changes), delete=col("gone"))
            warehouse.commit(*txn.written, history.with_properties(read=read_state))
    return history.read()


def orders_as_of(history: DataFrame, batch_no: int) -> DataFrame:
    """Return a point-in-time snapshot of the orders after the given batch."""
    is_expired = coalesce(col("valid_to_batch") <= batch_no, lit(False))
    return history.filter((col("valid_from_batch") <= batch_no) & ~is_expired).select(
        *ORDERS.columns
    )


def order_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return one row per order version, with its valid batch range (end exclusive)."""
    return update_order_history(
        Warehouse.at(spark, location), TypedDeliveries(spark, folder)
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the status transitions between consecutive snapshots of each order.

    Stale resends appear as backward transitions and as delivery timestamps that revert to null.
    """
    delivered_at = col("order_delivered_customer_date")
    orders = TypedDeliveries(spark, folder).deciding(
        ORDERS, ["order_delivered_customer_date"]
    )
    order_window = Window.partitionBy("order_id").orderBy(BATCH)
    return (
        smallest_rows(orders, ["order_id", BATCH])
        .select(
            "order_id",
            lag(BATCH).over(order_window).alias("previous_batch"),
            lag("order_status").over(order_window).alias("from_status"),
            col("order_status").alias("to_status"),
            (
                lag(delivered_at).over(order_window).isNotNull() & delivered_at.isNull()
            ).alias("lost"),
        )
        .filter("previous_batch IS NOT NULL AND from_status IS DISTINCT FROM to_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("qty_orders"),
            count_if("lost").alias("lost_delivery_times"),
        )
    )
