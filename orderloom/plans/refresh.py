"""Incremental refresh of the materialized seller mart.

Every aggregate behind the mart, including the distinct order count, is additive across orders. A
batch is therefore applied by subtracting the previous contribution of the affected orders and
adding their new one. Totals are also kept for unknown sellers, so a late-arriving seller gets
complete metrics.

The current order items, orders and sellers are stored with the mart. As a result, only new files
are read, retractions exactly match what was added, and rows may arrive out of order. In a bucketed
warehouse, the stored rows of the affected orders are looked up without a shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from orderloom.operators.dedup import current_rows
from orderloom.operators.totals import difference
from orderloom.plans.marts import (
    REVENUE_PER_SELLER,
    seller_metrics_sql,
    seller_totals_sql,
)
from orderloom.plans.staging import (
    STG_ORDER_ITEMS,
    STG_ORDERS,
    STG_SELLERS,
    StagingModel,
)
from orderloom.scratch import ScratchSpace, materialize
from orderloom.session import run_in_parallel
from orderloom.sources.deliveries import TypedDeliveries, dedup_columns
from orderloom.sources.update import ChangeSet, WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import ORDER_ITEMS, ORDERS, SELLERS

MART_TABLE = "seller_mart"
TOTALS_TABLE = "seller_mart_totals"
MART_KEY = ("seller_id",)
SOURCE_TABLES = (ORDER_ITEMS, ORDERS, SELLERS)

_SOURCE_COLUMNS = REVENUE_PER_SELLER.reads


def _compute_seller_totals(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the current order items and orders into per-seller totals."""
    models = {
        model.name: model.apply(df, _SOURCE_COLUMNS[model.name])
        for model, df in ((STG_ORDER_ITEMS, order_items), (STG_ORDERS, orders))
    }
    return order_items.sparkSession.sql(seller_totals_sql(), **models)


def _merge_increment(
    txn: WarehouseTransaction, increments: dict[str, DataFrame]
) -> DataFrame:
    """Merge new rows into the state tables, update the totals and return the refreshed mart."""
    warehouse = txn.warehouse
    spark = txn.warehouse.spark
    affected_orders = increments["order_items"].select("order_id")
    affected_orders = affected_orders.union(increments["orders"].select("order_id"))
    is_initialized = TOTALS_TABLE in warehouse.table_names()
    affected_orders = (
        txn.scratch.store(affected_orders.distinct()) if is_initialized else None
    )

    def merge_source(model: StagingModel) -> ChangeSet:
        table = model.table
        state_table_name = f"{MART_TABLE}_{model.table.name}"
        columns = dedup_columns(
            table, model.source_columns(_SOURCE_COLUMNS[model.name])
        )
        deduplicate = functools.partial(current_rows, key=table.key)
        scope = (
            {}
            if table is SELLERS
            else {"group_by": ORDERS.key, "touched": affected_orders}
        )
        return txn.fold(
            state_table_name,
            table.key,
            increments[table.name].select(*columns),
            deduplicate,
            **scope,
        )

    items, orders, _ = run_in_parallel(
        spark, merge_source, (STG_ORDER_ITEMS, STG_ORDERS, STG_SELLERS)
    )
    delta = difference(
        _compute_seller_totals(items.after, orders.after),
        _compute_seller_totals(items.before, orders.before),
        MART_KEY,
    )
    txn.keep_totals(TOTALS_TABLE, MART_KEY, delta, "orders")
    sellers = STG_SELLERS.apply(txn.read(f"{MART_TABLE}_sellers"))
    totals = txn.read(TOTALS_TABLE)
    return spark.sql(seller_metrics_sql("{totals}"), totals=totals, stg_sellers=sellers)


def _diff_mart(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the sellers whose mart rows changed, with their new metrics and `change` type."""
    metrics = struct(*(column for column in new_mart.columns if column not in MART_KEY))
    return (
        old_mart.select(*MART_KEY, metrics.alias("old"))
        .join(new_mart.select(*MART_KEY, metrics.alias("new")), list(MART_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *MART_KEY,
            "new.*",
            "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change",
            "old.total_revenue AS old_total_revenue",
        )
    )


def refresh_seller_mart(warehouse: Warehouse, folder: str, max_batch: int) -> DataFrame:
    """Refresh `seller_mart` through `max_batch` and return its inserts, updates and deletes."""
    deliveries = TypedDeliveries(warehouse.spark, folder, max_batch)
    deliveries.batches(SOURCE_TABLES)
    old_checkpoint = warehouse.note(MART_TABLE, {})
    new_checkpoint = {}
    increments = {}
    for table in SOURCE_TABLES:
        name = table.name
        increments[name], new_checkpoint[name] = deliveries.unread(
            table, old_checkpoint.get(name, {})
        )
    if new_checkpoint == old_checkpoint:
        empty_mart = warehouse.read(MART_TABLE).limit(0)
        return _diff_mart(empty_mart, empty_mart)

    with ScratchSpace(warehouse.spark) as scratch:
        txn = WarehouseTransaction(warehouse, scratch)
        metrics = _merge_increment(txn, increments)
        mart_table = warehouse.open(MART_TABLE, metrics.schema, key=MART_KEY)
        changes = materialize(_diff_mart(mart_table.read(), metrics))
        updated_table = mart_table.upsert(changes, delete=col("change") == "delete")
        warehouse.commit(
            *txn.written, updated_table, notes={MART_TABLE: new_checkpoint}
        )
    return changes


def seller_revenue_refresh(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the latest batch to the stored seller mart and return the sellers that changed.

    If the mart is missing or further behind, it is first backfilled through the previous batch.
    """
    warehouse = Warehouse.at(spark, location)
    latest_batch = max(
        TypedDeliveries(spark, folder).batches([ORDER_ITEMS, ORDERS, SELLERS]),
        default=0,
    )
    refresh_seller_mart(warehouse, folder, latest_batch - 1)
    return refresh_seller_mart(warehouse, folder, latest_batch)
