"""Data retention: erase inactive buyers and cascade the delete to all dependent rows."""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderloom.operators.joins import skew_safe_join
from orderloom.plans.build import store_tables
from orderloom.scratch import ScratchSpace, materialize
from orderloom.session import run_in_parallel
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.stored_table import StoredTable, remove_current_run_folders
from orderloom.sources.targets import read_ledger, with_final_rows, with_ledger
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import (
    CUSTOMERS,
    FIRST_BATCH,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)

log = logging.getLogger(__name__)

RETENTION_CUTOFF = datetime(2024, 7, 1)
BUYER_KEY = "customer_unique_id"
ERASED_COUNT_COLUMNS = {
    CUSTOMERS: "erased_customers",
    ORDERS: "erased_orders",
    ORDER_ITEMS: "erased_items",
    PAYMENTS: "erased_payments",
    REVIEWS: "erased_reviews",
}


@dataclass(frozen=True)
class ErasureResult:
    """Erased `buyers`, plus `leftovers`: unused folders of earlier runs that may hold their rows."""

    buyers: DataFrame
    leftovers: list[str]


def erase_buyers(spark: SparkSession, location: str, cutoff: datetime) -> ErasureResult:
    """Erase buyers whose last purchase, regardless of order status, is before `cutoff`.

    Their rows are deleted from every table with a buyer, customer or order ID, including quarantine
    and history tables. The tables are rewritten in one atomic commit, so an interrupted job leaves
    no orphan rows and is safe to rerun. Unreferenced folders written in this run are removed; older
    ones are reported for manual cleanup.
    """
    warehouse = Warehouse(spark, location)
    warehouse.refresh_publications()
    with ScratchSpace(spark) as scratch:
        customers = (
            warehouse.read("customers").select("customer_id", BUYER_KEY).dropna()
        )
        orders = warehouse.read("orders")
        expired_buyers = scratch.store(_find_expired_buyers(customers, orders, cutoff))
        customers = scratch.store(
            skew_safe_join(customers, expired_buyers, BUYER_KEY, "semi")
        )
        orders = scratch.store(
            skew_safe_join(orders, customers, "customer_id").select(
                "order_id", BUYER_KEY
            )
        )
        erased = {
            "order_id": orders,
            "customer_id": customers,
            BUYER_KEY: expired_buyers,
        }
        report = materialize(_count_erased_rows(warehouse, erased))

        tables = map(warehouse.table, warehouse.table_names())
        pii_tables = {
            t.name: t for t in tables if not erased.keys().isdisjoint(t.schema.names)
        }
        if not expired_buyers.isEmpty():
            rewritten_tables = run_in_parallel(
                spark,
                functools.partial(_delete_buyer_rows, erased),
                pii_tables.values(),
            )
            warehouse.commit(*rewritten_tables)

    non_pii_tables = set(warehouse.table_names()) - pii_tables.keys()
    unused_folders = [
        f for f in warehouse.unused_folders() if f.split("/")[-2] not in non_pii_tables
    ]
    remaining_folders = remove_current_run_folders(spark, unused_folders)
    for folder in remaining_folders:
        log.warning("%s is unused but may hold erased rows; remove it", folder)
    return ErasureResult(report, remaining_folders)


def erase_expired_buyers(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Enforce retention and return each erased buyer's last purchase and row counts per table.

    An empty warehouse is first loaded with the current rows from the deliveries.
    """
    warehouse = Warehouse.at(spark, location)
    if not warehouse.table_names():
        store_tables(
            warehouse, TypedDeliveries(spark, folder).current, ERASED_COUNT_COLUMNS
        )
    return erase_buyers(spark, warehouse.location, cutoff).buyers


def _find_expired_buyers(
    customers: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    latest_purchases = orders.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("latest")
    )
    return (
        customers.join(latest_purchases, "customer_id")
        .groupBy(BUYER_KEY)
        .agg(F.max("latest").alias("last_purchase"))
        .filter(f"last_purchase < TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'")
    )


def _count_erased_rows(warehouse: Warehouse, erased: dict[str, DataFrame]) -> DataFrame:
    """Count the rows to erase per expired buyer in each of the five tables."""

    def count_buyer_rows(table: Table) -> DataFrame:
        join_key = "order_id" if "order_id" in table.types else "customer_id"
        counts = warehouse.read(table.name).groupBy(join_key).count()
        matched_counts = counts.join(erased[join_key], join_key)
        return matched_counts.select(
            BUYER_KEY, col("count").alias(ERASED_COUNT_COLUMNS[table])
        )

    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    partial_counts = functools.reduce(
        union_by_name, map(count_buyer_rows, ERASED_COUNT_COLUMNS), erased[BUYER_KEY]
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ERASED_COUNT_COLUMNS.values()
    )
    return partial_counts.groupBy(BUYER_KEY).agg(
        F.max("last_purchase").alias("last_purchase"), *totals
    )


def _delete_buyer_rows(erased: dict[str, DataFrame], table: StoredTable) -> StoredTable:
    """Rewrite the table without the erased buyers' rows, anti-joining on its most specific key."""
    join_key = next(column for column in erased if column in table.schema.names)
    table = table.replace(
        skew_safe_join(
            table.read_whole(), erased[join_key].select(join_key), join_key, "anti"
        )
    )
    if ledger := read_ledger(table):
        counts_by_first_batch = dict(
            table.read_whole().groupBy(FIRST_BATCH).count().collect()
        )
        table = with_ledger(table, with_final_rows(ledger, counts_by_first_batch))
    return table
