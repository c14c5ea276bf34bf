"""Data quality checks for the warehouse tables, staging models and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.checks import (
    Check,
    RelationReader,
    accepted_values,
    run_checks_detailed,
    failing_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from orderloom.plans.marts import DELIVERY_METRICS, MARTS
from orderloom.plans.staging import Staging
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.tables import TABLES, Table


def _constraint_checks(table: Table) -> list[Check]:
    """Build not-null, referential integrity and single-column uniqueness checks for the keys."""
    return [
        *not_null(table.name, *dict.fromkeys((*table.key, *table.parents))),
        *([unique(table.name, *table.key)] if len(table.key) == 1 else []),
        *(
            relationships(table.name, column, parent)
            for column, parent in table.parents.items()
        ),
    ]


SOURCE_CHECKS = [
    *(check for table in TABLES.values() for check in _constraint_checks(table)),
    *not_null("customers", "customer_unique_id"),
]

STAGING_CHECKS = [
    *not_null(
        "stg_customers",
        "customer_id",
        "customer_unique_id",
        "zip_code",
        "city",
        "state",
    ),
    unique("stg_customers", "customer_id"),
    *not_null("stg_orders", "order_id", "customer_id", "order_status", "is_delivered"),
    *not_null("stg_orders", "purchased_at", "estimated_delivery_at"),
    unique("stg_orders", "order_id"),
    relationships("stg_orders", "customer_id", "stg_customers"),
    *not_null(
        "stg_order_items", "order_id", "order_item_id", "product_id", "seller_id"
    ),
    *not_null("stg_order_items", "price", "freight_value"),
    relationships("stg_order_items", "order_id", "stg_orders"),
    relationships("stg_order_items", "product_id", "stg_products"),
    relationships("stg_order_items", "seller_id", "stg_sellers"),
    *not_null(
        "stg_payments",
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_value",
    ),
    relationships("stg_payments", "order_id", "stg_orders"),
    *not_null("stg_reviews", "review_id", "order_id", "review_score"),
    unique("stg_reviews", "review_id"),
    relationships("stg_reviews", "order_id", "stg_orders"),
    accepted_values("stg_reviews", "review_score", [1, 2, 3, 4, 5]),
    *not_null("stg_products", "product_id"),
    unique("stg_products", "product_id"),
    *not_null("stg_sellers", "seller_id", "city", "state"),
    unique("stg_sellers", "seller_id"),
    *not_null("stg_product_category", "category_name", "category_name_english"),
    unique("stg_product_category", "category_name"),
]

MART_CHECKS = [
    *not_null("orders_per_customer", "customer_unique_id", "city", "state"),
    *not_null("orders_per_customer", "qty_orders", "qty_delivered", "pct_delivered"),
    unique("orders_per_customer", "customer_unique_id"),
    *not_null("delivery_performance", "state", "city", *DELIVERY_METRICS),
    *not_null(
        "revenue_per_seller",
        "seller_id",
        "city",
        "state",
        "qty_orders",
        "qty_items_sold",
    ),
    *not_null("revenue_per_seller", "total_revenue", "avg_ticket", "total_freight"),
    *not_null("revenue_per_seller", "pct_delivered", "avg_days_to_deliver"),
    unique("revenue_per_seller", "seller_id"),
]

ALL_CHECKS = [*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS]

# Informational checks for relationships that no constraint enforces.
RELATIONSHIP_CHECKS = [
    relationships(
        "stg_products", "category_name", "products_category", "product_category_name"
    ),
    relationships(
        "stg_product_category", "category_name", "products", "product_category_name"
    ),
    relationships("sellers", "seller_zip_code_prefix", "stg_customers", "zip_code"),
    relationships("customers", "customer_state", "sellers", "seller_state"),
    relationships("delivery_performance", "state", "customers", "customer_state"),
]


def check_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Run the source checks on the typed deliveries, before constraints filter out any rows."""
    deliveries = TypedDeliveries(spark, folder)
    results = run_checks(
        SOURCE_CHECKS, lambda name, columns: deliveries.rows(TABLES[name])
    )
    return results.withColumnRenamed("relation", "table_name")


def check_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Check the eight staging models and return one row per check with its failure count."""
    results = run_checks(STAGING_CHECKS, _build_model_reader(spark, folder))
    return results.withColumnRenamed("relation", "model")


def check_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Test the three marts. They aren't mended to pass: a person without orders fails two tests."""
    return run_checks(
        MART_CHECKS, _build_model_reader(spark, folder)
    ).withColumnRenamed("relation", "model")


def check_links(
    spark: SparkSession, folder: str, checks: Sequence[Check] = RELATIONSHIP_CHECKS
) -> DataFrame:
    """Check relationships between any table or model columns, reporting orphan rows and values."""
    column_renames = {
        "relation": "child_table",
        "column_name": "child_column",
        "failing_values": "missing_values",
    }
    return (
        run_checks_detailed(checks, _build_model_reader(spark, folder))
        .drop("test")
        .withColumnsRenamed(column_renames)
    )


def failing_staging_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each value that fails a staging check, with its row count."""
    failures = failing_values(STAGING_CHECKS, _build_model_reader(spark, folder))
    return failures.withColumnRenamed("relation", "model")


def _build_model_reader(spark: SparkSession, folder: str) -> RelationReader:
    staging = Staging(spark, folder)

    def read_mart_input(name: str, columns: Sequence[str]) -> DataFrame:
        # Select the same columns for all marts so they share one table scan and deduplication.
        required_columns = (
            column for mart in MARTS.values() for column in mart.reads.get(name, ())
        )
        return staging.model(name, list(dict.fromkeys(required_columns)))

    def read_relation(name: str, columns: Sequence[str]) -> DataFrame:
        if name in MARTS:
            return MARTS[name].over(spark, read_mart_input)
        if name in TABLES:
            return staging.table(TABLES[name], columns)
        return staging.model(name, columns)

    return read_relation
