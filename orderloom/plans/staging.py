"""The eight staging models, which map warehouse tables to the names used by marts and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import upper_sql
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PRODUCTS_CATEGORY,
    REVIEWS,
    SELLERS,
    Table,
)

# Staging columns derived from their source column; all others are only renamed.
DERIVED_COLUMNS = {
    "city": upper_sql,
    "is_delivered": lambda status: f"{status} = 'delivered'",
}


@dataclass(frozen=True, eq=False)
class StagingModel:
    """A projection of `table`. `sources` maps each model column to its source column."""

    name: str
    table: Table
    sources: Mapping[str, str]

    def expression(self, column: str) -> str:
        """Return the SQL expression that computes `column` from the source table."""
        return DERIVED_COLUMNS.get(column, str)(self.sources[column])

    def expressions(self, columns: Sequence[str] = ()) -> list[str]:
        """Return the SELECT list for `columns` (default: all)."""
        return [f"{self.expression(c)} AS {c}" for c in columns or self.sources]

    def source_columns(self, columns: Sequence[str] = ()) -> list[str]:
        """Return the distinct source columns needed for `columns` (default: all)."""
        return list(
            dict.fromkeys(self.sources[column] for column in columns or self.sources)
        )

    def apply(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Apply the model to source rows, selecting `columns` (default: all)."""
        return df.selectExpr(*self.expressions(columns))

    def sql(self) -> str:
        """Return the SQL that defines the model as a warehouse view."""
        return f"SELECT {', '.join(self.expressions())} FROM {{{self.table.name}}}"


STG_CUSTOMERS = StagingModel(
    "stg_customers",
    CUSTOMERS,
    {
        "customer_id": "customer_id",
        "customer_unique_id": "customer_unique_id",
        "zip_code": "customer_zip_code_prefix",
        "city": "customer_city",
        "state": "customer_state",
    },
)
STG_ORDERS = StagingModel(
    "stg_orders",
    ORDERS,
    {
        "order_id": "order_id",
        "customer_id": "customer_id",
        "order_status": "order_status",
        "is_delivered": "order_status",
        "purchased_at": "order_purchase_timestamp",
        "approved_at": "order_approved_at",
        "delivered_carrier_at": "order_delivered_carrier_date",
        "delivered_customer_at": "order_delivered_customer_date",
        "estimated_delivery_at": "order_estimated_delivery_date",
    },
)
STG_ORDER_ITEMS = StagingModel(
    "stg_order_items",
    ORDER_ITEMS,
    {
        "order_id": "order_id",
        "order_item_id": "order_item_id",
        "product_id": "product_id",
        "seller_id": "seller_id",
        "shipping_limit_at": "shipping_limit_date",
        "price": "price",
        "freight_value": "freight_value",
    },
)
STG_PAYMENTS = StagingModel(
    "stg_payments", PAYMENTS, {name: name for name in PAYMENTS.columns}
)
STG_REVIEWS = StagingModel(
    "stg_reviews",
    REVIEWS,
    {
        "review_id": "review_id",
        "order_id": "order_id",
        "review_score": "review_score",
        "comment_title": "review_comment_title",
        "comment_message": "review_comment_message",
        "created_at": "review_creation_date",
        "answered_at": "review_answer_timestamp",
    },
)
STG_PRODUCTS = StagingModel(
    "stg_products",
    PRODUCTS,
    {
        "product_id": "product_id",
        "category_name": "product_category_name",
        "weight_g": "product_weight_g",
        "length_cm": "product_length_cm",
        "height_cm": "product_height_cm",
        "width_cm": "product_width_cm",
        "photos_qty": "product_photos_qty",
    },
)
STG_SELLERS = StagingModel(
    "stg_sellers",
    SELLERS,
    {
        "seller_id": "seller_id",
        "zip_code": "seller_zip_code_prefix",
        "city": "seller_city",
        "state": "seller_state",
    },
)
STG_PRODUCT_CATEGORY = StagingModel(
    "stg_product_category",
    PRODUCTS_CATEGORY,
    {
        "category_name": "product_category_name",
        "category_name_english": "product_category_name_english",
    },
)

STAGING_MODELS = {
    model.name: model
    for model in (
        STG_CUSTOMERS,
        STG_ORDERS,
        STG_ORDER_ITEMS,
        STG_PAYMENTS,
        STG_REVIEWS,
        STG_PRODUCTS,
        STG_SELLERS,
        STG_PRODUCT_CATEGORY,
    )
}


class Staging:
    """Reads staging models from `folder`: a warehouse or the current rows of typed deliveries.

    Request only the columns you need. When reading deliveries, this also prunes columns before
    deduplication, which the optimizer cannot do on its own.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, folder)
        self._deliveries = (
            None if self._warehouse.table_names() else TypedDeliveries(spark, folder)
        )

    def table(self, table: Table, columns: Sequence[str]) -> DataFrame:
        """Read the current rows of a source table, with at least the given columns."""
        if self._deliveries:
            return self._deliveries.current(table, columns)
        return self._warehouse.read(table.name)

    def versions(self, table: Table) -> DataFrame:
        """Read a table without deduplicating. The result may include superseded row versions."""
        if self._deliveries:
            return self._deliveries.rows(table)
        return self._warehouse.read(table.name)

    def model(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        model = STAGING_MODELS[name]
        return model.apply(
            self.table(model.table, model.source_columns(columns)), columns
        )

    def customers(self, *columns: str) -> DataFrame:
        return self.model("stg_customers", columns)

    def orders(self, *columns: str) -> DataFrame:
        return self.model("stg_orders", columns)

    def lines(self, *columns: str) -> DataFrame:
        return self.model("stg_order_items", columns)

    def payments(self, *columns: str) -> DataFrame:
        return self.model("stg_payments", columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self.model("stg_reviews", columns)

    def products(self, *columns: str) -> DataFrame:
        return self.model("stg_products", columns)

    def sellers(self, *columns: str) -> DataFrame:
        return self.model("stg_sellers", columns)

    def categories(self, *columns: str) -> DataFrame:
        return self.model("stg_product_category", columns)


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with shortened column names and the city in uppercase."""
    return Staging(spark, folder).customers()


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with five renamed timestamps and `is_delivered` (null for a null status)."""
    return Staging(spark, folder).orders()


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items, one row per unit sold, with exact amounts."""
    return Staging(spark, folder).lines()


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments, one row per payment method used on an order, with exact amounts."""
    return Staging(spark, folder).payments()


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with shortened comment and timestamp column names."""
    return Staging(spark, folder).reviews()


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their category, weight, dimensions and photo count."""
    return Staging(spark, folder).products()


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers with shortened column names and the city in uppercase."""
    return Staging(spark, folder).sellers()


def stg_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return product categories with their English names."""
    return Staging(spark, folder).categories()
