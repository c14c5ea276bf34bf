"""Star schema for BI tools: an order line fact table and four dimensions with surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    month,
    quarter,
    unix_date,
    weekday,
    year,
)

from orderloom.functions.times import date_of
from orderloom.operators.dedup import current_rows
from orderloom.operators.joins import skew_safe_join
from orderloom.operators.ranks import add_row_numbers
from orderloom.plans.staging import (
    STG_CUSTOMERS,
    STG_PRODUCTS,
    STG_SELLERS,
    Staging,
    StagingModel,
)
from orderloom.scratch import ScratchSpace
from orderloom.session import run_in_parallel, create_small_df
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, FIRST_BATCH

FACT_TABLE = "fact_order_lines"
UNKNOWN_MEMBER_KEY = 0
DIMENSIONS = {"customer": STG_CUSTOMERS, "product": STG_PRODUCTS, "seller": STG_SELLERS}


def sales_star_schema(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write `dim_customer`, `dim_product`, `dim_seller`, `dim_date` and the fact table.

    Returns the fact table, which has one row per order line. Surrogate keys start at 1 and are
    ordered by first-seen batch, then by natural key, so they stay stable as later batches arrive.
    Date keys are YYYYMMDD. Key 0 is each dimension's unknown member, used for null or unmatched
    references. All five tables are replaced in one commit.
    """
    warehouse = Warehouse.at(spark, location)
    deliveries = TypedDeliveries(spark, folder)
    staging = Staging(spark, folder)
    with ScratchSpace(spark) as scratch:
        orders = staging.orders("order_id", "customer_id", "purchased_at")
        orders = scratch.store(orders.withColumn("day", date_of("purchased_at")))

        def write_dimension(name: str) -> StoredTable:
            dim_df = (
                _build_date_dimension(orders)
                if name == "date"
                else _build_dimension(deliveries, name, DIMENSIONS[name])
            )
            null_attributes = [None] * len(dim_df.columns[1:])
            unknown_member = create_small_df(
                spark,
                [(UNKNOWN_MEMBER_KEY, *null_attributes)],
                dim_df.schema.toNullable(),
            )
            return warehouse.define(f"dim_{name}", dim_df.schema).replace(
                dim_df.union(unknown_member)
            )

        dimensions = run_in_parallel(spark, write_dimension, [*DIMENSIONS, "date"])
        key_lookups = {
            name: table.read().select(f"{name}_id", f"{name}_key")
            for name, table in zip(DIMENSIONS, dimensions)
        }
        facts = _build_fact_table(staging.lines(), orders, key_lookups)
        warehouse.commit(
            *dimensions, warehouse.define(FACT_TABLE, facts.schema).replace(facts)
        )
    return warehouse.read(FACT_TABLE)


def _build_dimension(
    deliveries: TypedDeliveries, name: str, model: StagingModel
) -> DataFrame:
    current_df = current_rows(
        deliveries.rows(model.table), model.table.key, first_batch=F.min(BATCH)
    )
    numbered_df = add_row_numbers(current_df, [], [col(FIRST_BATCH), col(f"{name}_id")])
    return numbered_df.selectExpr(f"position AS {name}_key", *model.expressions())


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    min_day, max_day = orders.agg(
        F.min(unix_date("day")), F.max(unix_date("day"))
    ).first()
    epoch_days = orders.sparkSession.range(
        *((0, 0) if min_day is None else (min_day, max_day + 1))
    )
    return epoch_days.select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    ).select(
        _date_key(),
        "day",
        year("day").alias("year"),
        quarter("day").alias("quarter"),
        month("day").alias("month"),
        (weekday("day") + 1).alias("weekday"),
    )


def _date_key() -> Column:
    return (year("day") * 10_000 + month("day") * 100 + dayofmonth("day")).alias(
        "date_key"
    )


def _build_fact_table(
    order_items: DataFrame, orders: DataFrame, key_lookups: dict[str, DataFrame]
) -> DataFrame:
    orders = skew_safe_join(orders, key_lookups["customer"], "customer_id", "left")
    orders = orders.select("order_id", "customer_key", _date_key())
    order_items = skew_safe_join(order_items, orders, "order_id", "left")
    for name in ("product", "seller"):
        order_items = skew_safe_join(
            order_items, key_lookups[name], f"{name}_id", "left"
        )
    foreign_keys = [f"{name}_key" for name in (*DIMENSIONS, "date")]
    facts = order_items.select(
        "order_id", "order_item_id", *foreign_keys, "price", "freight_value"
    )
    return facts.fillna(UNKNOWN_MEMBER_KEY, foreign_keys)
