"""Detect data drift that violates no constraint, such as prices sent in cents."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from orderloom.operators.ranks import exclusive_running_sum
from orderloom.scratch import materialize
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.tables import BATCH, INTEGER, TABLES, TEXT, Table

# Columns whose value distribution should stay stable across batches.
MONITORED_COLUMNS = {
    "customers": ("customer_state",),
    "orders": ("order_status",),
    "order_items": ("price", "freight_value"),
    "payments": ("payment_type", "payment_installments", "payment_value"),
    "reviews": ("review_score",),
    "products": ("product_category_name", "product_weight_g"),
    "sellers": ("seller_state",),
}


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each batch's value distribution with all earlier batches, per monitored column.

    `drift` is the total variation distance: the fraction of the batch's rows that would have to
    change for the distributions to match, from 0 to 1. It is null for a table's first batch. Null
    counts as a value, and amounts are bucketed by order of magnitude. Interpret it alongside
    `row_count`, since small batches show drift from sampling noise alone.
    """
    deliveries = TypedDeliveries(spark, folder)
    group_cols = ["table_name", "column_name"]
    count_dfs = (_value_counts(deliveries, TABLES[name]) for name in MONITORED_COLUMNS)
    counts = materialize(functools.reduce(DataFrame.union, count_dfs))
    totals = (
        counts.groupBy(*group_cols, BATCH)
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "earlier_rows",
            exclusive_running_sum("row_count", _batch_window(*group_cols)),
        )
    )
    baseline_share = try_divide(col("earlier_count"), col("earlier_rows"))
    share_delta = col("count") / col("row_count") - baseline_share
    return (
        counts.withColumn(
            "earlier_count",
            exclusive_running_sum("count", _batch_window(*group_cols, "value")),
        )
        .join(totals, [*group_cols, BATCH])
        .groupBy(*group_cols, BATCH, "row_count", "earlier_rows")
        .agg(F.sum(when(share_delta < 0, 0.0).otherwise(share_delta)).alias("drift"))
    )


def _batch_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(BATCH)


def _value_counts(deliveries: TypedDeliveries, table: Table) -> DataFrame:
    columns = MONITORED_COLUMNS[table.name]
    return (
        deliveries.rows(table)
        .withColumns(
            {
                column: _bucketize_value(column, table.types[column])
                for column in columns
            }
        )
        .unpivot(BATCH, list(columns), "column_name", "value")
        .groupBy(lit(table.name).alias("table_name"), "column_name", "value", BATCH)
        .count()
    )


def _bucketize_value(column: str, data_type: str) -> Column:
    """Bucket amounts by sign and bit length; return text and integers as strings, unbucketed."""
    if data_type in (TEXT, INTEGER):
        return col(column).cast("string")
    return expr(f"string(int(sign({column})) * length(bin(floor(abs({column})))))")
