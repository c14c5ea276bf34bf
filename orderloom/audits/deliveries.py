"""Data quality audits of the typed deliveries, run on all rows before deduplication."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct, when

from orderloom.operators.dedup import key_is_not_null
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.tables import BATCH, TABLES, TEXT, Table

# (child table, column, parent table): the declared foreign keys, plus two not enforced on load.
FOREIGN_KEYS = [
    *(
        (t.name, column, parent)
        for t in TABLES.values()
        for column, parent in t.parents.items()
    ),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
]


def _audit_all_tables(
    spark: SparkSession, folder: str, audit: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    """Run an audit on all eight tables and union the results, tagged with `table_name`."""
    deliveries = TypedDeliveries(spark, folder)
    audit_dfs = (
        audit(deliveries.rows(table), table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in TABLES.values()
    )
    return functools.reduce(DataFrame.union, audit_dfs)


def _find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    return (
        rows.filter(key_is_not_null(table.key))
        .groupBy(*rows.columns)
        .count()
        .groupBy(BATCH, *table.key)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter("copies > 1")
        .selectExpr(BATCH, *table.uniform_key_sql, "copies", "variants")
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys within each batch. If `variants` > 1, deduplication loses data."""
    return _audit_all_tables(spark, folder, _find_duplicate_keys)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find references to missing or late-arriving parent rows, per foreign key.

    `parent_batch` is the first batch containing the parent, or null if it never arrived.
    """
    deliveries = TypedDeliveries(spark, folder)

    def select_ids(table: str, column: str, parent: str) -> DataFrame:
        return (
            deliveries.rows(TABLES[table])
            .filter(f"{column} IS NOT NULL")
            .selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"'{parent}' AS parent",
                f"{column} AS parent_id",
                BATCH,
            )
        )

    parent_keys = dict.fromkeys(
        (parent, column, parent) for _, column, parent in FOREIGN_KEYS
    )
    parents = (
        functools.reduce(DataFrame.union, (select_ids(*key) for key in parent_keys))
        .groupBy("parent", "parent_id")
        .agg(F.min(BATCH).alias("parent_batch"))
    )
    children = functools.reduce(
        DataFrame.union, (select_ids(*fk) for fk in FOREIGN_KEYS)
    )
    return (
        children.groupBy(*children.columns)
        .count()
        .join(parents, ["parent", "parent_id"], "left")
        .filter(f"(parent_batch <= {BATCH}) IS NOT TRUE")
        .groupBy("parent", "table_name", "column_name", "parent_id")
        .agg(
            F.sum("count").alias("orphan_rows"),
            F.min(BATCH).alias("first_child_batch"),
            F.min("parent_batch").alias("parent_batch"),
        )
        .drop("parent")
    )


def _classify_upserts(rows: DataFrame, table: Table) -> DataFrame:
    """Count the `copies` per key and batch, and classify the upsert of the minimum-valued row."""
    values = struct(*table.values)
    previous = lag("kept").over(Window.partitionBy(*table.key).orderBy(BATCH))
    effect = (
        when(~key_is_not_null(table.key), "dropped")
        .when(col("previous").isNull(), "inserted")
        .when(col("previous") == col("kept"), "unchanged")
        .otherwise("updated")
    )
    return (
        rows.groupBy(BATCH, *table.key)
        .agg(count("*").alias("copies"), F.min(values).alias("kept"))
        .withColumn("previous", previous)
        .select(BATCH, "copies", effect.alias("effect"))
    )


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by load outcome for each table and batch, assuming no batch is rejected.

    Each row has a null key, is a duplicate within its batch, or is inserted, updated or unchanged.
    """
    effects = ("inserted", "updated", "unchanged")
    cumulative_window = Window.partitionBy("table_name").orderBy(BATCH)
    return (
        _audit_all_tables(spark, folder, _classify_upserts)
        .groupBy("table_name", BATCH)
        .agg(
            F.sum("copies").alias("staged_rows"),
            expr("sum(if(effect = 'dropped', copies, 0)) AS null_key_rows"),
            expr("sum(if(effect = 'dropped', 0, copies - 1)) AS duplicate_rows"),
            *(count_if(col("effect") == effect).alias(effect) for effect in effects),
        )
        .withColumn("final_rows", F.sum("inserted").over(cumulative_window))
    )


def _count_column_values(rows: DataFrame, table: Table) -> DataFrame:
    """Count the `copies` of each distinct value per column, grouping values in their native type."""

    def case_by_column(build_expr) -> str:
        cases = (f"WHEN grouping({c}) = 0 THEN {build_expr(c)}" for c in table.columns)
        return f"CASE {' '.join(cases)} END"

    def length_sql(column: str) -> str:
        return f"length({column})" if table.types[column] == TEXT else "NULL"

    counts = rows.groupingSets(
        [[column] for column in table.columns], *table.columns
    ).agg(
        expr(f"{case_by_column(repr)} AS column_name"),
        expr(f"{case_by_column('{} IS NULL'.format)} AS is_null"),
        expr(f"{case_by_column(length_sql)} AS length"),
        count("*").alias("copies"),
    )
    # Add a zero-count null row per column so that the columns of an empty table are still listed.
    column_names = ", ".join(map(repr, table.columns))
    placeholders = rows.sparkSession.sql(
        f"SELECT explode(array({column_names})), true, int(NULL), 0L"
    )
    return counts.drop(*table.columns).union(placeholders)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: null count, exact cardinality, top value count and max length."""
    return (
        _audit_all_tables(spark, folder, _count_column_values)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(is_null, copies, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("max(if(is_null, 0, copies)) AS top_count"),
            F.max("length").alias("max_length"),
        )
    )
