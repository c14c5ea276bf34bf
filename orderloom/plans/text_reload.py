"""Full reload: overwrite each table with a batch's records as strings, named by the CSV header."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    when,
)

from orderloom.functions.csv_text import field_text, header_names, split_record
from orderloom.session import run_in_parallel, create_small_df
from orderloom.sources.csv_records import data_records, read_records
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, TABLES

log = logging.getLogger(__name__)

# Table reload order within a batch. A failure skips the remaining tables of that batch.
RELOAD_ORDER = (
    "customers",
    "order_items",
    "payments",
    "reviews",
    "orders",
    "products",
    "sellers",
    "products_category",
)
PROFILE_DDL = (
    "table_name string, position int, column_name string, batch_no int, row_count bigint, "
    "null_count bigint, char_count bigint"
)


def reload_csv_as_text(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the tables with the CSV deliveries as text and profile each stored column."""
    warehouse = Warehouse.at(spark, location)
    reload_as_text(warehouse, read_records(spark, folder))
    return profile_text_tables(warehouse)


def reload_as_text(warehouse: Warehouse, records: DataFrame) -> bool:
    """Reload every batch and return whether all eight tables now hold the latest one.

    Nothing is cast, trimmed or deduplicated; short records are padded with nulls. A single pass
    determines which reloads succeed. Only the last successful reload per table is written, since it
    would overwrite the earlier ones.
    """

    def write_table(stats: Row) -> StoredTable:
        columns = _sanitize_column_names(stats.names)
        df = data_records(
            records.filter(col(BATCH) == stats.batch_no), [TABLES[stats.table_name]]
        )
        df = df.selectExpr(
            *(field_text(f"get(fields, {n})") for n in range(len(columns)))
        )
        df = df.toDF(*columns)
        properties = {"header": stats.names, BATCH: stats.batch_no}
        return warehouse.define(
            stats.table_name, df.schema, properties=properties
        ).replace(df)

    file_stats = _collect_file_stats(records)
    reloads = _last_successful_reloads(file_stats)
    if not reloads:
        return False
    written_tables = run_in_parallel(warehouse.spark, write_table, reloads)
    warehouse.drop_views()
    warehouse.commit(*written_tables)
    latest_batch = max(batch_no for batch_no, _ in file_stats)
    return [stats.batch_no for stats in reloads] == [latest_batch] * len(RELOAD_ORDER)


def get_text_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Return the tables written by a text reload, keyed by name."""
    tables = (warehouse.table(name) for name in warehouse.table_names())
    return {table.name: table for table in tables if "header" in table.properties}


def profile_text_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per text table column with its batch and row, null and character counts."""
    profiles = map(_profile_table, get_text_tables(warehouse).values())
    empty_df = create_small_df(warehouse.spark, [], PROFILE_DDL)
    return functools.reduce(DataFrame.union, profiles, empty_df)


def _collect_file_stats(records: DataFrame) -> dict[tuple[int, str], Row]:
    """Collect CSV statistics per batch and table.

    `names` holds the first header's column names, `broken` the malformed record count, and `widest`
    the maximum field count of a data record.
    """
    is_header = col("line_no") == 0
    stats_df = (
        records.filter(col("table_name").isin(*RELOAD_ORDER))
        .withColumn("width", array_size(expr(split_record("record_text"))))
        .groupBy(
            BATCH, "table_name", when(is_header, col("record_text")).alias("header")
        )
        .agg(
            F.min(when(is_header, col("record_id"))).alias("header_id"),
            count_if(~is_header & isnull("width")).alias("broken"),
            F.max(when(is_header, 0).otherwise(col("width"))).alias("widest"),
        )
        .groupBy(BATCH, "table_name")
        .agg(
            min_by("header", "header_id").alias("header"),
            F.sum("broken").alias("broken"),
            F.max("widest").alias("widest"),
        )
        .withColumn("names", expr(header_names("header")))
    )
    return {(stats.batch_no, stats.table_name): stats for stats in stats_df.collect()}


def _get_file_error(stats: Row | None) -> str | None:
    if stats is None or stats.header is None:
        return "no header"
    if stats.names is None or stats.broken:
        return "broken quoting"
    return "surplus fields" if stats.widest > len(stats.names) else None


def _last_successful_reloads(file_stats: dict[tuple[int, str], Row]) -> list[Row]:
    """Return each table's last successful reload, stopping each batch at its first failure."""
    latest_by_table = {}
    for batch_no in sorted({batch_no for batch_no, _ in file_stats}):
        for name in RELOAD_ORDER:
            stats = file_stats.get((batch_no, name))
            if error := _get_file_error(stats):
                log.warning(
                    "The reload of batch %d stops at %s: %s", batch_no, name, error
                )
                break
            latest_by_table[name] = stats
    return list(latest_by_table.values())


def _sanitize_column_names(names: list[str | None]) -> list[str]:
    """Make header names valid for Parquet by appending the position to empty or duplicate ones."""
    unique_names = {}
    for position, name in enumerate(names, start=1):
        while not name or name.lower() in unique_names:
            name = f"{name or 'column'}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _profile_table(table: StoredTable) -> DataFrame:
    """Profile all columns of the table in a single aggregation."""
    df = table.read().toDF(*(f"field_{n}" for n in range(len(table.schema))))
    counts_sql = ", ".join(
        f"struct(count(*) - count({field}), coalesce(sum(length({field})), 0))"
        for field in df.columns
    )
    column_names = lit(table.properties["header"]).cast("array<string>")
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS columns")
        .select("row_count", posexplode("columns").alias("index", "counts"))
        .select(
            lit(table.name),
            col("index") + 1,
            column_names[col("index")],
            lit(table.properties[BATCH]),
            "row_count",
            "counts.*",
        )
    )
