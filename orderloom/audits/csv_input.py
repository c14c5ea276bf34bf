"""Read and validate CSV batches without loading them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from orderloom.functions.csv_text import header_names
from orderloom.scratch import materialize
from orderloom.sources.csv_records import faulty_records, read_records, typed_rows
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, ORDER_ITEMS, REVIEWS, TABLES, Table

log = logging.getLogger(__name__)


def read_table(records: DataFrame, table: Table) -> tuple[DataFrame, int]:
    """Parse a table's records in one pass; return the valid typed rows and the malformed count."""
    observation = Observation()
    parsed_df = typed_rows(records, table, keep=["record_id"])
    parsed_df = parsed_df.observe(
        observation, count("fault").alias("unreadable"), count("*").alias("records")
    )
    valid_df = materialize(parsed_df.filter("fault IS NULL").drop("fault"))
    malformed_count = observation.get["unreadable"]
    total_count = observation.get["records"]
    level = logging.WARNING if malformed_count else logging.INFO
    log.log(
        level,
        "%s: %d of %d records are not readable",
        table.name,
        malformed_count,
        total_count,
    )
    return valid_df, malformed_count


def csv_read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid reviews with their text intact, and log the malformed record count."""
    return read_table(read_records(spark, folder), REVIEWS)[0]


def csv_read_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid order lines with exact amounts and timestamps, and log the malformed count."""
    return read_table(read_records(spark, folder), ORDER_ITEMS)[0]


def csv_quarantine(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Quarantine and return all raw records that would abort a load, with the failure reason."""
    invalid_df = faulty_records(read_records(spark, folder))
    return Warehouse.at(spark, location).store(
        "faulty_records", invalid_df.hint("rebalance")
    )


def csv_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each batch has a file with the expected header for each of the eight tables.

    `status` is the first match among 'missing', 'bad_header', 'empty' and 'ok'.
    """
    when_clauses = (
        f"WHEN '{table.name}' THEN array({', '.join(map(repr, table.columns))})"
        for table in TABLES.values()
    )
    expected_header = f"CASE table_name {' '.join(when_clauses)} END"
    is_bad_header = f"line_no = 0 AND {header_names('record_text')} IS DISTINCT FROM {expected_header}"
    table_label = when(
        col("table_name").isin(list(TABLES)), col("table_name")
    ).otherwise("other")
    count_cols = ("files", "data_records", "bad_headers", "headers")
    return (
        read_records(spark, folder)
        .groupBy(BATCH, table_label.alias("table_name"))
        .agg(
            count_distinct("file_id").alias("files"),
            expr("count_if(line_no != 0) AS data_records"),
            expr(f"count(if({is_bad_header}, 1, NULL)) AS bad_headers"),
            expr("count_if(line_no = 0) AS headers"),
        )
        .groupBy(BATCH)
        .agg(
            *(
                F.max(when(col("table_name") == name, struct(*count_cols))).alias(name)
                for name in TABLES
            )
        )
        .unpivot(BATCH, list(TABLES), "table_name", "found")
        .selectExpr(
            BATCH,
            "table_name",
            *(
                f"coalesce(found.{count_col}, 0) AS {count_col}"
                for count_col in count_cols[:-1]
            ),
            """CASE WHEN found IS NULL THEN 'missing'
                    WHEN found.bad_headers > 0 OR found.headers = 0 THEN 'bad_header'
                    WHEN found.data_records = 0 THEN 'empty'
                    ELSE 'ok' END AS status""",
        )
    )
