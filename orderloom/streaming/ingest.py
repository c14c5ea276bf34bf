"""Streaming ingestion jobs that separate out invalid rows and upsert or append the rest."""

from __future__ import annotations

import functools
import logging
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_seconds

from orderloom.operators.constraints import flag_row_violations
from orderloom.operators.dedup import key_is_not_null
from orderloom.session import default_setting, run_in_parallel
from orderloom.sources.csv_files import assemble_records, list_files, read_lines
from orderloom.sources.csv_records import (
    RECORD_DDL,
    RECORD_LOG,
    faulty_records,
    typed_rows,
)
from orderloom.sources.files import HadoopPath
from orderloom.sources.update import WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import Pace, start_stream
from orderloom.tables import ORDER_ITEMS, ORDERS, REVIEWS, TABLES, Table

log = logging.getLogger(__name__)

# 2020-01-01 UTC. An unbatched file's batch number is its modification time in seconds since then.
UNBATCHED_FILE_EPOCH = 1_577_836_800
STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _load_records(txn: WarehouseTransaction, records: DataFrame) -> None:
    """Quarantine invalid rows from the materialized `records` and upsert the rest by table."""

    def upsert(table: Table) -> None:
        flagged_df = flag_row_violations(typed_rows(records, table), table)
        txn.keep_current(
            table.name, table.key, flagged_df.filter("fault IS NULL").drop("fault")
        )

    writes = [
        functools.partial(txn.append, "quarantine_csv", faulty_records(records)),
        *(functools.partial(upsert, table) for table in TABLES.values()),
    ]
    run_in_parallel(txn.warehouse.spark, operator.call, writes)


def stream_csv_ingest(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest CSV batches into all eight tables as they arrive and return the orders table.

    Reads the folder's record log if present, otherwise its CSV files. Files outside a numbered
    subfolder get their batch number from their modification time, so newer files take precedence.

    Records that are malformed or have a null key or an overlong state code are written to
    `quarantine_csv` with the reason. Foreign keys are not validated, since parent rows may arrive
    later.
    """
    warehouse = Warehouse.at(spark, location)

    def load_record_log(txn: WarehouseTransaction, records: DataFrame) -> None:
        known_records = records.filter(col("table_name").isin(list(TABLES)))
        _load_records(
            txn, txn.scratch.store(known_records, partition_by=("table_name",))
        )

    def load_csv_files(txn: WarehouseTransaction, lines: DataFrame) -> None:
        _load_records(txn, assemble_records(lines, folder, txn.scratch))

    if HadoopPath(spark, folder).holds(RECORD_LOG):
        stream = pace.read(spark, f"{folder}/{RECORD_LOG}", RECORD_DDL)
        process_batch = load_record_log
    else:
        for file in list_files(spark, folder):
            if file.table_name is None:
                log.warning("%s ignored: it is no CSV file of a known table", file.path)
        mtime_batch_no = (
            unix_seconds("_metadata.file_modification_time") - UNBATCHED_FILE_EPOCH
        ).cast("int")
        stream = read_lines(pace.reader(spark), folder, mtime_batch_no)
        process_batch = load_csv_files
    start_stream(
        "csv_ingest", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read(ORDERS.name)


def stream_upsert_order_items(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert into `order_items`. Late rows from an older batch never overwrite newer ones.

    Rows with a null key are written to `order_items_without_key`.
    """
    warehouse = Warehouse.at(spark, location)

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        txn.append(
            "order_items_without_key",
            batch_df.filter(~key_is_not_null(ORDER_ITEMS.key)),
        )
        txn.keep_current(ORDER_ITEMS.name, ORDER_ITEMS.key, batch_df)

    stream = pace.read_deliveries(spark, folder, ORDER_ITEMS)
    start_stream(
        "upsert_order_items", stream, warehouse, pace, process_batch
    ).awaitTermination()
    return warehouse.read(ORDER_ITEMS.name)


def stream_dedup_reviews(
    spark: SparkSession, folder: str, location: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each review version to `review_versions` once, however late or often it arrives.

    A version is new if it has only been seen in one micro-batch. Unlike `dropDuplicates`, this
    aggregation combines duplicates before the shuffle, so heavily resent rows don't cause skew.
    The state never expires, so it is kept on disk in RocksDB unless the session configures its own
    state store provider.
    """
    warehouse = Warehouse.at(spark, location)
    new_versions = (
        pace.read_deliveries(spark, folder, REVIEWS)
        .filter(key_is_not_null(REVIEWS.key))
        .withColumn("micro_batch", current_timestamp())
        .groupBy(*REVIEWS.columns)
        .agg((F.min("micro_batch") == F.max("micro_batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame) -> None:
        txn.append("review_versions", batch_df)

    with default_setting(spark, STATE_STORE_CONF_KEY, ROCKSDB_PROVIDER):
        query = start_stream(
            "dedup_reviews", new_versions, warehouse, pace, process_batch
        )
    query.awaitTermination()
    return warehouse.read("review_versions")
