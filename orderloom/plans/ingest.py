"""Ingestion entry points. Each takes the input folder and the warehouse location.

Without a location, a job starts from an empty warehouse in the shared checkpoint folder.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterable, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from orderloom.plans.loading import Loader, get_load_history
from orderloom.plans.screening import ValidationPolicy, quarantine_rows, reject_batches
from orderloom.plans.setup import count_rows, reset_warehouse
from orderloom.session import as_schema, get_shuffle_partitions, create_small_df
from orderloom.sources.csv_files import DeliveredFile
from orderloom.sources.csv_records import CsvDeliveries, delivered_files, editions
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.targets import LOADED, LoadTarget, Outcome, WarehouseTarget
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
    TABLES,
    Table,
)

log = logging.getLogger(__name__)

CHANGES_DDL = (
    "table_name string, key_id string, key_no int, batch_no int, change string"
)
REPORT_DDL = "batch_no int, table_name string, status string, staged_rows bigint, final_rows bigint"
REJECTION_REPORT_DDL = "batch_no int, table_name string, status string, cause string, faulty_records bigint"
QUARANTINE_REPORT_DDL = (
    "table_name string, batch_no int, null_key_rows bigint, long_state_rows bigint, "
    "orphan_rows bigint, accepted_rows bigint, final_rows bigint"
)
RECOVERY_REPORT_DDL = "table_name string, rows_at_stop bigint, rows_after_restart bigint, rows_after_repeat bigint"


def build_load_report(
    spark: SparkSession, outcomes: Iterable[Outcome], causes: bool = False
) -> DataFrame:
    """Return one row per batch and table, with its status and its staged and final row counts."""
    schema = as_schema(f"{REPORT_DDL}, cause string" if causes else REPORT_DDL)
    return create_small_df(spark, map(attrgetter(*schema.names), outcomes), schema)


def create_typed_loader(
    warehouse: Warehouse, folder: str, policy: ValidationPolicy = reject_batches
) -> Loader:
    """Create a loader for the typed deliveries in `folder`."""
    return Loader(
        WarehouseTarget(warehouse), TypedDeliveries(warehouse.spark, folder), policy
    )


def load_csv(
    spark: SparkSession,
    folder: str,
    target: LoadTarget,
    policy: ValidationPolicy = reject_batches,
) -> list[Outcome]:
    """Load the CSV deliveries in `folder` and log the outcome for every file.

    Files are identified by path, size and modification time; already loaded files are not opened.
    Unbatched files form the next batch, unless all of them match an earlier submission exactly.
    """
    files = delivered_files(spark, folder)
    history = get_load_history(target)
    loaded = {
        (o.table_name, o.batch_no, o.edition) for o in history if o.status == LOADED
    }
    unbatched_batch_no = _resolve_unbatched_batch_no(files, history)
    deliveries = CsvDeliveries(
        spark, folder, files, unbatched_batch_no, lambda *key: key in loaded
    )
    outcomes = Loader(target, deliveries, policy).load()

    outcomes_by_table_batch = {(o.table_name, o.batch_no): o for o in outcomes}
    for file in deliveries.files:
        outcome = outcomes_by_table_batch.get((file.table_name, file.batch_no))
        if outcome is None:
            log.warning("%s ignored: it is no CSV file of a known table", file.path)
        elif outcome.status != LOADED:
            log.warning("%s %s (%s)", file.path, outcome.status, outcome.cause)
        else:
            already_loaded = (
                outcome.table_name,
                outcome.batch_no,
                outcome.edition,
            ) in loaded
            log.info(
                "%s %s",
                file.path,
                "unchanged since it was loaded" if already_loaded else LOADED,
            )
    return outcomes


def _resolve_unbatched_batch_no(
    files: Sequence[DeliveredFile], history: Sequence[Outcome]
) -> int:
    """Return the latest batch that matches all unbatched files, or else the next batch number."""
    submitted = {(o.table_name, o.batch_no): o.edition for o in history}
    unbatched = editions(file for file in files if file.batch_no is None)
    batches = sorted({outcome.batch_no for outcome in history}, reverse=True)
    for batch_no in batches:
        if all(
            submitted.get((name, batch_no)) == fingerprint
            for (name, _), fingerprint in unbatched.items()
        ):
            return batch_no
    return max(batches, default=0) + 1


def changed_keys(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the CSV deliveries, including corrections to old batches, and return the changed keys.

    `change` is 'insert' for a new key and 'update' for changed values; `batch_no` is the source
    batch. A rerun on the same files reports no changes, except for batches whose missing parent
    rows were loaded by the previous run.
    """
    target = WarehouseTarget(Warehouse.at(spark, location))
    before = {table: target.writer(table).stored for table in TABLES.values()}
    load_csv(spark, folder, target)
    versions = (
        (table, old, target.writer(table).stored) for table, old in before.items()
    )
    changes = (
        _diff_table(t, old, new)
        for t, old, new in versions
        if old.folders != new.folders
    )
    return functools.reduce(
        DataFrame.union, changes, create_small_df(spark, [], CHANGES_DDL)
    )


def _diff_table(table: Table, old: StoredTable, new: StoredTable) -> DataFrame:
    values = struct(*table.values)
    return (
        old.look_up(new.last_written(), f"struct({', '.join(table.values)})", "old")
        .filter(~values.eqNullSafe(col("old")))
        .selectExpr(
            f"'{table.name}' AS table_name",
            *table.uniform_key_sql,
            "last_batch AS batch_no",
            "if(old IS NULL, 'insert', 'update') AS change",
        )
    )


def ingest_csv_deliveries(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run the main load: read, validate and upsert all CSV deliveries, and return the load report.

    A missing file, malformed record or constraint violation fails that table's batch without
    writing any rows, and the same batch is skipped for downstream tables. The report also covers
    batches from earlier runs on the same warehouse.
    """
    target = WarehouseTarget(Warehouse.at(spark, location))
    load_csv(spark, folder, target)
    return build_load_report(spark, get_load_history(target))


def ingest_all_batches(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Like `ingest_csv_deliveries`, but for typed deliveries. An empty batch is not an error."""
    return build_load_report(
        spark, create_typed_loader(Warehouse.at(spark, location), folder).load()
    )


def ingest_newest_batch(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run the routine incremental load: upsert the latest typed delivery and report on it.

    A new warehouse is bucketed, so only the delivery is shuffled, not the stored tables.
    Any earlier deliveries missing from the warehouse are backfilled first.
    """
    warehouse = Warehouse.at(spark, location)
    if not warehouse.table_names():
        reset_warehouse(
            spark, warehouse.location, buckets=get_shuffle_partitions(spark)
        )
    loader = create_typed_loader(warehouse, folder)
    batches = loader.deliveries.batches(TABLES.values())
    loader.load(batches=batches[:-1])
    return build_load_report(spark, loader.load(batches=batches[-1:]))


def refused_batches(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the CSV deliveries and return a report of failed and skipped batches for the supplier.

    `cause` gives the missing file, the blocking upstream tables, or invalid row counts by reason.
    """
    target = WarehouseTarget(Warehouse.at(spark, location))
    load_csv(spark, folder, target)
    rows = (
        (o.batch_no, o.table_name, o.status, o.cause, sum(o.faults.values()))
        for o in get_load_history(target)
        if o.status != LOADED
    )
    return create_small_df(spark, rows, REJECTION_REPORT_DDL)


def ingest_with_quarantine(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load typed deliveries and report row counts. Bad rows are quarantined and fail no batch."""
    outcomes = create_typed_loader(
        Warehouse.at(spark, location), folder, quarantine_rows
    ).load()
    rows = (
        (
            outcome.table_name,
            outcome.batch_no,
            *(
                outcome.faults.get(violation, 0)
                for violation in ("null_key", "long_state", "orphan")
            ),
            outcome.staged_rows - sum(outcome.faults.values()),
            outcome.final_rows,
        )
        for outcome in outcomes
        if outcome.staged_rows
    )
    return create_small_df(spark, rows, QUARANTINE_REPORT_DDL)


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery in a scratch warehouse and report visible row counts at each step.

    The load of the latest batch is interrupted between writing and committing `order_items`. A new
    loader resumes it using only persisted state. The batch is then replayed to check idempotency.
    """
    location = Warehouse.at(spark).location

    def create_loader() -> Loader:
        return create_typed_loader(Warehouse(spark, location), folder)

    def count_visible_rows() -> dict[str, int]:
        reader = WarehouseTarget(Warehouse(spark, location))
        return count_rows({name: reader.read(table) for name, table in TABLES.items()})

    loader = create_loader()
    batches = loader.deliveries.batches(TABLES.values())
    loader.load([ORDERS, SELLERS, PRODUCTS, PRODUCTS_CATEGORY], batches)
    loader.load([ORDER_ITEMS, PAYMENTS, REVIEWS], batches[:-1])
    loader.prepare(ORDER_ITEMS, batches)
    at_stop = count_visible_rows()
    create_loader().load()
    after_restart = count_visible_rows()
    create_loader().load(batches=batches[-1:])
    after_repeat = count_visible_rows()
    rows = (
        (name, at_stop[name], after_restart[name], after_repeat[name])
        for name in TABLES
    )
    return create_small_df(spark, rows, RECOVERY_REPORT_DDL)


def upsert_table(
    spark: SparkSession, folder: str, table: Table, location: str | None = None
) -> DataFrame:
    """Load one table's typed deliveries, upstream tables first, and return the stored table."""
    target = WarehouseTarget(Warehouse.at(spark, location))
    Loader(target, TypedDeliveries(spark, folder)).load([table])
    return target.read(table)


def upsert_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert customers, rejecting any batch with a null key or a state over two characters."""
    return upsert_table(spark, folder, CUSTOMERS, location)


def upsert_sellers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert sellers, rejecting any batch with a null key or a state over two characters."""
    return upsert_table(spark, folder, SELLERS, location)


def upsert_products(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert products, which have no upstream dependencies."""
    return upsert_table(spark, folder, PRODUCTS, location)


def upsert_products_category(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert category translations, which have no upstream dependencies."""
    return upsert_table(spark, folder, PRODUCTS_CATEGORY, location)


def upsert_orders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert orders; a batch is accepted only if its customers are loaded."""
    return upsert_table(spark, folder, ORDERS, location)


def upsert_order_items(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert order items once the same batch is loaded for orders, products and sellers."""
    return upsert_table(spark, folder, ORDER_ITEMS, location)


def upsert_payments(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert payments; a batch is accepted only if its orders are loaded."""
    return upsert_table(spark, folder, PAYMENTS, location)


def upsert_reviews(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert reviews, keeping one row per review even if it references several orders."""
    return upsert_table(spark, folder, REVIEWS, location)
