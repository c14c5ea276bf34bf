"""Tests for load semantics against the Parquet warehouse and database targets."""

import logging

import pytest
from orderloom.plans.ingest import (
    build_load_report,
    refused_batches,
    create_typed_loader,
)
from orderloom.plans.loading import Loader
from orderloom.plans.screening import quarantine_rows
from orderloom.plans.setup import reset_warehouse
from orderloom.sources.database import Database
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.targets import WarehouseTarget
from orderloom.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS, TABLES
from tests.support import (
    assert_df_equal,
    build_csv_log,
    run_reference_query,
    file_name,
    header,
    row,
    collect_sorted,
)


@pytest.fixture
def database(spark) -> Database:
    database = Database.embedded(spark)
    database.create_tables()
    return database


@pytest.fixture
def bucketed(spark, warehouse):
    return reset_warehouse(spark, warehouse.location, buckets=2)


@pytest.fixture(params=["warehouse", "bucketed", "database"])
def target(request):
    store = request.getfixturevalue(request.param)
    return store if request.param == "database" else WarehouseTarget(store)


def get_batch_statuses(outcomes, table):
    return [
        (o.batch_no, o.status, o.cause) for o in outcomes if o.table_name == table.name
    ]


def test_upsert_keeps_smallest_row_of_latest_batch_including_nulls(
    spark, target, deliver
):
    folder = deliver(
        orders=[
            row("A", None, "shipped"),
            row("B", None, "delivered"),
            row("B", None, None, batch_no=2),
            row("C", None, "created", batch_no=2),
            row("C", None, "approved", batch_no=2),
        ]
    )
    for batches in ([1], [2], [1, 2]):
        Loader(target, TypedDeliveries(spark, folder)).load([ORDERS], batches)
    orders_df = target.read(ORDERS).select("order_id", "order_status")
    assert collect_sorted(orders_df) == [
        ("A", "shipped"),
        ("B", None),
        ("C", "approved"),
    ]


def test_orphan_fails_batch_even_if_parent_arrives_in_later_batch(
    spark, target, deliver, caplog
):
    folder = deliver(
        customers=[row("late", batch_no=2)],
        orders=[row("A", "late"), row(None, batch_no=2)],
    )
    for _ in range(2):
        with caplog.at_level(logging.INFO, "orderloom"):
            outcomes = Loader(target, TypedDeliveries(spark, folder)).load([REVIEWS])
        assert get_batch_statuses(outcomes, ORDERS) == [
            (1, "failed", "orphan: 1"),
            (2, "failed", "null_key: 1"),
        ]
        assert get_batch_statuses(outcomes, REVIEWS)[0] == (
            1,
            "skipped",
            "waits for orders",
        )
        assert target.read(ORDERS).isEmpty()
    assert "customers batch 2 loaded: 1 rows staged, 1 in table" in caplog.text
    assert "orders batch 1 failed (orphan: 1)" in caplog.text


def test_corrected_and_late_batches_load_without_overwriting_newer_rows(
    spark, target, deliver
):
    def load_customers(*customers):
        deliveries = TypedDeliveries(spark, deliver(customers=list(customers)))
        return get_batch_statuses(
            Loader(target, deliveries).load([CUSTOMERS]), CUSTOMERS
        )

    assert load_customers(row("c", customer_state="ABC", batch_no=5)) == [
        (5, "failed", "long_state: 1")
    ]
    assert load_customers(row("c", customer_state="É😀", batch_no=5)) == [
        (5, "loaded", None)
    ]
    late_rows = (row(key, customer_state="XX", batch_no=4) for key in "cd")
    assert load_customers(*late_rows) == [(4, "loaded", None)]
    assert collect_sorted(target.read(CUSTOMERS).select("customer_state")) == [
        ("XX",),
        ("É😀",),
    ]
    assert [outcome.final_rows for outcome in target.ledger(CUSTOMERS)] == [2, 2]


def test_keys_are_case_and_whitespace_sensitive(spark, target, deliver):
    input_rows = [
        *(row(key, "old") for key in ("a", "a ", "A")),
        row("a ", "new", batch_no=2),
    ]
    loader = Loader(target, TypedDeliveries(spark, deliver(customers=input_rows)))
    for batch_no in (1, 2):
        loader.load([CUSTOMERS], [batch_no])
    customers_df = target.read(CUSTOMERS).select("customer_id", "customer_unique_id")
    assert collect_sorted(customers_df) == [("A", "old"), ("a", "old"), ("a ", "new")]


def test_prepared_load_is_not_visible_until_commit(spark, target, deliver):
    loader = Loader(target, TypedDeliveries(spark, deliver(customers=[row("c")])))
    pending_load = loader.prepare(CUSTOMERS, [1])
    assert target.read(CUSTOMERS).isEmpty() and not target.ledger(CUSTOMERS)
    pending_load.commit()
    assert target.read(CUSTOMERS).count() == 1


def test_incremental_load_matches_full_load(spark, warehouse, folders):
    loader = create_typed_loader(warehouse, folders["messy"])
    batches = loader.deliveries.batches(TABLES.values())
    outcomes = [
        outcome for batch_no in batches for outcome in loader.load(batches=[batch_no])
    ]
    assert {outcome.status for outcome in outcomes} == {"loaded", "failed", "skipped"}
    assert_df_equal(
        build_load_report(spark, outcomes),
        run_reference_query("ingest_all_batches", folders["messy"]),
    )
    assert_df_equal(
        warehouse.read("order_items"),
        run_reference_query("upsert_order_items", folders["messy"]),
    )
    folders_before_rerun = warehouse.folders_in_use()
    assert loader.load() == outcomes
    assert warehouse.folders_in_use() == folders_before_rerun


def test_error_blocks_only_dependent_tables(warehouse, deliver, tmp_path):
    folder = deliver(
        orders=[row("A")], order_items=[row("A", 1)], payments=[row("A", 1)]
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / folder / file_name("sellers")).write_text("not Parquet")
    with pytest.raises(Exception, match="raw_sellers"):
        create_typed_loader(warehouse, folder).load(batches=[1])
    assert warehouse.read("payments").count() == 1
    assert WarehouseTarget(warehouse).read(ORDER_ITEMS).isEmpty()


def test_each_rejected_batch_reports_its_cause(spark, deliver):
    # Synthetic invalid records.
    invalid_records = {
        "sellers": ["s,x,,", '"cut', ",1,,"],
        "payments": ["unknown,1,,,"],
    }
    input_tables = set(TABLES) - {"products_category"}
    csv_log = build_csv_log(
        *(
            (1, name, [header(name), *invalid_records.get(name, [])])
            for name in input_tables
        )
    )
    assert collect_sorted(refused_batches(spark, deliver(csv_records=csv_log))) == [
        (1, "order_items", "skipped", "waits for sellers", 0),
        (1, "payments", "failed", "orphan: 1", 1),
        (1, "products_category", "failed", "missing file", 0),
        (1, "sellers", "failed", "bad_value: 1, null_key: 1, quoting: 1", 3),
    ]


def test_quarantine_stores_each_invalid_row_once_with_its_cause(warehouse, deliver):
    folder = deliver(
        customers=[
            row("good"),
            row("long", customer_state="ABC"),
            row(None, customer_state="ABC"),
        ],
        orders=[
            row("A", "good"),
            row("B", "long"),
            row("B", "long"),
            row(None, "long"),
            row("C"),
        ],
    )
    for _ in range(2):
        create_typed_loader(warehouse, folder, quarantine_rows).load([ORDERS])
        customers_df = warehouse.read("quarantine_customers").select(
            "customer_id", "fault"
        )
        orders_df = warehouse.read("quarantine_orders").select("order_id", "fault")
        assert collect_sorted(customers_df) == [
            (None, "null_key"),
            ("long", "long_state"),
        ]
        assert collect_sorted(orders_df) == [
            (None, "null_key"),
            ("B", "orphan"),
            ("B", "orphan"),
        ]
        assert collect_sorted(warehouse.read("orders").select("order_id")) == [
            ("A",),
            ("C",),
        ]


def test_rows_duplicated_by_task_retry_are_restaged(
    spark, database, deliver, monkeypatch
):
    original_write = Database.write
    copy_counts = iter([2, 1])

    def write_with_duplicates(self, df, name, types):
        original_write(
            self, df.union(df) if next(copy_counts) == 2 else df, name, types
        )

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    Loader(database, TypedDeliveries(spark, deliver(customers=[row("c")]))).load(
        [CUSTOMERS]
    )
    assert database.read(CUSTOMERS).count() == 1


def test_existing_table_with_incompatible_schema_is_rejected(spark):
    database = Database.embedded(spark)
    database.execute('CREATE TABLE customers ("customer_id" VARCHAR(10))')
    with pytest.raises(ValueError, match="customers lacks the columns.*key_hash"):
        database.create_tables()
