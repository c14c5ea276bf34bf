"""Tests for the warehouse serving layer: catalog views, the star schema, and data erasure."""

import functools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from orderloom.plans.ingest import create_typed_loader
from orderloom.plans.publishing import publish_models
from orderloom.plans.retention import erase_buyers
from orderloom.plans.screening import quarantine_rows
from orderloom.plans.setup import reset_warehouse
from orderloom.plans.star import sales_star_schema
from orderloom.sources import stored_table
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import ORDERS
from tests.support import row, collect_sorted

CUTOFF = datetime(2024, 7, 1)


def find_files_containing(warehouse, text):
    files = Path(warehouse.location).rglob("*.parquet")
    return [file for file in files if text in str(pq.read_table(file).to_pylist())]


@pytest.fixture
def loader(warehouse, deliver):
    source_dir = deliver(
        customers=[
            row("gone 1", "gone"),
            row("gone 2", "gone", batch_no=2),
            row("c", "stays"),
        ],
        orders=[
            row("gone o", "gone 1", None, "2024-06-30 23:59:59"),
            row("o", "c", None, "2024-07-01"),
        ],
        order_items=[row("gone o", 1), row("gone o", None), row("o", 1)],
        payments=[row("gone o", 1), row("gone o", 1, "voucher", batch_no=2)],
        reviews=[row("r", "gone o"), row("without order")],
    )
    loader = create_typed_loader(warehouse, source_dir, quarantine_rows)
    for batch_no in (1, 2):
        loader.load(batches=[batch_no])
    return loader


def run_with_catalog_update_failure(monkeypatch, job):
    """Run a job, injecting a failure after its commit is written but before the catalog update."""
    original_advance = Warehouse._advance

    def advance_then_fail(*args, **kwargs):
        original_advance(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Warehouse, "_advance", advance_then_fail)
        job()


def test_load_retry_refreshes_stale_views_after_crash(
    spark, warehouse, deliver, monkeypatch
):
    reset_warehouse(spark, warehouse.location)
    publish_models(spark, warehouse.location, "interrupted_load")
    load = create_typed_loader(warehouse, deliver(sellers=[row("s")])).load
    run_with_catalog_update_failure(monkeypatch, load)
    assert spark.newSession().table("interrupted_load.stg_sellers").count() == 0
    load()
    assert spark.newSession().table("interrupted_load.stg_sellers").count() == 1


def test_erasure_retry_refreshes_stale_views_after_crash(
    spark, warehouse, loader, monkeypatch
):
    publish_models(spark, warehouse.location, "interrupted_erasure")
    erase = functools.partial(erase_buyers, spark, warehouse.location, CUTOFF)
    run_with_catalog_update_failure(monkeypatch, erase)
    assert spark.newSession().table("interrupted_erasure.stg_customers").count() == 3
    assert erase().leftovers == [] and not find_files_containing(warehouse, "gone")
    assert spark.newSession().table("interrupted_erasure.stg_customers").count() == 1


def test_erasure_is_atomic_and_purges_rows_from_all_files(
    spark, warehouse, loader, monkeypatch
):
    def fail_commit(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Warehouse, "commit", fail_commit)
        erase_buyers(spark, warehouse.location, CUTOFF)
    erasure = erase_buyers(spark, warehouse.location, CUTOFF)
    assert collect_sorted(erasure.buyers) == [
        ("gone", datetime(2024, 6, 30, 23, 59, 59), 2, 1, 1, 1, 1)
    ]
    assert not erasure.leftovers and not find_files_containing(warehouse, "gone")
    assert collect_sorted(warehouse.read("reviews").select("review_id")) == [
        ("without order",)
    ]
    assert [outcome.final_rows for outcome in loader.target.ledger(ORDERS)] == [1, 1]
    loader.load()
    assert erase_buyers(spark, warehouse.location, CUTOFF).buyers.isEmpty()


def test_erasure_reports_but_keeps_directories_from_earlier_runs(
    spark, warehouse, loader, monkeypatch
):
    monkeypatch.setattr(stored_table, "_own_folders", set())
    leftover_dirs = erase_buyers(spark, warehouse.location, CUTOFF).leftovers
    unpurged_dirs = {
        str(file.parent) for file in find_files_containing(warehouse, "gone")
    }
    assert unpurged_dirs and unpurged_dirs <= set(leftover_dirs) <= set(
        warehouse.unused_folders()
    )


def test_dimensions_have_stable_surrogate_keys_and_unknown_member(
    spark, warehouse, deliver
):
    tables = {
        "sellers": [row("m"), row("z")],
        "orders": [
            row("o", None, None, "2024-02-28"),
            row("p", None, None, "2024-03-01"),
        ],
        "order_items": [row("o", 1, None, "z"), row("unknown", 1, None, "a")],
    }
    sales_star_schema(spark, deliver(**tables), warehouse.location)
    tables["sellers"] += [row("a", batch_no=2), row("m", 7, batch_no=2)]
    facts_df = sales_star_schema(spark, deliver(**tables), warehouse.location)
    assert collect_sorted(facts_df.select("seller_key", "date_key")) == [
        (2, 20240228),
        (3, 0),
    ]
    sellers_df = warehouse.read("dim_seller").select("seller_key", "seller_id")
    assert collect_sorted(sellers_df) == [(0, None), (1, "m"), (2, "z"), (3, "a")]
    date_keys = [date_row[0] for date_row in collect_sorted(warehouse.read("dim_date"))]
    assert date_keys == [0, 20240228, 20240229, 20240301]
    assert [
        warehouse.read(f"dim_{name}").count() for name in ("customer", "product")
    ] == [1, 1]
