"""Tests for incrementally maintained warehouse tables."""

from pathlib import Path

import pytest

from orderloom.plans.facts import order_facts
from orderloom.plans.history import order_history, orders_as_of, update_order_history
from orderloom.plans.refresh import MART_TABLE, seller_revenue_refresh
from orderloom.sources.deliveries import TypedDeliveries
from tests.messy import VALID_BATCHES
from tests.support import assert_df_equal, run_reference_query, row, collect_sorted


@pytest.mark.parametrize("buckets", [0, 2])
def test_history_updates_incrementally_and_supports_as_of_reads(
    spark, warehouse, folders, buckets
):
    warehouse.reset(buckets=buckets)
    folder = folders["messy"]
    for batch_no in (*VALID_BATCHES, VALID_BATCHES[-1]):
        history_df = update_order_history(
            warehouse, TypedDeliveries(spark, folder, batch_no)
        )
    assert_df_equal(history_df, run_reference_query("order_history", folder))
    expected_snapshot = run_reference_query(
        "current_orders", folder, "batch_no <= 5"
    ).drop_columns("batch_no")
    assert_df_equal(orders_as_of(history_df, 5), expected_snapshot)


def test_refresh_counts_reassigned_item_and_late_seller_exactly_once(
    spark, warehouse, deliver
):
    folder = deliver(
        orders=[row("o"), row("untouched")],
        sellers=[row("from"), row("to"), row("late", batch_no=2)],
        order_items=[
            row("o", 1, "p", "from", price=5),
            row("o", 2, "p", "to", price=1),
            row("untouched", 1, "p", "late", price=9),
            row("o", 1, "p", "to", price=6, batch_no=2),
        ],
    )
    changes_df = seller_revenue_refresh(spark, folder, warehouse.location)
    assert collect_sorted(
        changes_df.select("seller_id", "change", "old_total_revenue", "total_revenue")
    ) == [
        ("from", "delete", 5, None),
        ("late", "insert", None, 9),
        ("to", "update", 1, 7),
    ]
    assert seller_revenue_refresh(spark, folder, warehouse.location).isEmpty()
    assert warehouse.read(MART_TABLE).count() == 2


def test_late_arriving_row_can_retract_history_version(spark, warehouse, deliver):
    order_history(
        spark, deliver(orders=[row("o"), row("o", "c", batch_no=2)]), warehouse.location
    )
    history_df = order_history(
        spark, deliver(orders=[row("o", batch_no=2)]), warehouse.location
    )
    assert collect_sorted(history_df.select("version", "valid_to_batch")) == [(1, None)]


def test_order_facts_partitions_by_month_and_is_idempotent(spark, warehouse, deliver):
    folder = deliver(orders=[row("a", None, None, "2024-03-31 23:59:59"), row("b")])
    for _ in range(2):
        assert order_facts(spark, folder, warehouse.location).count() == 2
    (table_dir,) = warehouse.folders_in_use()
    assert (Path(table_dir) / "purchase_month=2024-03-01").is_dir()
