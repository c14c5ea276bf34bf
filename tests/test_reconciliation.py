"""Tests for jobs whose row counts or monetary totals must reconcile exactly."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.delivery import delivery_curve
from orderloom.analytics.payments import seller_payouts
from orderloom.audits.drift import column_drift
from orderloom.audits.reconciliation import revenue_reconciliation, warehouse_gaps
from orderloom.plans.marts import revenue_per_seller
from tests.support import run_reference_query, connect, row, collect_sorted


def test_revenue_reconciliation_matches_source_and_mart_totals(spark, folders):
    source_dir = folders["sample"]
    totals_by_outcome = {
        outcome: totals
        for outcome, *totals in collect_sorted(
            revenue_reconciliation(spark, source_dir)
        )
    }
    [source_totals] = (
        connect(source_dir)
        .sql("SELECT count(*), sum(price) FROM raw_order_items")
        .fetchall()
    )
    mart_df = revenue_per_seller(spark, source_dir).agg(
        F.sum("qty_items_sold"), F.sum("total_revenue")
    )
    assert tuple(map(sum, zip(*totals_by_outcome.values()))) == source_totals
    assert totals_by_outcome["in_mart"] == list(mart_df.first())


def test_rejected_batch_leaves_missing_and_stale_keys(spark, deliver):
    loaded = [row("same", 1), row("moved", 1)]
    rejected = [
        row(*seller, batch_no=2)
        for seller in (["same", 1], ["moved", 2], ["new"], [None])
    ]
    assert collect_sorted(
        warehouse_gaps(spark, deliver(sellers=loaded + rejected))
    ) == [
        ("sellers", "moved", None, "stale", 2),
        ("sellers", "new", None, "missing", 2),
    ]


def test_rounding_remainder_is_allocated_to_largest_share(spark, deliver):
    prices = {"a": 10, "b": 30, "c": 30, "refund": -5}
    source_dir = deliver(
        order_items=[
            row("o", n, "p", seller, price=prices[seller])
            for n, seller in enumerate(prices)
        ],
        payments=[row("o", 1, payment_value="0.60"), row("o", 2, payment_value="0.40")],
    )
    payouts = dict(
        collect_sorted(seller_payouts(spark, source_dir).select("seller_id", "payout"))
    )
    assert payouts == {"a": Decimal("0.14"), "b": Decimal("0.44"), "c": Decimal("0.42")}


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_payouts_and_unallocated_amount_sum_to_total_payments(spark, folders, data):
    payouts = dict(
        collect_sorted(
            seller_payouts(spark, folders[data]).select("seller_id", "payout")
        )
    )
    payments = (
        run_reference_query("stg_payments", folders[data])["payment_value"]
        .drop_null()
        .to_pylist()
    )
    assert payouts[None] != 0 and sum(payouts.values()) == sum(payments)


def test_delivery_curve_treats_open_orders_as_right_censored(spark, deliver):
    def make_order(order_id, purchase_day, delivered_at=None):
        return row(
            order_id, None, None, f"2024-01-{purchase_day}", None, None, delivered_at
        )

    orders = [
        make_order("quick", "01", "2024-01-03"),
        make_order("slow", "01", "2024-01-09"),
        make_order("waiting for 19 days", "01"),
        make_order("waiting for 5 days", "15"),
        make_order("placed today", "20"),
        row("delivered at a lost time", None, "delivered", "2024-01-01"),
    ]
    assert collect_sorted(delivery_curve(spark, deliver(orders=orders))) == [
        (None, 2, 4, 1, pytest.approx(1 - 3 / 4), 1),
        (None, 8, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2), 1),
    ]


def test_prices_in_cents_produce_maximum_drift(spark, deliver):
    factors = {1: 1, 2: 1, 3: 100}
    items = [
        row(price=price * factors[n], batch_no=n)
        for n in factors
        for price in (5, 20, 90)
    ]
    drift_df = column_drift(spark, deliver(order_items=items)).filter(
        "column_name = 'price'"
    )
    assert dict(collect_sorted(drift_df.select("batch_no", "drift"))) == {
        1: None,
        2: 0,
        3: pytest.approx(1),
    }
