"""Tests for sketch-based estimates against exact results."""

import math

import pytest

from orderloom.analytics import sketches
from tests.support import connect, collect_sorted, connect_with_models


@pytest.fixture(params=["large", "messy", "empty"])
def folder(request, folders, data_root):
    return folders.get(request.param, str(data_root / "sf0.1"))


def test_distinct_buyers(spark, folder):
    exact = connect_with_models(
        folder, "stg_order_items", "stg_orders", "stg_customers"
    ).sql(
        """SELECT seller_id, unnest([strftime(purchased_at, '%Y-%m'), 'all']) AS period,
               customer_unique_id AS buyer
           FROM stg_order_items JOIN stg_orders USING (order_id)
           JOIN stg_customers USING (customer_id)
           WHERE seller_id IS NOT NULL AND purchased_at IS NOT NULL AND buyer IS NOT NULL"""
    )
    exact = exact.aggregate("seller_id, period, count(*), count(DISTINCT buyer)")
    exact = collect_sorted(exact.to_arrow_table())
    approx = collect_sorted(sketches.approx_distinct_buyers(spark, folder))
    assert [approx_row[:3] for approx_row in approx] == [
        exact_row[:3] for exact_row in exact
    ]
    assert all(abs(a[3] - e[3]) <= max(1, 0.05 * e[3]) for a, e in zip(approx, exact))


def test_delivery_quantiles(spark, folder):
    exact = connect_with_models(folder, "stg_orders", "stg_customers").sql(
        """SELECT state, list_sort(list(
               date_sub('microsecond', purchased_at, delivered_customer_at) / 86400e6))
           FROM stg_orders JOIN stg_customers USING (customer_id)
           WHERE is_delivered AND delivered_customer_at - purchased_at IS NOT NULL
           GROUP BY state"""
    )
    exact = dict(exact.fetchall())
    approx = collect_sorted(sketches.approx_delivery_quantiles(spark, folder))
    expected_counts = {state: len(days) for state, days in exact.items()}
    assert {state: n for state, n, *_ in approx} == expected_counts
    for state, n, *estimates in approx:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n + 1), n)
            assert (
                exact[state][low - 1] - 1e-9
                <= estimate
                <= exact[state][high - 1] + 1e-9
            )


def test_heavy_hitters(spark, folder):
    exact = connect(folder).sql(
        """SELECT name, value, count(*) AS n, sum(n) OVER (PARTITION BY name) AS total
           FROM (FROM raw_order_items UNION ALL BY NAME FROM raw_customers)
           UNPIVOT (value FOR name IN (seller_id, product_id, customer_unique_id, customer_city))
           GROUP BY name, value
           QUALIFY 200 * n >= total"""
    )
    assert collect_sorted(sketches.approx_heavy_hitters(spark, folder)) == sorted(
        exact.fetchall()
    )
