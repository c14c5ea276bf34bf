"""Tests for the query plan properties that let jobs scale to large and skewed input."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.analytics import payments, sales, sellers
from orderloom.operators.dedup import current_rows
from orderloom.operators.joins import skew_safe_join
from orderloom.plans import marts, quality
from orderloom.plans.ingest import create_typed_loader
from orderloom.plans.publishing import publish_catalog_views, publish_models
from orderloom.plans.refresh import refresh_seller_mart
from orderloom.plans.screening import reject_batches
from orderloom.plans.setup import reset_warehouse
from orderloom.plans.staging import Staging
from orderloom.streaming.marts import (
    stream_delivery_performance,
    with_customer_location,
)
from orderloom.tables import CUSTOMERS, ORDERS
from tests.support import row, settings
from tests.test_recommendations import get_shuffle_row_counts

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df) -> str:
    """Return the physical plan, or only the final adaptive plan if `df` has been collected."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange \w+", get_physical_plan(df)))


@pytest.mark.parametrize(
    "job",
    [
        marts.orders_per_customer,
        marts.delivery_performance,
        marts.revenue_per_seller,
        payments.payment_mix,
        sales.revenue_per_category,
        sales.revenue_rollup,
        sellers.seller_scorecard,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_forced_broadcasts_and_unscalable_operators(spark, folders, job):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(job(spark, folders["sample"]))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_staging_prunes_unused_columns(spark, folders):
    plan = get_physical_plan(
        Staging(spark, folders["sample"]).reviews("order_id", "review_score")
    )
    assert (
        "struct<review_id:string,order_id:string,review_score:int,batch_no:int>" in plan
    )


def test_delivery_mart_pushes_down_status_filter(spark, warehouse, deliver):
    create_typed_loader(
        warehouse, deliver(customers=[row("c")], orders=[row("o", "c")])
    ).load()
    plan = get_physical_plan(marts.delivery_performance(spark, warehouse.location))
    assert "EqualTo(order_status,delivered)" in plan


def test_marts_use_bucketed_joins_for_customers_and_orders(spark, warehouse, deliver):
    reset_warehouse(spark, warehouse.location, buckets=8)
    source_dir = deliver(
        customers=[row("c")],
        orders=[row("o", "c")],
        order_items=[row("o", 1)],
        sellers=[row("s")],
    )
    create_typed_loader(warehouse, source_dir).load()
    join_keys = {
        marts.delivery_performance: "customer_id",
        marts.revenue_per_seller: "order_id",
    }
    with settings(spark, NO_BROADCAST):
        for mart, key in join_keys.items():
            assert re.search(
                rf"\[{key}#.*Bucketed: true",
                get_physical_plan(mart(spark, warehouse.location)),
            )


def test_source_checks_scan_each_table_once(spark, folders):
    results_df = quality.check_sources(spark, folders["sample"])
    assert get_physical_plan(results_df).count("FileScan") == 8
    assert count_shuffles(results_df) == 2


def test_mart_checks_scan_and_deduplicate_each_table_once(spark, folders):
    with settings(spark, NO_BROADCAST):
        results_df = quality.check_marts(spark, folders["sample"])
        results_df.collect()
    assert get_physical_plan(results_df).count("FileScan") == 4


def test_location_lookup_does_not_shuffle_customers(spark, warehouse, deliver):
    source_dir = deliver(customers=[row("c")], orders=[row("o", "c")])
    stream_delivery_performance(spark, source_dir, warehouse.location)
    with settings(spark, NO_BROADCAST):
        orders_df = spark.range(3).selectExpr("string(id) AS customer_id")
        plan = get_physical_plan(
            with_customer_location(orders_df, warehouse.read("delivery_mart_customers"))
        )
    plan_above_scan = plan[plan.index("LeftSemi") : plan.index("Bucketed: true")]
    assert "Exchange" not in plan_above_scan


def test_refresh_does_not_shuffle_stored_order_items(spark, warehouse, deliver):
    warehouse.reset(buckets=8)
    source_dir = deliver(order_items=[row("o", n, batch_no=n) for n in (1, 2)])
    for batch_no in (1, 2):
        refresh_seller_mart(warehouse, source_dir, batch_no)
    with settings(spark, NO_BROADCAST):
        changed_keys_df = spark.range(3).selectExpr("string(id) AS order_id")
        plan = get_physical_plan(
            warehouse.table("seller_mart_order_items").rows_of(changed_keys_df)
        )
    assert plan.count("Bucketed: true") == 2
    assert not any(
        "Exchange" in part for part in re.findall("(?s)LeftSemi.*?FileScan", plan)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(100).selectExpr(
        "0 AS key", "id AS value", "int(id % 3) AS batch_no"
    )
    _, before_shuffle = get_physical_plan(current_rows(df, ["key"])).split("Exchange")
    assert "partial_min" in before_shuffle


def test_skew_safe_join_splits_hot_key_across_tasks(spark):
    facts_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("k")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        total_df = skew_safe_join(facts_df, lookup_df, "k").agg(
            F.sum(col("id") * col("count"))
        )
        total_df.collect()
        assert "skew=true" in get_physical_plan(total_df)


def test_key_lookup_does_not_shuffle_bucketed_table(spark, warehouse, deliver):
    reset_warehouse(spark, warehouse.location, buckets=8)
    customers = [
        row(f"c{n}", batch_no=batch_no)
        for batch_no in (1, 2, 3)
        for n in range(batch_no)
    ]
    loader = create_typed_loader(warehouse, deliver(customers=customers))
    for batch_no in (1, 2, 3):
        loader.load([CUSTOMERS], [batch_no])
    with settings(spark, NO_BROADCAST):
        keys_df = spark.range(4).selectExpr("'c' || id AS customer_id")
        joined_df = loader.target.look_up(keys_df, CUSTOMERS, ["first_batch"])
        assert count_shuffles(joined_df) == 1
        actual = joined_df.select("customer_id", "known.first_batch").collect()
        assert dict(actual) == {"c0": 1, "c1": 2, "c2": 3, "c3": None}


def test_published_views_merge_incremental_load_without_shuffle(spark, deliver):
    items = [row(order, n, "old") for order in "ab" for n in (1, 2)]
    items += [row("a", n, "new", batch_no=2) for n in (2, 3)]
    source_dir = deliver(orders=[row("a"), row("b")], order_items=items)
    publish_catalog_views(spark, source_dir, database="unshuffled")
    reader_session = spark.newSession()
    with settings(reader_session, NO_BROADCAST):
        view_df = reader_session.table("unshuffled.stg_order_items")
        assert count_shuffles(view_df) == 0
        assert sorted(item[:3] for item in view_df.collect()) == [
            ("a", 1, "old"),
            ("a", 2, "new"),
            ("a", 3, "new"),
            ("b", 1, "old"),
            ("b", 2, "old"),
        ]


@pytest.mark.parametrize(("batches", "wanted_shuffles"), [(3, 1), (40, 2)])
def test_foreign_key_check_shuffle_count_depends_on_batch_count(
    spark, warehouse, deliver, batches, wanted_shuffles
):
    reset_warehouse(spark, warehouse.location, buckets=8)
    orders = [row(order, "c", batch_no=n + 1) for order in "ab" for n in range(batches)]
    orders += [row(None, "c"), row("no customer")]
    source_dir = deliver(customers=[row("c", batch_no=2)], orders=orders)
    captured = {}

    def reject_batches_spy(staged, writer):
        validation = reject_batches(staged, writer)
        captured[staged.table] = (
            get_physical_plan(staged.fault_groups()),
            validation.counts,
        )
        return validation

    with settings(spark, NO_BROADCAST):
        create_typed_loader(warehouse, source_dir, reject_batches_spy).load([ORDERS])
    plan, counts = captured[ORDERS]
    assert counts.pop(1) == {"orphan": 2, "null_key": 1, None: 1}
    assert counts == {n: {None: 2} for n in range(2, batches + 1)}
    assert plan.partition("LeftOuter")[2].count("Exchange") == wanted_shuffles


def test_published_seller_mart_shuffles_unskewed_order_items_once(
    spark, warehouse, deliver
):
    item_ids = {f"o{n}": [1] for n in range(500)} | {
        "long": [-1, 0, 1, 256, 257, 258, 9999]
    }
    items = [
        row(
            order,
            n,
            "p",
            "st"[n % 2],
            None,
            Decimal(n) if n % 3 else None,
            Decimal("0.25"),
        )
        for order in item_ids
        for n in item_ids[order]
    ]
    orders = [row(order, None, "delivered") for order in item_ids]
    source_dir = deliver(orders=orders, order_items=items, sellers=[row("s"), row("t")])
    reset_warehouse(spark, warehouse.location, buckets=8)
    create_typed_loader(warehouse, source_dir).load()
    publish_models(spark, warehouse.location, "shuffled_once")
    with settings(spark, NO_BROADCAST):
        view_df = spark.table("shuffled_once.revenue_per_seller")
        actual = sorted(view_df.collect())
    expected_df = marts.revenue_per_seller(spark, source_dir)
    assert (
        len(actual) == 2
        and actual == sorted(expected_df.collect())
        and view_df.dtypes == expected_df.dtypes
    )
    assert sum(
        get_shuffle_row_counts(view_df._jdf.queryExecution().executedPlan())
    ) < 1.5 * len(items)
