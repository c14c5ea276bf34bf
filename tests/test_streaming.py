"""Tests that streaming results are independent of row order, micro-batch boundaries and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.setup import reset_warehouse
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import ingest, marts, monitors
from orderloom.streaming.runner import Pace
from orderloom.tables import TABLES
from tests.messy import generate_messy_tables
from tests.support import (
    LandingZone,
    assert_df_equal,
    run_reference_query,
    file_name,
    row,
    collect_sorted,
)

ONE_FILE_PER_BATCH = Pace(max_files=1)
# Each entry is (job, reference query name, streamed tables).
STREAMS = [
    (ingest.stream_csv_ingest, "stream_csv_ingest", ["csv_records"]),
    (ingest.stream_upsert_order_items, "current_order_items", ["order_items"]),
    (ingest.stream_dedup_reviews, "stream_dedup_reviews", ["reviews"]),
    (marts.stream_delivery_performance, "delivery_performance", ["orders"]),
    (marts.stream_seller_revenue, "stream_seller_revenue", ["order_items"]),
    (
        marts.stream_order_payment_match,
        "stream_order_payment_match",
        ["orders", "payments"],
    ),
    (monitors.stream_daily_orders, "stream_daily_orders", ["orders"]),
    (monitors.stream_quality_monitor, "stream_quality_monitor", ["reviews"]),
]


def inject_commit_failure(monkeypatch, committed: bool):
    original_commit = Warehouse.commit

    def fail_commit(self, *tables, notes=None):
        if committed:
            original_commit(self, *tables, notes=notes)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Warehouse, "commit", fail_commit)


@pytest.mark.parametrize(
    ("job", "statement", "streamed"), STREAMS[4:6], ids=["sales", "match"]
)
def test_stream_with_bucketed_state_matches_reference(
    spark, deliver, tmp_path, job, statement, streamed
):
    warehouse = reset_warehouse(spark, str(tmp_path / "warehouse"), buckets=2)
    source_dir = deliver(**generate_messy_tables(seed=3))
    landing_zone = LandingZone(tmp_path / "inbox", source_dir, streamed, portions=3)
    for _ in range(3):
        landing_zone.land()
        actual_df = job(spark, str(landing_zone.path), warehouse.location)
    assert_df_equal(actual_df, run_reference_query(statement, source_dir))
    assert any(
        warehouse.table(name).buckets
        for name in set(warehouse.table_names()) - set(TABLES)
    )


def land(deliver, landing_dir, table, *rows):
    table_dir = landing_dir / file_name(table)
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pq.read_table(f"{deliver(**{table: list(rows)})}/{file_name(table)}")
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_location_is_removed_when_no_delivered_orders_remain(
    spark, warehouse, deliver, tmp_path
):
    landing_dir = tmp_path / "inbox"
    land(
        deliver,
        landing_dir,
        "customers",
        row("nowhere"),
        row("c", "U", 1, "town", "AA"),
    )
    steps = [
        (row("o", "nowhere", "delivered", batch_no=2), [(None, None, 1)]),
        (row("o", "c", "delivered", batch_no=3), [("AA", "TOWN", 1)]),
        (row("o", "nowhere", "delivered", batch_no=1), [("AA", "TOWN", 1)]),
        (row("o", "c", "canceled", batch_no=4), []),
    ]
    for order, expected in steps:
        land(deliver, landing_dir, "orders", order)
        mart_df = marts.stream_delivery_performance(
            spark, str(landing_dir), warehouse.location
        )
        assert collect_sorted(mart_df.select("state", "city", "qty_orders")) == expected


@pytest.mark.parametrize(
    "pace", [ONE_FILE_PER_BATCH, Pace()], ids=["one by one", "together"]
)
def test_csv_ingest_orders_files_by_mtime_and_recovers_from_crash(
    spark, warehouse, tmp_path, pace
):
    # Deliberately malformed CSV: a broken header, a stray quote and an unclosed quote.
    files = [
        ['header"', "first,c,created,,,,,"],
        ["header", 'bad,c,5" nail,,,,,', "o,c,approved,,,,,"],
        ["header", 'cut,"c', "o,c,delivered,,,,,", 'long,c,"two\nlines",,,,,'],
    ]
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def run_ingest(*file_indices):
        for index in file_indices:
            path = landing_dir / f"orders-{9 - index}.csv"
            path.write_text("\n".join(files[index]))
            os.utime(path, (time.time() - 100 + 10 * index,) * 2)
        return ingest.stream_csv_ingest(
            spark, str(landing_dir), warehouse.location, pace
        )

    run_ingest(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, committed=True)
        run_ingest(1, 2)
    statuses = dict(collect_sorted(run_ingest().select("order_id", "order_status")))
    assert statuses == {"first": "created", "o": "delivered", "long": "two\nlines"}
    assert (
        collect_sorted(warehouse.read("quarantine_csv").select("reason"))
        == [("quoting",)] * 2
    )


def test_polling_stream_ingests_new_files_until_stopped(
    spark, warehouse, deliver, tmp_path
):
    landing_dir = tmp_path / "inbox"
    land(deliver, landing_dir, "order_items", row("o", 1))
    job_args = spark, str(landing_dir), warehouse.location, Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest.stream_upsert_order_items, *job_args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            new_file = landing_dir / file_name("order_items") / "later.parquet"
            Path(deliver(order_items=[row("o", 2)]), file_name("order_items")).rename(
                new_file
            )
            # Call twice: the first call may return on a poll that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().count() == 2


def test_null_key_rows_are_quarantined_and_reset_restarts_stream(
    spark, warehouse, deliver
):
    source_dir = deliver(order_items=[row("o", 1), row("o", None), row("o", None)])
    for _ in range(2):
        reset_warehouse(spark, warehouse.location)
        assert (
            ingest.stream_upsert_order_items(
                spark, source_dir, warehouse.location
            ).count()
            == 1
        )
        assert warehouse.read("order_items_without_key").count() == 2
