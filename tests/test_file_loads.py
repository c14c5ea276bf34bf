"""Tests for loading repeated, corrected and newly added CSV files. All bad data is synthetic."""

import logging
import os

import pytest

from orderloom.plans.ingest import changed_keys, load_csv
from orderloom.plans.screening import quarantine_rows
from orderloom.sources.targets import WarehouseTarget
from tests.support import collect_sorted


def write_csv_file(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["header", *records]))


def read_seller_cities(warehouse):
    return dict(
        collect_sorted(warehouse.read("sellers").select("seller_id", "seller_city"))
    )


@pytest.fixture
def load(spark, warehouse):
    return lambda inbox, *policy: load_csv(
        spark, str(inbox), WarehouseTarget(warehouse), *policy
    )


def test_reloading_unnumbered_files_does_not_overwrite_or_allocate_batch(
    warehouse, tmp_path, load
):
    unnumbered_dir = tmp_path / "loose"
    numbered_dir = tmp_path / "numbered"
    write_csv_file(unnumbered_dir / "sellers.csv", "s,1,old,AA")
    write_csv_file(numbered_dir / "batch_9" / "sellers.csv", "s,1,new,AA")
    for inbox in (unnumbered_dir, numbered_dir, unnumbered_dir):
        outcomes = load(inbox)
    assert {outcome.batch_no for outcome in outcomes} == {1}
    write_csv_file(numbered_dir / "batch_10" / "sellers.csv", "t,1,tenth,AA")
    load(numbered_dir)
    assert read_seller_cities(warehouse) == {"s": "new", "t": "tenth"}


def test_malformed_record_is_quarantined_once_until_file_is_corrected(
    warehouse, tmp_path, load
):
    inbox = tmp_path / "inbox"
    valid_records = [f"s{n},1,town,AA" for n in range(100)]
    write_csv_file(
        inbox / "batch_1" / "sellers.csv",
        valid_records[0],
        'bad,1,5" nail,AA',
        *valid_records[1:],
    )
    for new_records in ([], [], ["t,1,town,AA"]):
        if new_records:
            write_csv_file(inbox / "batch_1" / "more-sellers.csv", *new_records)
        load(inbox, quarantine_rows)
        assert warehouse.read("quarantine_sellers").count() == 1
        assert len(read_seller_cities(warehouse)) == 100 + len(new_records)
    write_csv_file(inbox / "batch_1" / "sellers.csv", *valid_records)
    load(inbox, quarantine_rows)
    assert warehouse.read("quarantine_sellers").isEmpty()


def test_logs_every_file_status_and_does_not_reread_loaded_files(
    warehouse, tmp_path, load, caplog
):
    batch_dir = tmp_path / "inbox" / "batch_1"
    write_csv_file(batch_dir / "sellers.csv", "s,1,read,AA")
    write_csv_file(batch_dir / "products.csv", "too few fields")
    write_csv_file(batch_dir / "reviews.csv")
    write_csv_file(batch_dir / "notes.md")
    load(batch_dir.parent)
    original_stat = (batch_dir / "sellers.csv").stat()
    write_csv_file(batch_dir / "sellers.csv", "s,1,anew,AA")
    os.utime(
        batch_dir / "sellers.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    with caplog.at_level(logging.INFO, "orderloom"):
        load(batch_dir.parent)
    assert read_seller_cities(warehouse) == {"s": "read"}
    expected_logs = [
        "sellers.csv unchanged",
        "products.csv failed",
        "reviews.csv skipped",
        "md ignored",
    ]
    assert all(line in caplog.text for line in expected_logs)


def test_batch_stays_loaded_after_source_file_is_removed(tmp_path, load):
    write_csv_file(tmp_path / "inbox" / "batch_1" / "sellers.csv", "s,1,town,AA")
    write_csv_file(tmp_path / "cleared" / "batch_1" / "products.csv")
    load(tmp_path / "inbox")
    statuses = {
        outcome.table_name: outcome.status for outcome in load(tmp_path / "cleared")
    }
    assert statuses["sellers"] == statuses["products"] == "loaded"


def test_corrections_are_applied_without_overwriting_later_batches(
    spark, warehouse, tmp_path
):
    batch_1_dir = tmp_path / "inbox" / "batch_1"
    batch_2_dir = tmp_path / "inbox" / "batch_2"

    def load_and_collect_changes():
        return collect_sorted(
            changed_keys(spark, str(batch_1_dir.parent), warehouse.location)
        )

    write_csv_file(
        batch_1_dir / "sellers.csv", "mended,1,typo,AA", "moved,1,typo,AA", "same,1,,AA"
    )
    write_csv_file(batch_1_dir / "customers.csv")
    write_csv_file(batch_1_dir / "orders.csv", "o,late,,,,,,")
    write_csv_file(batch_2_dir / "sellers.csv", "moved,1,newer,AA")
    write_csv_file(batch_2_dir / "customers.csv", "late,,,,")
    assert len(load_and_collect_changes()) == 4

    write_csv_file(
        batch_1_dir / "sellers.csv",
        "mended,1,right,AA",
        "moved,1,right,AA",
        "same,1,,AA",
    )
    write_csv_file(batch_1_dir / "more-sellers.csv", "added,1,town,AA")
    assert load_and_collect_changes() == [
        ("orders", "o", None, 1, "insert"),
        ("sellers", "added", None, 1, "insert"),
        ("sellers", "mended", None, 1, "update"),
    ]
    assert read_seller_cities(warehouse) == {
        "mended": "right",
        "moved": "newer",
        "same": None,
        "added": "town",
    }
    assert load_and_collect_changes() == []
