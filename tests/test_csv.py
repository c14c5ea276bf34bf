"""Tests for reading CSV input. All malformed text is synthetic."""

import gzip
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from orderloom.audits.csv_input import read_table
from orderloom.plans.ingest import load_csv
from orderloom.plans.text_reload import reload_csv_as_text
from orderloom.session import create_small_df
from orderloom.sources.targets import WarehouseTarget
from tests.support import build_csv_log, header, collect_sorted


def evaluate_expression(spark, expression, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(collect_sorted(df.selectExpr("text", expression)))


def test_unnumbered_folder_loads_as_next_batch(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    causes = []
    for city in (b"first", b"second", b"\xff"):
        (inbox / "sellers.csv").write_bytes(
            f"﻿{header('sellers')}\n".encode() + b"s,01,%b," % city
        )
        outcomes = load_csv(spark, str(inbox), WarehouseTarget(warehouse))
        causes += [
            outcome.cause for outcome in outcomes if outcome.table_name == "sellers"
        ]
    assert causes == [None, None, "encoding: 1"]
    assert collect_sorted(warehouse.read("sellers")) == [("s", 1, "second", None)]


def test_text_reload_preserves_numeric_strings_and_stops_at_first_failure(
    spark, warehouse, deliver
):
    csv_log = build_csv_log(
        (1, "customers", ["﻿id,ID,,a.b c", '01151,58.90,""', "x"]),
        (1, "order_items", ["old", "1"]),
        (1, "payments", ["one", "1,surplus"]),
        (1, "reviews", ["never", "reached"]),
        (2, "order_items", ["new", "2"]),
    )
    profile_df = reload_csv_as_text(
        spark, deliver(csv_records=csv_log), warehouse.location
    )
    assert collect_sorted(profile_df) == [
        ("customers", 1, "id", 1, 2, 0, 6),
        ("customers", 2, "ID", 1, 2, 1, 5),
        ("customers", 3, None, 1, 2, 1, 0),
        ("customers", 4, "a.b c", 1, 2, 2, 0),
        ("order_items", 1, "old", 1, 1, 0, 1),
    ]
    assert collect_sorted(warehouse.read("customers"))[0] == (
        "01151",
        "58.90",
        "",
        None,
    )
