"""Generate random batches with low-cardinality values so ties, duplicates and nulls are common.

All data, including the deliberately malformed CSV text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderloom.tables import INTEGER, MEASURE, MONEY, TABLES, TIME, Table
from tests.support import build_csv_log, header

VALID_BATCHES = (-3, 0, 7, 12)
INVALID_BATCHES = (2, 5, 9)
ROW_COUNTS = {
    "customers": 25,
    "orders": 45,
    "order_items": 140,
    "payments": 50,
    "reviews": 45,
}
ID_COUNTS = {
    "customer_id": 30,
    "customer_unique_id": 90,
    "order_id": 70,
    "product_id": 14,
    "seller_id": 9,
    "review_id": 70,
    "product_category_name": 7,
}
CITIES = ["são tão", "SÃO TÃO", "são tão", " sao  tao ", 'a, "b"', "", "ｚ", "😀"]
TEXTS = [
    "",
    " ",
    "good",
    "Bad, bad",
    'say "hi"\r\nthere',
    "back\\slash\nand\rmore",
    "é😀",
]
VALUE_CHOICES = {
    "customer_city": CITIES,
    "seller_city": CITIES,
    "customer_state": ["AA", "aa", "É😀", ""],
    "seller_state": ["AA", "B"],
    "order_status": ["delivered"] * 7
    + ["Delivered", "delivered ", "canceled", "unavailable"],
    "payment_type": ["voucher", "card", ""],
    "review_score": [-1, 0, 1, 1, 2, 3, 4, 5, 5, 6],
    "review_comment_title": TEXTS,
    "review_comment_message": TEXTS,
    "product_category_name_english": ["one", "two", "p1"],
    INTEGER: [1, 2, 3, 4, 0, -1],
    MONEY: [
        Decimal(v)
        for v in ("0.00", "0.01", "10.00", "10.00", "10.01", "-3.33", "990.50")
    ],
    MEASURE: [Decimal(v) for v in ("0", "0.000001", "250.5", "1200", "30000")],
    TIME: [
        datetime(2023, 12, 30) + timedelta(days=days, seconds=seconds)
        for days in (0, 2, 3, 9, 33, 400, 560, 612, 732, 735)
        for seconds in (0, 4320, 86399.999999)
    ],
}


def _random_value(rng: random.Random, column: str, data_type: str):
    if column in ID_COUNTS:
        number = rng.randrange(ID_COUNTS[column])
        return f"{column[0]}{number}" if number else ""
    return rng.choice(VALUE_CHOICES.get(column) or VALUE_CHOICES[data_type])


def _generate_batch(
    rng: random.Random, table: Table, batch_no: int, loaded_keys: dict
) -> list[dict]:
    is_valid = batch_no in VALID_BATCHES
    inject_errors = not is_valid and rng.random() < 0.3
    rows = []
    for _ in range(ROW_COUNTS.get(table.name, 5) if is_valid else rng.randrange(6)):
        values = {
            column: _random_value(rng, column, data_type)
            for column, data_type in table.types.items()
        }
        for column, parent in table.parents.items():
            if not inject_errors:
                values[column] = rng.choice(loaded_keys[parent])
        for column in table.columns:
            if rng.random() < (
                0.25 if inject_errors else 0 if column in table.key else 0.1
            ):
                values[column] = (
                    "ABC" if inject_errors and column in table.max_lengths else None
                )
        rows += [{**values, "batch_no": batch_no}] * rng.choice([1, 1, 1, 2])
    if is_valid:
        loaded_keys[table.name] += [values[table.key[0]] for values in rows]
    return rows


def _format_csv_field(rng: random.Random, value) -> str:
    if value is None:
        return ""
    text = str(value.replace(microsecond=0) if isinstance(value, datetime) else value)
    if not isinstance(value, str) and rng.random() < 0.1:
        text = f" {text}  "
    if text == "" or set(text) & set(',"\r\n') or rng.random() < 0.2:
        return '"' + text.replace('"', '""') + '"'
    return text


def _format_csv_record(rng: random.Random, table: Table, values: dict) -> str:
    fields = [_format_csv_field(rng, values[column]) for column in table.columns]
    if values["batch_no"] in INVALID_BATCHES and rng.random() < 0.15:
        malformed_fields = [
            '"cut',
            'a"b',
            "1,2",
            "40.0",
            "2024-02-30 00:00:00",
            "99999999999",
            '""',
            " ",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(malformed_fields)
        fields = fields[: rng.choice([1, 9, 9, 9])]
    return ",".join(fields)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {name: [] for name in TABLES}
    loaded_keys = {name: [] for name in TABLES}
    files = [(1, "geolocation", ["zip", "1"])]
    for batch_no in sorted(VALID_BATCHES + INVALID_BATCHES):
        for name, table in TABLES.items():
            rows = _generate_batch(rng, table, batch_no, loaded_keys)
            prior_valid_rows = [
                values for values in tables[name] if values["batch_no"] in VALID_BATCHES
            ]
            rows += [
                {**values, "batch_no": batch_no}
                for values in prior_valid_rows[-3:]
                if rows
            ]
            tables[name] += rows
            records = [_format_csv_record(rng, table, values) for values in rows]
            header_line = rng.choice(["", "﻿"]) + header(name)
            if batch_no in INVALID_BATCHES and rng.random() < 0.2:
                header_line = rng.choice([header_line.upper(), header_line + ',"'])
            if records or rng.random() < 0.5:
                files += [
                    (batch_no, name, [header_line, *part])
                    for part in (records[:2], records[2:])
                ]
    return {**tables, "csv_records": build_csv_log(*files)}
