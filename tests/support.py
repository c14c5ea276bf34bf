"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.crosscheck import duckdb_sql
from orderloom.tables import BATCH, INTEGER, MEASURE, MONEY, TABLES, TEXT, TIME

_ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int32(),
    MONEY: pa.decimal128(12, 2),
    MEASURE: pa.decimal128(18, 6),
    TIME: pa.timestamp("us"),
}
SCHEMAS = {
    **{
        name: pa.schema(
            {c: _ARROW_TYPES[t] for c, t in {**table.types, BATCH: INTEGER}.items()}
        )
        for name, table in TABLES.items()
    },
    "csv_records": pa.schema(
        {
            "record_id": pa.int64(),
            "file_id": pa.int64(),
            "batch_no": pa.int32(),
            "table_name": pa.string(),
            "line_no": pa.int32(),
            "record_text": pa.string(),
        }
    ),
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def file_name(table: str) -> str:
    return f"raw_{table}.parquet" if table in TABLES else f"{table}.parquet"


def row(*positional_values, batch_no=1, **named_values):
    """Build an input row with leading columns by position and others by name; the rest are null."""
    return {**dict(enumerate(positional_values)), **named_values, "batch_no": batch_no}


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            {
                c.name: _coerce_value(record.get(c.name, record.get(i)), c.type)
                for i, c in enumerate(schema)
            }
            for record in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / file_name(name))
    return str(folder)


class LandingZone:
    """A streaming source directory that receives each streamed table in shuffled chunks."""

    def __init__(self, path, source_dir, streamed_tables, portions):
        self.path, self._waiting = path, []
        path.mkdir()
        for table in {"customers", "orders"} - set(streamed_tables):
            (path / file_name(table)).symlink_to(f"{source_dir}/{file_name(table)}")
        for name in map(file_name, streamed_tables):
            (path / name).mkdir()
            rows = pq.read_table(f"{source_dir}/{name}")
            indices = random.Random(0).sample(range(len(rows)), len(rows))
            self._waiting.append(
                (name, [rows.take(indices[n::portions]) for n in range(portions)])
            )

    def land(self):
        for name, chunks in self._waiting:
            pq.write_table(chunks.pop(), self.path / name / f"{len(chunks)}.parquet")


def header(table: str) -> str:
    return ",".join(TABLES[table].columns)


def build_csv_log(*files: tuple[int, str, list[str]]) -> list[dict]:
    """Build `csv_records` rows from (batch_no, table, records) files, each with its header first."""
    lines = [
        (file_id, batch_no, table, line_no, text)
        for file_id, (batch_no, table, records) in enumerate(files)
        for line_no, text in enumerate(records)
    ]
    return [dict(enumerate((record_id, *line))) for record_id, line in enumerate(lines)]


def connect(folder: str, condition: str = "true") -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in map(file_name, SCHEMAS):
        view = name.removesuffix(".parquet")
        connection.sql(
            f"CREATE VIEW {view} AS FROM '{folder}/{name}' WHERE {condition}"
        )
    return connection


def run_reference_query(
    query_name: str, folder: str, condition: str = "true"
) -> pa.Table:
    """Run a DuckDB reference query over the input rows that match `condition`."""
    return connect(folder, condition).sql(duckdb_sql(query_name)).to_arrow_table()


def connect_with_models(folder: str, *model_names: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the given models materialized as tables."""
    connection = connect(folder)
    for model_name in model_names:
        connection.sql(f"CREATE TABLE {model_name} AS {duckdb_sql(model_name)}")
    return connection


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first. Float values do not affect the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def _sort_key(values: tuple) -> list:
    return [
        (value is not None, 0 if isinstance(value, float) else value)
        for value in values
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_df_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
