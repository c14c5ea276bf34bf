"""Load targets, which store the eight tables and a ledger of batch outcomes for each."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.sources.stored_table import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH, AUDIT_COLUMNS, Table

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """The result of loading one batch into one table.

    `staged_rows` is the batch's row count if it was loaded, and `final_rows` is the table's row
    count afterwards. `faults` counts invalid rows by reason; `cause` says why it wasn't loaded.
    `edition` is the source files' fingerprint, and `load_no` is the table's load sequence number.
    """

    batch_no: int
    table_name: str
    status: str
    staged_rows: int | None
    final_rows: int
    cause: str | None = None
    faults: dict[str, int] = field(default_factory=dict)
    edition: str | None = None
    load_no: int = field(default=0, compare=False)


def last_load(ledger: Sequence[Outcome]) -> int:
    """Return the table's latest load number, or 0 if it was never loaded."""
    return max((outcome.load_no for outcome in ledger), default=0)


def count_keys_by_batch(ledger: Sequence[Outcome]) -> dict[int, int]:
    """Return the number of stored keys first seen in each batch."""
    prev_totals = [0, *(outcome.final_rows for outcome in ledger)]
    return {
        outcome.batch_no: outcome.final_rows - prev
        for outcome, prev in zip(ledger, prev_totals)
    }


def with_final_rows(
    ledger: Sequence[Outcome], key_counts: Mapping[int, int]
) -> list[Outcome]:
    """Return the ledger with `final_rows` as the running total of `key_counts`.

    `key_counts` holds the number of new keys per batch, as in `count_keys_by_batch`.
    """
    totals = itertools.accumulate(
        key_counts.get(outcome.batch_no, 0) for outcome in ledger
    )
    return [
        dataclasses.replace(o, final_rows=total) for o, total in zip(ledger, totals)
    ]


class TableWriter(Protocol):
    """A single-table transaction. Changes are invisible to readers until `commit`."""

    ledger: list[Outcome]

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the rows as written."""

    def commit(self, ledger: Sequence[Outcome]) -> None:
        """Atomically commit the written rows and the table's new ledger."""


class LoadTarget(Protocol):
    """A destination for the eight tables. `max_key_length` is its key character limit, if any."""

    max_key_length: int | None

    def recover(self) -> None:
        """Complete any post-commit steps left unfinished by a crashed load."""

    def ledger(self, table: Table) -> list[Outcome]:
        """Return the committed outcomes in ascending batch order."""

    def look_up(self, df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
        """Add a `known` struct of `columns` from the matching row in `table`, or null if none."""

    def writer(self, table: Table) -> TableWriter:
        """Begin a transaction."""


def table_definition(table: Table) -> dict:
    """Return a typed table's storage arguments for `Warehouse.define` and `Warehouse.open`."""
    return {
        "name": table.name,
        "schema": table.stored_ddl,
        "key": table.key,
        "bookkeeping": AUDIT_COLUMNS,
        "properties": {
            "parents": dict(table.parents),
            "max_lengths": dict(table.max_lengths),
        },
    }


def read_ledger(stored_table: StoredTable) -> list[Outcome]:
    return [Outcome(**entry) for entry in stored_table.properties.get("ledger", [])]


def with_ledger(stored_table: StoredTable, ledger: Sequence[Outcome]) -> StoredTable:
    return stored_table.with_properties(
        ledger=[dataclasses.asdict(outcome) for outcome in ledger]
    )


class WarehouseWriter:
    """`TableWriter` implementation for the Parquet warehouse."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._quarantine: list[StoredTable] = []
        self.stored = warehouse.open(**table_definition(table))
        self.ledger = read_ledger(self.stored)

    def upsert(self, df: DataFrame) -> DataFrame:
        self.stored = self.stored.upsert(df)
        return self.stored.last_written()

    def set_aside(self, df: DataFrame, batches: Sequence[int]) -> None:
        """Replace the quarantined rows for `batches` with `df`, as part of the same commit."""
        quarantine = self._warehouse.open(f"quarantine_{self.stored.name}", df.schema)
        if quarantine.folders and any(
            outcome.batch_no in batches for outcome in self.ledger
        ):
            other_batches_df = quarantine.read().filter(~col(BATCH).isin(batches))
            self._quarantine = [quarantine.replace(other_batches_df.union(df))]
        else:
            self._quarantine = [quarantine.append(df)]

    def commit(self, ledger: Sequence[Outcome]) -> None:
        self._warehouse.commit(with_ledger(self.stored, ledger), *self._quarantine)


@dataclass(frozen=True)
class WarehouseTarget:
    """`LoadTarget` implementation for the Parquet warehouse."""

    warehouse: Warehouse
    max_key_length = None

    def read(self, table: Table) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table was never loaded."""
        return self.writer(table).stored.read()

    def recover(self) -> None:
        self.warehouse.refresh_publications()

    def ledger(self, table: Table) -> list[Outcome]:
        table_exists = table.name in self.warehouse.table_names()
        return read_ledger(self.warehouse.table(table.name)) if table_exists else []

    def look_up(self, df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
        return self.writer(table).stored.look_up(
            df, f"struct({', '.join(columns)})", "known"
        )

    def writer(self, table: Table) -> WarehouseWriter:
        return WarehouseWriter(self.warehouse, table)
