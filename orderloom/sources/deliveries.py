"""Typed deliveries: a folder with one `raw_<table>.parquet` per table, holding all its batches."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from orderloom.operators.dedup import current_rows
from orderloom.scratch import ScratchSpace
from orderloom.sources.files import file_fingerprint
from orderloom.tables import BATCH, TABLES, Table


class DeliverySource(Protocol):
    """Interface for the input of a load.

    A parent row satisfies foreign keys in its own and later batches. If `stored_parents_count` is
    set, a parent stored by an earlier load satisfies them in all batches.
    """

    spark: SparkSession
    stored_parents_count: bool

    def batches(self, tables: Iterable[Table]) -> list[int]:
        """Return the available batch numbers in ascending order."""

    def edition(self, table: Table, batch_no: int) -> str | None:
        """Return the combined fingerprint of the batch's files, or None if a file is missing."""

    def staged(
        self, table: Table, batches: list[int], scratch: ScratchSpace
    ) -> DataFrame:
        """Return the batches' rows with their `batch_no` and any read error in `fault`.

        The result is read more than once, so expensive inputs are materialized in `scratch` first.
        """


def combine_fingerprints(fingerprints: Iterable[int]) -> str:
    """Return a short digest that changes whenever a file is modified, added or removed."""
    return hashlib.sha256(str(sorted(fingerprints)).encode()).hexdigest()[:16]


def raw_path(folder: str, table: Table) -> str:
    return f"{folder}/raw_{table.name}.parquet"


def dedup_columns(table: Table, columns: Sequence[str]) -> list[str]:
    """Return the source columns needed to determine each key's deduplicated `columns`.

    Rows are compared left to right, so columns after the last requested one can't affect the
    result and don't need to be read or shuffled.
    """
    last_index = max(table.columns.index(column) for column in (*table.key, *columns))
    return [*table.columns[: last_index + 1], BATCH]


@dataclass(frozen=True)
class TypedDeliveries:
    """Reader for the deliveries in `folder`, optionally up to and including batch `through`."""

    spark: SparkSession
    folder: str
    through: int | None = None
    # Cached file fingerprints by table and batch, refreshed by `batches`.
    _stamps: dict[str, dict[int, list[int]]] = field(default_factory=dict, repr=False)
    stored_parents_count = False

    def rows(self, table: Table) -> DataFrame:
        """Return the raw, unvalidated rows, including duplicates and null keys."""
        df = self.spark.read.schema(table.delivery_ddl).parquet(
            raw_path(self.folder, table)
        )
        return df if self.through is None else df.filter(col(BATCH) <= self.through)

    def deciding(self, table: Table, columns: Sequence[str]) -> DataFrame:
        """Return the raw rows, pruned to `dedup_columns`."""
        return self.rows(table).select(*dedup_columns(table, columns))

    def unread(
        self, table: Table, progress: dict[str, list[int]]
    ) -> tuple[DataFrame, dict]:
        """Return the unprocessed rows from any batch, and the updated progress.

        `progress` maps each batch to the fingerprints of its processed files, which aren't scanned
        again. A modified file counts as new, so the job must tolerate reprocessing rows.
        """
        fingerprints = {
            str(batch_no): fps for batch_no, fps in self._stamps_of(table).items()
        }
        pending = [
            (b, fp)
            for b, fps in fingerprints.items()
            for fp in set(fps) - set(progress.get(b, ()))
        ]
        df = self.rows(table).filter(file_fingerprint().isin([fp for _, fp in pending]))
        df = df.filter(
            concat_ws(" ", BATCH, file_fingerprint()).isin(
                [f"{b} {fp}" for b, fp in pending]
            )
        )
        return df, progress | fingerprints

    def current(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Return the latest row per key without rejecting any batch. Defaults to all columns."""
        columns = columns or table.columns
        return current_rows(self.deciding(table, columns), table.key).select(*columns)

    def batches(self, tables: Iterable[Table]) -> list[int]:
        fingerprints = {table.name: {} for table in tables}
        dfs = (
            self.rows(TABLES[n]).select(lit(n), BATCH, file_fingerprint())
            for n in fingerprints
        )
        for name, batch_no, fingerprint in sorted(
            functools.reduce(DataFrame.union, dfs).distinct().collect()
        ):
            fingerprints[name].setdefault(batch_no, []).append(fingerprint)
        self._stamps.update(fingerprints)
        return sorted(set().union(*fingerprints.values()))

    def edition(self, table: Table, batch_no: int) -> str:
        return combine_fingerprints(self._stamps_of(table).get(batch_no, ()))

    def staged(
        self, table: Table, batches: list[int], scratch: ScratchSpace
    ) -> DataFrame:
        df = self.rows(table).filter(col(BATCH).isin(batches))
        return df.selectExpr("*", "CAST(NULL AS STRING) AS fault")

    def _stamps_of(self, table: Table) -> dict[int, list[int]]:
        if table.name not in self._stamps:
            self.batches([table])
        return self._stamps[table.name]
