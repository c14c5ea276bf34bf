"""Table writes for a single step of an incremental job, such as a micro-batch.

These jobs must retain every key indefinitely, since a correction may arrive at any time. That state
is as large as the data, so it is kept in queryable warehouse tables rather than in a state store.
Each step scans a table for the affected keys and writes only those. If the warehouse is bucketed,
the scan needs no shuffle regardless of the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.dedup import current_rows
from orderloom.operators.joins import null_safe_filter_join
from orderloom.operators.totals import sum_by_key, difference
from orderloom.scratch import ScratchSpace
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import BATCH


@dataclass(frozen=True)
class ChangeSet:
    """The rows for the affected keys before and after a write."""

    before: DataFrame
    after: DataFrame

    def net(
        self, key: Sequence[str], measures_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the delta per key. `measures_fn` maps rows to their contribution to the totals."""
        return difference(measures_fn(self.after), measures_fn(self.before), key)


@dataclass
class WarehouseTransaction:
    """Collects the table versions written by one step so they can be committed atomically."""

    warehouse: Warehouse
    scratch: ScratchSpace
    written: list[StoredTable] = field(default_factory=list)

    def read(self, name: str) -> DataFrame:
        """Read a full table written in this transaction, including its uncommitted changes."""
        return next(table for table in self.written if table.name == name).read()

    def append(self, name: str, df: DataFrame) -> None:
        self.written.append(self.warehouse.open(name, df.schema).append(df))

    def replace(self, name: str, df: DataFrame) -> None:
        self.written.append(self.warehouse.define(name, df.schema).replace(df))

    def mirror(
        self,
        name: str,
        key: Sequence[str],
        changes: ChangeSet,
        select_exprs: Sequence[str],
    ) -> None:
        """Apply `changes` to a derived table that projects each source row with `select_exprs`."""
        df = changes.after.selectExpr(*key, *select_exprs)
        table = self.warehouse.open(name, df.schema, key=tuple(key))
        tombstones = null_safe_filter_join(
            changes.before, changes.after, key, "anti"
        ).selectExpr(*key, "true AS gone")
        df = df.unionByName(tombstones, allowMissingColumns=True)
        self.written.append(table.upsert(df, delete=col("gone")))

    def fold(
        self,
        name: str,
        key: Sequence[str],
        incoming_df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        delete: Column | None = None,
        large: bool = True,
        group_by: tuple[str, ...] = (),
        touched: DataFrame | None = None,
    ) -> ChangeSet:
        """Merge `incoming_df` into a table with one row per key.

        `reduce_fn` reduces rows to one per key and must be associative and commutative. It is
        applied to the incoming rows, then to the union of that result and the matching stored rows.
        A `large` table (one that grows with the data) is bucketed and must not have null keys.
        With `group_by`, a subset of the key, the change set covers all rows in the affected groups,
        or in the `touched` groups if given, which must include every affected group.
        """
        df = reduce_fn(incoming_df)
        buckets = self.warehouse.buckets if large else 0
        layout = {"key": tuple(key), "group_by": group_by, "buckets": buckets}
        table = self.warehouse.open(name, df.schema, **layout)
        if table.folders:
            df = self.scratch.store(df)
            before = self.scratch.store(
                table.rows_of(df if touched is None else touched)
            )
            df = reduce_fn(before.unionByName(df))
        else:
            before = table.read()
        table = table.upsert(df, delete)
        self.written.append(table)
        return ChangeSet(before, table.last_written())

    def keep_current(
        self, name: str, key: Sequence[str], incoming_df: DataFrame
    ) -> ChangeSet:
        """Upsert the row with the highest batch number per key, breaking ties by smallest row."""
        return self.fold(name, key, incoming_df, lambda df: current_rows(df, key))

    def keep_first_batch(
        self, name: str, key: Sequence[str], incoming_df: DataFrame
    ) -> ChangeSet:
        """Track the lowest batch number for each key."""
        min_batch = F.min(BATCH).alias(BATCH)
        return self.fold(
            name, key, incoming_df, lambda df: df.groupBy(*key).agg(min_batch)
        )

    def keep_totals(
        self,
        name: str,
        key: Sequence[str],
        deltas: DataFrame,
        count_col: str,
        large: bool = False,
    ) -> ChangeSet:
        """Add `deltas` to each key's running totals, deleting keys whose `count_col` reaches 0."""
        is_empty = col(count_col) == 0
        return self.fold(
            name, key, deltas, lambda df: sum_by_key(df, key), is_empty, large
        )
