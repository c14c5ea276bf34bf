"""Load policies for constraint violations: reject the whole batch or quarantine invalid rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from orderloom.operators.constraints import (
    ParentLookup,
    count_violations,
    fault_groups,
    flag_row_violations,
)
from orderloom.scratch import materialize
from orderloom.sources.targets import TableWriter, WarehouseWriter
from orderloom.tables import BATCH, Table


@dataclass(frozen=True)
class ValidationResult:
    """The valid rows, the rejected batches, and each batch's row counts by violation type."""

    rows: DataFrame | None
    rejected: set[int]
    counts: dict[int, Counter]

    def has_rows(self) -> bool:
        """Return whether there are any rows to load. Valid rows are counted under the key None."""
        return any(
            self.counts[batch_no][None]
            for batch_no in self.counts.keys() - self.rejected
        )


@dataclass(frozen=True)
class StagedBatches:
    """Staged `rows` for some `batches` of a `table`, with the lookup for foreign key checks."""

    rows: DataFrame
    table: Table
    batches: list[int]
    find_parents: ParentLookup

    def fault_groups(self) -> DataFrame:
        return fault_groups(self.rows, self.table, self.batches, self.find_parents)


# Validates staged rows within the target table's transaction.
ValidationPolicy = Callable[[StagedBatches, TableWriter], ValidationResult]


def reject_batches(staged: StagedBatches, writer: TableWriter) -> ValidationResult:
    """Strict policy: reject a table's entire batch if any row violates a constraint."""
    counts = count_violations(staged.fault_groups())
    rejected = {batch_no for batch_no, violations in counts.items() if any(violations)}
    return ValidationResult(
        staged.rows.filter(~col(BATCH).isin(rejected)), rejected, counts
    )


def quarantine_rows(staged: StagedBatches, writer: WarehouseWriter) -> ValidationResult:
    """Lenient policy: load valid rows; send the rest to `quarantine_<table>` with the violation."""
    table = staged.table
    violation_groups = staged.fault_groups()
    flagged_df = flag_row_violations(staged.rows, table)
    if table.parents:
        # Join back only the orphan rows' foreign keys. There are usually few, and materializing
        # them gives Spark the size statistics it needs to avoid shuffling the full rows.
        foreign_keys = struct(*table.parents)
        orphan_keys = when(col("fault") == "orphan", foreign_keys).alias("links")
        violation_groups = violation_groups.groupBy(BATCH, "fault", orphan_keys).agg(
            F.sum("count").alias("count")
        )
        violation_groups = materialize(violation_groups)
        orphans = violation_groups.filter("fault = 'orphan'").selectExpr(
            BATCH, "links", "fault AS link_fault"
        )
        flagged_df = (
            flagged_df.withColumn("links", foreign_keys)
            .join(orphans, [BATCH, "links"], "left")
            .withColumn("fault", coalesce("fault", "link_fault"))
        )
    flagged_df = flagged_df.select(*table.columns, BATCH, "fault")
    writer.set_aside(flagged_df.filter("fault IS NOT NULL"), staged.batches)
    return ValidationResult(
        flagged_df.filter("fault IS NULL"), set(), count_violations(violation_groups)
    )
