"""Validate deliveries, deduplicate them by key and upsert them, parent tables first.

The result is equivalent to loading batches sequentially in ascending order. However, all of a
table's pending batches are validated in one pass and written in another, so a backfill takes no
more Spark jobs than a single batch. This works because each stored key tracks two batch numbers.
Its first batch determines whether a parent row already existed for a given child batch. Its last
batch, the source of its values, prevents a corrected old batch from overwriting newer data.
"""

from __future__ import annotations

import functools
import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.operators.constraints import flag_long_keys
from orderloom.operators.dedup import current_rows
from orderloom.plans.screening import (
    ValidationPolicy,
    ValidationResult,
    StagedBatches,
    reject_batches,
)
from orderloom.scratch import ScratchSpace
from orderloom.sources.deliveries import DeliverySource, combine_fingerprints
from orderloom.sources.targets import (
    FAILED,
    LOADED,
    SKIPPED,
    LoadTarget,
    Outcome,
    TableWriter,
    count_keys_by_batch,
    last_load,
    with_final_rows,
)
from orderloom.tables import (
    BATCH,
    AUDIT_COLUMNS,
    FIRST_BATCH,
    TABLES,
    Table,
    resolve_load_order,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingLoad:
    """A table's batches, validated and written but not yet committed."""

    writer: TableWriter
    ledger: list[Outcome]

    def commit(self) -> None:
        """Commit the rows together with the ledger, and log each new or changed outcome."""
        committed = {outcome.batch_no: outcome for outcome in self.writer.ledger}
        changed = [
            outcome
            for outcome in self.ledger
            if committed.get(outcome.batch_no) != outcome
        ]
        if changed:
            self.writer.commit(self.ledger)
        for outcome in changed:
            _log_outcome(outcome)


@dataclass(frozen=True)
class Loader:
    """Loads `deliveries` into `target`. Always safe to rerun, including after an interruption.

    A table's batch is treated as done only if it was loaded from identical files. Failed and
    skipped batches, and those with a corrected or added file, are revalidated. Each key keeps the
    values from the highest batch that contained it, and rows are never deleted.
    """

    target: LoadTarget
    deliveries: DeliverySource
    policy: ValidationPolicy = reject_batches

    def load(
        self,
        tables: Iterable[Table] = TABLES.values(),
        batches: Sequence[int] | None = None,
    ) -> list[Outcome]:
        """Load `tables` and their upstream tables, and return the outcome per table and batch.

        Independent tables load concurrently. An error in one blocks only its downstream tables,
        and is raised once the others have finished.
        """
        self.target.recover()
        tables = resolve_load_order(tables)
        batches = set(self.deliveries.batches(tables) if batches is None else batches)
        prior_loads = self._last_loads(tables)

        def load_table(table: Table, upstream: list[Future]) -> list[Outcome]:
            for parent in upstream:
                parent.result()
            pending = self.prepare(table, batches, prior_loads)
            pending.commit()
            return pending.ledger

        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            for table in tables:
                task = inheritable_thread_target(self.deliveries.spark)(load_table)
                futures[table.name] = pool.submit(
                    task, table, [futures[n] for n in table.waits_for]
                )
        outcomes = [
            o
            for future in futures.values()
            for o in future.result()
            if o.batch_no in batches
        ]
        return sorted(outcomes, key=lambda outcome: outcome.batch_no)

    def prepare(
        self,
        table: Table,
        batches: Iterable[int],
        prior_loads: Mapping[str, int] | None = None,
    ) -> PendingLoad:
        """Validate and write one table's batches without committing them.

        `prior_loads` maps each table to its last load number before this run (default: its latest).
        """
        writer = self.target.writer(table)
        ledger = {outcome.batch_no: outcome for outcome in writer.ledger}
        load_no = last_load(writer.ledger) + 1
        fingerprints = (
            (batch_no, self.deliveries.edition(table, batch_no)) for batch_no in batches
        )
        pending = {
            b: fp for b, fp in fingerprints if not _is_already_loaded(ledger.get(b), fp)
        }

        rejections = self._refusals(table, pending)
        key_counts, validation = Counter(
            count_keys_by_batch(writer.ledger)
        ), ValidationResult(None, set(), {})
        if eligible := sorted(pending.keys() - rejections):
            with ScratchSpace(self.deliveries.spark) as scratch:
                validation = self.policy(
                    self._stage(table, eligible, prior_loads, scratch), writer
                )
                if validation.has_rows():
                    upsert_df = self._winners(table, validation, writer.ledger)
                    key_counts.update(_key_count_deltas(writer.upsert(upsert_df)))
        rejections |= {
            b: (FAILED, _describe(validation.counts[b])) for b in validation.rejected
        }

        for batch_no, fingerprint in pending.items():
            status, cause = rejections.get(batch_no, (LOADED, None))
            row_counts = validation.counts.get(batch_no, Counter())
            staged_rows = row_counts.total() if status == LOADED else None
            ledger[batch_no] = Outcome(
                batch_no,
                table.name,
                status,
                staged_rows,
                0,
                cause,
                _violation_counts(row_counts),
                fingerprint,
                load_no,
            )
        return PendingLoad(
            writer, with_final_rows([ledger[b] for b in sorted(ledger)], key_counts)
        )

    def _last_loads(self, tables: Iterable[Table]) -> dict[str, int]:
        return {table.name: last_load(self.target.ledger(table)) for table in tables}

    def _stage(
        self,
        table: Table,
        batches: list[int],
        prior_loads: Mapping[str, int] | None,
        scratch: ScratchSpace,
    ) -> StagedBatches:
        df = self.deliveries.staged(table, batches, scratch)
        if self.target.max_key_length:
            df = flag_long_keys(df, table, self.target.max_key_length)
        prior_loads = prior_loads or self._last_loads(resolve_load_order([table]))
        return StagedBatches(
            df, table, batches, functools.partial(self._find_parents, prior_loads)
        )

    def _find_parents(
        self, prior_loads: Mapping[str, int], df: DataFrame, parent: Table
    ) -> DataFrame:
        has_parent = col("known.first_batch") <= col(BATCH)
        if self.deliveries.stored_parents_count:
            has_parent |= col("known.first_load") <= prior_loads[parent.name]
        joined_df = self.target.look_up(df, parent, (FIRST_BATCH, "first_load"))
        return joined_df.withColumn("has_parent", has_parent).drop("known")

    def _refusals(
        self, table: Table, fingerprints: Mapping[int, str | None]
    ) -> dict[int, tuple[str, str]]:
        """Return the status and cause of each batch that is skipped or failed before being read."""
        upstream = {
            name: {
                o.batch_no
                for o in self.target.ledger(TABLES[name])
                if o.status == LOADED
            }
            for name in table.waits_for
        }
        rejections = {}
        for batch_no, fingerprint in fingerprints.items():
            if blocked_by := [
                name for name, loaded in upstream.items() if batch_no not in loaded
            ]:
                rejections[batch_no] = (SKIPPED, f"waits for {', '.join(blocked_by)}")
            elif fingerprint is None:
                rejections[batch_no] = (FAILED, "missing file")
        return rejections

    def _winners(
        self, table: Table, validation: ValidationResult, ledger: list[Outcome]
    ) -> DataFrame:
        """Return the deduplicated rows to upsert, with their audit columns.

        A key stored from a higher batch keeps its values, but its `first_batch` may move earlier.
        """
        valid_df = validation.rows.select(*table.columns, BATCH)
        latest_df = current_rows(valid_df, table.key, first_batch=F.min(BATCH))
        value_exprs = table.columns
        if not ledger or not ledger[-1].final_rows:
            null_audit_sql = ", ".join(
                f"int(NULL) AS {column}" for column in AUDIT_COLUMNS
            )
            latest_df = latest_df.selectExpr("*", f"struct({null_audit_sql}) AS known")
        elif min(validation.counts.keys() - validation.rejected) >= ledger[-1].batch_no:
            latest_df = self.target.look_up(latest_df, table, AUDIT_COLUMNS)
        else:
            latest_df = self.target.look_up(
                latest_df, table, (*AUDIT_COLUMNS, *table.columns)
            )
            value_exprs = (
                f"if(known.last_batch > {BATCH}, known.{c}, {c}) AS {c}"
                for c in value_exprs
            )
        load_no = last_load(ledger) + 1
        return latest_df.selectExpr(
            *value_exprs,
            "least(first_batch, known.first_batch) AS first_batch",
            "known.first_batch AS former_batch",
            f"greatest({BATCH}, known.last_batch) AS last_batch",
            f"coalesce(known.first_load, {load_no}) AS first_load",
            f"{load_no} AS last_load",
        )


def get_load_history(target: LoadTarget) -> list[Outcome]:
    """Return the outcome of every batch ever submitted to the target, in ascending batch order."""
    outcomes = (
        outcome for table in TABLES.values() for outcome in target.ledger(table)
    )
    return sorted(outcomes, key=lambda outcome: outcome.batch_no)


def _is_already_loaded(outcome: Outcome | None, fingerprint: str | None) -> bool:
    """Return whether a batch was loaded and its files are either unchanged or removed."""
    is_loaded = outcome is not None and outcome.status == LOADED
    return is_loaded and fingerprint in (
        outcome.edition,
        combine_fingerprints(()),
        None,
    )


def _key_count_deltas(written_df: DataFrame) -> Counter:
    """Return the net change, due to the written rows, in the count of keys first seen per batch."""
    deltas = Counter()
    for first_batch, former_batch, count in (
        written_df.groupBy(FIRST_BATCH, "former_batch").count().collect()
    ):
        deltas[first_batch] += count
        if former_batch is not None:
            deltas[former_batch] -= count
    return deltas


def _violation_counts(row_counts: Counter) -> dict[str, int]:
    return {
        violation: row_counts[violation]
        for violation in sorted(filter(None, row_counts))
    }


def _describe(row_counts: Counter) -> str:
    return ", ".join(
        f"{violation}: {count}"
        for violation, count in _violation_counts(row_counts).items()
    )


def _log_outcome(outcome: Outcome) -> None:
    prefix = f"{outcome.table_name} batch {outcome.batch_no} {outcome.status}"
    if outcome.status == LOADED:
        counts = outcome.staged_rows, outcome.final_rows
        log.info("%s: %d rows staged, %d in table", prefix, *counts)
    else:
        log.warning(
            "%s (%s): %d rows in table", prefix, outcome.cause, outcome.final_rows
        )
