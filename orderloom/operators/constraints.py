"""Key, length and foreign key constraints, checked before a commit as Parquet can't enforce them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from orderloom.tables import BATCH, TABLES, Table

# Up to this many batches, per-batch counts are aggregated into one row per foreign key value.
KEY_SHUFFLE_BATCH_THRESHOLD = 32

# (violation reason, affected column, SQL condition that is true for violating rows)
Rule = tuple[str, str | None, str]

# Adds `has_parent`: whether the parent table contains the row's key as of the row's batch.
ParentLookup = Callable[[DataFrame, Table], DataFrame]


def build_row_rules(
    table: Table, column_exprs: Mapping[str, str] | None = None
) -> list[Rule]:
    """Build a table's row-level rules. `column_exprs` maps its columns to SQL expressions."""
    column_exprs = column_exprs or {column: column for column in table.columns}
    return [
        *(
            ("null_key", column, f"{column_exprs[column]} IS NULL")
            for column in table.key
        ),
        *(
            ("long_state", column, f"length({column_exprs[column]}) > {max_length}")
            for column, max_length in table.max_lengths.items()
        ),
    ]


def first_violation_sql(rules: Iterable[Rule]) -> str:
    """Return SQL for a struct of the first violated rule's `reason` and `column_name`, or null."""
    cases = (
        f"WHEN {condition} THEN struct('{reason}' AS reason, "
        f"CAST({repr(column) if column else 'NULL'} AS STRING) AS column_name)"
        for reason, column, condition in rules
    )
    return f"CASE {' '.join(cases)} END"


def flag_row_violations(staged: DataFrame, table: Table) -> DataFrame:
    """Set `fault` on otherwise valid rows that have a null key or exceed a length limit."""
    fault_sql = (
        f"coalesce(fault, ({first_violation_sql(build_row_rules(table))}).reason)"
    )
    return staged.withColumn("fault", expr(fault_sql))


def flag_long_keys(staged: DataFrame, table: Table, max_length: int) -> DataFrame:
    """Set `fault` on otherwise valid rows with a key column longer than `max_length` characters."""
    too_long = " OR ".join(f"length({column}) > {max_length}" for column in table.key)
    return staged.withColumn(
        "fault", expr(f"coalesce(fault, if({too_long}, 'long_key', NULL))")
    )


def fault_groups(
    staged: DataFrame, table: Table, batches: Sequence[int], find_parents: ParentLookup
) -> DataFrame:
    """Return the row `count` per batch, foreign key and `fault`. All rows must be from `batches`.

    An otherwise valid row is an "orphan" if its parent wasn't loaded as of its batch. Rows are
    aggregated before the parent join, so even a hot key is looked up only once per batch.
    """
    flagged = flag_row_violations(staged, table)
    group_cols = [BATCH, "fault", *table.parents]
    if not table.parents:
        return flagged.groupBy(*group_cols).count()
    invalid_groups = flagged.filter("fault IS NOT NULL").groupBy(*group_cols).count()
    groups = _count_per_batch(
        flagged.filter("fault IS NULL"), list(table.parents), batches
    )
    groups = groups.withColumn("fault", lit(None).cast("string"))
    for column, parent in table.parents.items():
        is_orphan = f"{column} IS NOT NULL AND has_parent IS NOT TRUE"
        groups = (
            find_parents(groups, TABLES[parent])
            .withColumn(
                "fault", expr(f"coalesce(fault, if({is_orphan}, 'orphan', NULL))")
            )
            .drop("has_parent")
        )
    return invalid_groups.unionByName(groups)


def _count_per_batch(
    df: DataFrame, key: Sequence[str], batches: Sequence[int]
) -> DataFrame:
    """Return the row `count` per key and batch.

    With few batches, this shuffles by the key alone, so a later join on it needs no extra shuffle.
    """
    if not 0 < len(batches) <= KEY_SHUFFLE_BATCH_THRESHOLD:
        return df.groupBy(*key, BATCH).count()
    count_exprs = (
        f"struct({b} AS {BATCH}, count_if({BATCH} = {b}) AS count)" for b in batches
    )
    counts_by_key = df.groupBy(*key).agg(
        expr(f"array({', '.join(count_exprs)}) AS counts")
    )
    return counts_by_key.select(*key, inline("counts")).filter("count > 0")


def count_violations(groups: DataFrame) -> dict[int, Counter]:
    """Collect `fault_groups` into row counts by batch and fault. Valid rows count under None."""
    counts = defaultdict(Counter)
    for batch_no, fault, row_count in (
        groups.groupBy(BATCH, "fault").sum("count").collect()
    ):
        counts[batch_no][fault] = row_count
    return counts
