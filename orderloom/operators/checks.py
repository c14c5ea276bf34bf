"""Declarative data quality checks: not_null, unique, relationships and accepted_values.

Every check is a condition on value counts, so any number of checks needs one scan per relation and
one shuffle in total. Values are counted per domain, with one array slot for each column in it.
A domain is a column name; a foreign key is also counted in its parent column's domain. Comparing
them in the same aggregate avoids a join and partially aggregates hot values before the shuffle.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr

from orderloom.session import create_small_df

# Reads the named table or model, returning at least the listed columns.
RelationReader = Callable[[str, Sequence[str]], DataFrame]
# Maps a (relation, column) that is a row-wise projection of another relation to its source relation
# and SQL expression. Such columns need no extra scan, and identical ones are counted once.
ColumnLineage = Mapping[tuple[str, str], tuple[str, str]]

WHOLE_ROW = "*"
TEST_KEY = ("relation", "column_name", "test")
PARENT_COLUMNS = ("parent_table", "parent_column")

_TEST_DDL = ", ".join(f"{column} string" for column in (*TEST_KEY, *PARENT_COLUMNS))
_CHECK_METADATA_DDL = (
    f"{_TEST_DDL}, domain string, slot int, parent_slot int, accepted array<string>"
)
_FAILURE_CONDITION_SQL = """copies[slot] > 0 AND CASE test
    WHEN 'not_null' THEN value IS NULL
    WHEN 'unique' THEN value IS NOT NULL AND copies[slot] > 1
    WHEN 'relationships' THEN value IS NOT NULL AND copies[parent_slot] = 0
    WHEN 'accepted_values' THEN NOT array_contains(accepted, value)
    WHEN 'row_count' THEN true
END"""


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a table or model."""

    relation: str
    column: str
    test: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()


def not_null(relation: str, *columns: str) -> list[Check]:
    """Build one check per column that fails for each row with a null."""
    return [Check(relation, column, "not_null") for column in columns]


def unique(relation: str, column: str) -> Check:
    """Build a check that fails for each distinct non-null value that occurs more than once."""
    return Check(relation, column, "unique")


def relationships(
    relation: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a check that fails for each row whose non-null value is missing from the parent.

    `parent_column` defaults to `column`.
    """
    return Check(relation, column, "relationships", parent, parent_column or column)


def accepted_values(relation: str, column: str, values: Iterable[int | str]) -> Check:
    """Build a check that fails for each distinct non-null value not in `values`."""
    return Check(relation, column, "accepted_values", values=tuple(values))


def row_count(relation: str) -> Check:
    """Build a row count metric, computed with the checks and reported in `failures`."""
    return Check(relation, WHOLE_ROW, "row_count")


def run_checks(
    checks: Sequence[Check],
    read_relation: RelationReader,
    lineage: ColumnLineage | None = None,
) -> DataFrame:
    """Return one row per check: `relation`, `column_name`, `test`, `failures` and `passed`.

    Failures are counted, never raised, so a failing check doesn't stop the others.
    """
    return run_checks_detailed(checks, read_relation, lineage).drop(
        *PARENT_COLUMNS, "failing_values"
    )


def run_checks_detailed(
    checks: Sequence[Check],
    read_relation: RelationReader,
    lineage: ColumnLineage | None = None,
) -> DataFrame:
    """Like `run_checks`, but add each check's parent and its count of distinct `failing_values`."""
    failures_sql = "if(test IN ('unique', 'accepted_values'), 1, row_count) AS failures"
    failures = _find_failing_values(checks, read_relation, lineage or {}).selectExpr(
        *TEST_KEY, *PARENT_COLUMNS, failures_sql
    )
    default_rows = ((*_check_key(check), 0) for check in checks)
    return (
        failures.union(
            create_small_df(
                failures.sparkSession, default_rows, f"{_TEST_DDL}, failures bigint"
            )
        )
        .groupBy(*TEST_KEY, *PARENT_COLUMNS)
        .agg(
            F.sum("failures").alias("failures"),
            count_if(col("failures") > 0).alias("failing_values"),
        )
        .withColumn("passed", col("failures") == 0)
    )


def failing_values(checks: Sequence[Check], read_relation: RelationReader) -> DataFrame:
    """Return one row per check and failing `value` (as a string), with the value's `row_count`."""
    return _find_failing_values(checks, read_relation, {}).drop(*PARENT_COLUMNS)


class _ColumnRef(NamedTuple):
    """A `column` SQL expression on a `relation`, and the `domain` its values are counted in."""

    domain: str
    relation: str
    column: str


def _check_key(check: Check) -> tuple:
    return check.relation, check.column, check.test, check.parent, check.parent_column


def _get_column_refs(check: Check, lineage: ColumnLineage) -> list[_ColumnRef]:
    """Return references to the checked column and its parent column, if any."""
    refs = [(check.relation, check.column), (check.parent, check.parent_column)]
    refs = [lineage.get(ref, ref) for ref in refs if ref[0]]
    return [_ColumnRef(refs[-1][1], *ref) for ref in refs]


def _find_failing_values(
    checks: Sequence[Check], read_relation: RelationReader, lineage: ColumnLineage
) -> DataFrame:
    refs_by_check = {check: _get_column_refs(check, lineage) for check in checks}
    compared_refs = {
        ref
        for check in checks
        if check.test != "not_null"
        for ref in refs_by_check[check]
    }
    slots, slots_by_relation = {}, defaultdict(dict)
    for ref in dict.fromkeys(ref for refs in refs_by_check.values() for ref in refs):
        slot = sum(other.domain == ref.domain for other in slots)
        slots[ref] = slots_by_relation[ref.relation][ref] = slot

    unpivoted_dfs = (
        _unpivot(name, ref_slots, compared_refs, read_relation)
        for name, ref_slots in slots_by_relation.items()
    )
    counts_sql = ", ".join(
        f"count_if(slot = {slot})" for slot in range(1 + max(slots.values()))
    )
    value_counts = (
        functools.reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("domain", "value")
        .agg(expr(f"array({counts_sql}) AS copies"))
    )
    check_metadata = (
        (
            *_check_key(c),
            refs[0].domain,
            slots[refs[0]],
            slots[refs[-1]],
            [*map(str, c.values)],
        )
        for c, refs in refs_by_check.items()
    )
    check_metadata = create_small_df(
        value_counts.sparkSession, check_metadata, _CHECK_METADATA_DDL
    )
    return (
        value_counts.join(broadcast(check_metadata), "domain")
        .filter(_FAILURE_CONDITION_SQL)
        .selectExpr(*TEST_KEY, *PARENT_COLUMNS, "value", "copies[slot] AS row_count")
    )


def _unpivot(
    relation: str,
    slots: dict[_ColumnRef, int],
    compared_refs: set[_ColumnRef],
    read_relation: RelationReader,
) -> DataFrame:
    """Unpivot a relation to one row per value. Columns not in `compared_refs` keep only nulls."""

    def build_stack_entry(ref: _ColumnRef, slot: int) -> str:
        if ref.column == WHOLE_ROW:
            condition, value = "true", "string(NULL)"
        elif ref in compared_refs:
            condition, value = "true", f"string({ref.column})"
        else:
            condition = f"({ref.column}) IS NULL"
            value = "string(NULL)"
        domain = ref.domain.replace("'", r"\'")
        return f"{condition}, '{domain}', {slot}, {value}"

    entries = ", ".join(build_stack_entry(ref, slot) for ref, slot in slots.items())
    columns = dict.fromkeys(ref.column for ref in slots if ref.column != WHOLE_ROW)
    return (
        read_relation(relation, list(columns))
        .selectExpr(f"stack({len(slots)}, {entries}) AS (wanted, domain, slot, value)")
        .filter("wanted")
    )
