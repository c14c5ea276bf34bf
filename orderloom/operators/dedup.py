"""Deterministic deduplication to one row per key.

Ties are broken by taking the smallest row, comparing columns from left to right with nulls first.
Using an aggregate reduces a key's duplicates to one row per task before the shuffle, and the result
is independent of input order and partitioning. Rows with a null in the key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from orderloom.tables import BATCH


def key_is_not_null(key: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in key))


def dedup_sort_key(value_cols: Sequence[str]) -> Column:
    """Return a struct that sorts by batch descending, then by `value_cols` ascending."""
    # Bitwise NOT reverses integer order and, unlike negation, can't overflow.
    return expr(f"struct({', '.join([f'~{BATCH} AS age', *value_cols])})")


def smallest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the smallest row."""
    value_cols = [column for column in rows.columns if column not in key]
    min_row = F.min(struct(*value_cols)).alias("smallest")
    return (
        rows.filter(key_is_not_null(key))
        .groupBy(*key)
        .agg(min_row)
        .select(*key, "smallest.*")
    )


def current_rows(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's smallest row from its latest batch, plus `aggregates` over all its rows."""
    value_cols = [
        column for column in rows.columns if column not in (*key, BATCH, *aggregates)
    ]
    latest_row = F.min(dedup_sort_key(value_cols)).alias("winner")
    return (
        rows.filter(key_is_not_null(key))
        .groupBy(*key)
        .agg(
            latest_row,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(
            *key,
            *(f"winner.{c}" for c in value_cols),
            f"~winner.age AS {BATCH}",
            *aggregates,
        )
    )
