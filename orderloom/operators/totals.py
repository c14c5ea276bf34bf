"""Incremental aggregation: update totals by adding new rows and retracting the rows they replace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def difference(added: DataFrame, retracted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return delta rows that sum to `added` minus `retracted`. All non-key columns are measures."""
    negated_exprs = (
        name if name in key else f"-{name} AS {name}" for name in retracted.columns
    )
    return added.unionByName(retracted.selectExpr(*negated_exprs))


def sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the measures per key, preserving their types so further deltas can be applied."""
    measure_fields = [field for field in df.schema if field.name not in key]
    return df.groupBy(*key).agg(
        *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in measure_fields)
    )
