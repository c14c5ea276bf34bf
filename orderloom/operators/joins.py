"""Joins that adaptive query execution (AQE) can split when the join key is skewed.

Spark splits a skewed join partition only if both sides come straight from a shuffle and nothing
downstream relies on the join's partitioning. A side that was just deduplicated on the join key is
not shuffled again, so a plain join would send a hot key to a single task. Joining on the key's
hash as well as the key gives the same result, but forces dedicated shuffles for the join. Spark
still decides from a side's size whether to broadcast it.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64


def skew_safe_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `fact_df`, which may have hot keys, to `lookup_df`, which has one or few rows per key."""
    fact_df, lookup_df = (
        df.withColumn("key_hash", xxhash64(key)) for df in (fact_df, lookup_df)
    )
    return fact_df.join(lookup_df, ["key_hash", key], how).drop("key_hash")


def skew_safe_condition_sql(left: str, right: str) -> str:
    """Return the join condition of `skew_safe_join` as SQL."""
    return f"xxhash64({left}) = xxhash64({right}) AND {left} = {right}"


def null_safe_filter_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Filter `df` with a "semi" or "anti" join, using null-safe equality on the key."""
    other_keys = other.selectExpr(*(f"{column} AS other_{column}" for column in key))
    return df.join(
        other_keys, expr(" AND ".join(f"{c} <=> other_{c}" for c in key)), how
    )


def surrogate_key(ids: DataFrame, column: str) -> Column:
    """Return a bigint surrogate key for joining and grouping on `column`, assigned without a lookup."""
    return build_key_hasher(ids, column)(column)


def build_key_hasher(ids: DataFrame, column: str) -> Callable[[Column | str], Column]:
    """Build a hash function salted to be collision-free on `ids`, whose values must be unique."""
    for salt in itertools.count():
        hasher = functools.partial(xxhash64, lit(salt))
        if ids.groupBy(hasher(column)).count().filter("count > 1").isEmpty():
            return hasher
        if not ids.groupBy(column).count().filter("count > 1").isEmpty():
            raise ValueError(f"The values of {column} must not repeat.")
