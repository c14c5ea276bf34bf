"""Exact ranks and quantiles for groups too large for one task.

A window sorts a whole group in one task, and `percentile` holds all its values in one buffer. These
operators split groups into ordered ranges instead. Only the per-range totals go to a single task;
each range is then ranked independently, offset by the total of the preceding ranges.

Ranges are joined to their totals on a struct of the grouping columns, so null keys are preserved.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orderloom.scratch import materialize


def running_sum(column: str, window: WindowSpec) -> Column:
    """Sum `column` over the window up to and including the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Sum `column` over the window up to but excluding the current row."""
    return running_sum(column, window) - col(column)


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    bucket_width: float,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's value count `n` and the value at each of `ranks`.

    Ranks are 1-based, ascending, and may depend on `n`. Any `sum_cols` are also summed per group,
    in which case `df` is read twice. Rows with a null value are ignored. Equal values are
    aggregated first, so a task sees no more of a group than the distinct values within
    `bucket_width`, and only the buckets that contain a requested rank are sorted.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(
            count("*").alias("copies"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .withColumn("group_key", struct(*group_cols))
        .withColumn("bucket", floor(coalesce(value_col, lit(0.0)) / bucket_width))
    )
    rank_conditions = {
        name: rank.between(col("below") + 1, col("below") + col("copies"))
        for name, rank in ranks.items()
    }
    group_window = Window.partitionBy("group_key").orderBy("bucket")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        value_counts.groupBy("group_key", "bucket")
        .agg(*(F.sum(column).alias(column) for column in ("copies", *sum_cols)))
        .withColumns(
            {
                "below": exclusive_running_sum("copies", group_window),
                "n": F.sum("copies").over(unbounded_window),
                **{column: F.sum(column).over(unbounded_window) for column in sum_cols},
            }
        )
        .filter(functools.reduce(operator.or_, rank_conditions.values()))
        .drop("copies")
    )
    bucket_window = Window.partitionBy("group_key", "bucket").orderBy(value_col)
    return (
        value_counts.drop(*sum_cols)
        .join(target_buckets, ["group_key", "bucket"])
        .withColumn(
            "below", col("below") + exclusive_running_sum("copies", bucket_window)
        )
        .groupBy(*group_cols, "n", *sum_cols)
        .agg(
            *(
                F.max(when(condition, col(value_col))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: float,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles with `order_statistics`, interpolating linearly at position 1 + q(n - 1)."""
    ranks, quantile_exprs = {}, []
    for name, quantile in quantiles.items():
        position = 1 + lit(Decimal(str(quantile))) * (col("n") - 1)
        ranks |= {f"{name}_low": floor(position), f"{name}_high": ceil(position)}
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        quantile_exprs.append(
            (low + (high - low) * (position % 1).cast("decimal(6,6)")).alias(name)
        )
    statistics = order_statistics(
        df, group_cols, value_col, ranks, bucket_width, sum_cols
    )
    return statistics.select(*group_cols, "n", *sum_cols, *quantile_exprs)


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    For each of `sum_cols`, which must be non-null, also add `running_<name>` (the inclusive running
    sum) and `total_<name>`. Range partitioning on the full sort order keeps partitions balanced
    despite ties on a leading column. They are materialized so both reads see the same partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumn("piece", spark_partition_id())
        .withColumn("rows", lit(1))
    ).withColumn("group_key", struct("rows", *group_cols))
    measure_cols = ("rows", *sum_cols)
    group_window = Window.partitionBy("group_key")
    offsets = (
        partitioned.groupBy("group_key", "piece")
        .agg(*(F.sum(column).alias(column) for column in measure_cols))
        .select(
            "group_key",
            "piece",
            *(
                exclusive_running_sum(c, group_window.orderBy("piece")).alias(
                    f"before_{c}"
                )
                for c in measure_cols
            ),
            *(F.sum(c).over(group_window).alias(f"total_{c}") for c in measure_cols),
        )
    )
    partition_window = Window.partitionBy("group_key", "piece").orderBy(*order_by)
    running_sums = {
        f"running_{c}": col(f"before_{c}") + running_sum(c, partition_window)
        for c in measure_cols
    }
    return (
        partitioned.join(offsets, ["group_key", "piece"])
        .withColumns(running_sums)
        .select(
            *df.columns, *running_sums, *(f"total_{column}" for column in measure_cols)
        )
        .withColumnsRenamed({"running_rows": "position", "total_rows": "group_size"})
    )
