"""Reset the warehouse to eight empty typed tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.session import create_small_df
from orderloom.sources.targets import table_definition
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import TABLES

DESCRIPTION_DDL = (
    "table_name string, column_name string, position int, data_type string, max_length int, "
    "is_key boolean, parent_table string, row_count bigint"
)


def reset_warehouse(spark: SparkSession, location: str, buckets: int = 0) -> Warehouse:
    """Drop all tables and views at `location` and create the eight tables with their constraints.

    The reset is one atomic commit: readers see either the old warehouse or the new one. If `buckets`
    is set, tables are bucketed by key so that a load shuffles only incoming rows, not stored data.
    """
    warehouse = Warehouse(spark, location)
    tables = (
        warehouse.define(**table_definition(t), buckets=buckets)
        for t in TABLES.values()
    )
    warehouse.reset(*tables, buckets=buckets)
    return warehouse


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single job."""
    if not tables:
        return {}
    tagged_dfs = (df.select(lit(name).alias("name")) for name, df in tables.items())
    counts = dict(
        functools.reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect()
    )
    return {name: counts.get(name, 0) for name in tables}


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored column with its type, constraints and table row count."""
    tables = [warehouse.table(name) for name in warehouse.table_names()]
    table_dfs = {table.name: table.read() for table in tables}
    counts = count_rows(table_dfs)
    rows = (
        (
            table.name,
            column.name,
            position,
            column.dataType.simpleString(),
            table.properties.get("max_lengths", {}).get(column.name),
            column.name in table.key,
            table.properties.get("parents", {}).get(column.name),
            counts[table.name],
        )
        for table in tables
        for position, column in enumerate(table_dfs[table.name].schema, start=1)
    )
    return create_small_df(warehouse.spark, rows, DESCRIPTION_DDL)
