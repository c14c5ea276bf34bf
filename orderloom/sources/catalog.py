"""Publish warehouse tables and views to a catalog database, so any session can query them by name.

Each data folder is an external table, and each warehouse table is a view that merges its folders.
Folders are immutable, so cached file listings never go stale and a commit replaces a single view.
The external tables declare any bucketing, so readers can merge them without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from orderloom.sources.buckets import bucketing_sql
from orderloom.sources.files import HadoopPath
from orderloom.sources.stored_table import TOMBSTONE_COLUMN, StoredTable


class CatalogDatabase:
    """The database `name` in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is no plain name for a database.")
        self.spark, self.name = spark, f"`{name}`"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}")

    def show_table(self, table: StoredTable) -> None:
        """Publish this version of the table as a view with the same name."""
        parts = [
            f"{table.name}__{folder.rpartition('/')[2]}" for folder in table.folders
        ]
        existing_parts = self._parts_of(table.name)
        bucket_clause = bucketing_sql(table.group_by or table.key, table.buckets)
        for part, folder in zip(parts, table.folders):
            if part not in existing_parts:
                self.spark.sql(
                    f"CREATE TABLE {self.name}.{part} ({table.schema.toDDL()}, {TOMBSTONE_COLUMN} boolean) "
                    f"USING parquet {bucket_clause} LOCATION :path",
                    args={
                        "path": HadoopPath(
                            self.spark, f"{table.location}/{folder}"
                        ).absolute()
                    },
                )
        self._replace_view(
            table.name, _merge_on_read_sql(table, [f"{self.name}.{p}" for p in parts])
        )
        self._drop_parts(existing_parts - set(parts))

    def show_views(self, views: Mapping[str, str], tables: Iterable[str]) -> None:
        """Create or replace views. Their SQL refers to `tables` and earlier views as `{name}`."""
        qualified_names = {name: f"{self.name}.{name}" for name in (*tables, *views)}
        for view, sql in views.items():
            self._replace_view(view, sql.format(**qualified_names))

    def withdraw(self, views: Iterable[str], tables: Iterable[str]) -> None:
        """Drop views and tables from the catalog without deleting data files."""
        for name in (*views, *tables):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}.{name}")
        for table in tables:
            self._drop_parts(self._parts_of(table))

    def _replace_view(self, view: str, sql: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {sql}")

    def _parts_of(self, table: str) -> set[str]:
        entries = self.spark.sql(
            f"SHOW TABLES IN {self.name} LIKE '{table}__*'"
        ).collect()
        names = (entry.tableName for entry in entries)
        return {
            name for name in names if re.fullmatch(rf"{table}__[0-9a-f]{{32}}", name)
        }

    def _drop_parts(self, parts: Iterable[str]) -> None:
        for part in parts:
            self.spark.sql(f"DROP TABLE {self.name}.{part}")


def _merge_on_read_sql(table: StoredTable, parts: list[str]) -> str:
    """Build the SQL equivalent of `StoredTable.read`, excluding deleted and superseded rows."""
    visible_fields = [
        column for column in table.schema if column.name not in table.bookkeeping
    ]
    if not parts:
        nulls = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
            for c in visible_fields
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    columns = ", ".join(column.name for column in visible_fields)
    key = ", ".join(table.key)
    selects = []
    for i, part in enumerate(parts, start=1):
        newer_keys_sql = " UNION ALL ".join(
            f"SELECT {key} FROM {other}" for other in parts[i:]
        )
        anti_join = (
            f" ANTI JOIN ({newer_keys_sql}) USING ({key})"
            if key and newer_keys_sql
            else ""
        )
        selects.append(
            f"SELECT {columns} FROM {part}{anti_join} WHERE {TOMBSTONE_COLUMN} IS NOT TRUE"
        )
    return " UNION ALL ".join(selects)
