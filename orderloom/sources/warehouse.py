"""A warehouse of Parquet tables and SQL views under one location, updated by atomic commits.

Plain Parquet supports neither MERGE nor transactions, so jobs write new folders and commit them
with a small, numbered JSON manifest that lists every table's folders. Readers see the previous
snapshot until that file appears, and a failed job leaves only unreferenced folders. Commits never
delete files.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.scratch import new_scratch_path
from orderloom.session import as_schema
from orderloom.sources.catalog import CatalogDatabase
from orderloom.sources.files import HadoopPath
from orderloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_LIST_FIELDS = ("key", "group_by", "partition_by", "bookkeeping", "folders")
_COMMIT_LOCK = threading.RLock()


class CommitConflict(RuntimeError):
    """A concurrent job modified the warehouse. The commit was not applied; retry the job."""


class Warehouse:
    """The tables, views and job metadata stored at `location`, always as of the latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._commits = HadoopPath(spark, f"{self.location}/_commits")
        self._seen = {"commit_no": 0, "tables": {}, "views": {}, "notes": {}}

    @classmethod
    def at(cls, spark: SparkSession, location: str | None = None) -> Warehouse:
        """Open the warehouse at `location`, or by default a new one in the shared checkpoint folder."""
        return cls(spark, location or new_scratch_path(spark, "warehouse"))

    @property
    def buckets(self) -> int:
        """The number of buckets for tables that grow with the data; 0 disables bucketing."""
        return self.note("buckets", 0)

    def table_names(self) -> list[str]:
        """Return the names of all committed tables."""
        return list(self._state()["tables"])

    def table(self, name: str) -> StoredTable:
        """Return the latest committed version of a table."""
        entry = self._state()["tables"].get(name)
        if entry is None:
            raise LookupError(f"The warehouse at {self.location} has no table {name}.")
        metadata = {
            **entry,
            **{option: tuple(entry.get(option, ())) for option in _LIST_FIELDS},
        }
        metadata["schema"] = StructType.fromJson(entry["schema"])
        return StoredTable(self.spark, self.location, name, **metadata)

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of a table."""
        return self.table(name).read()

    def define(self, name: str, schema: StructType | str, **options) -> StoredTable:
        """Define an empty table that replaces any table of the same name when committed."""
        commit_no = self._state()["tables"].get(name, {}).get("commit_no")
        schema = as_schema(schema).toNullable()
        return StoredTable(
            self.spark, self.location, name, schema, commit_no=commit_no, **options
        )

    def open(self, name: str, schema: StructType | str, **options) -> StoredTable:
        """Open or define a table for writing. Its schema may change only if it has no data yet."""
        requested = self.define(name, schema, **options)
        if name not in self.table_names():
            return requested
        existing = self.table(name)
        if existing.schema.simpleString() == requested.schema.simpleString():
            return existing
        if existing.folders:
            raise ValueError(
                f"Another kind of job has filled {name}. Reset the warehouse first."
            )
        return requested

    def store(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite a table with `df`, commit it and return the stored rows."""
        self.commit(self.define(name, df.schema, **options).replace(df))
        return self.read(name)

    def note(self, key: str, default=None):
        """Return the committed metadata value for `key`, such as a job's progress."""
        return self._state()["notes"].get(key, default)

    def commit(self, *tables: StoredTable, notes: Mapping | None = None) -> None:
        """Atomically commit new table versions together with the metadata in `notes`."""
        with _COMMIT_LOCK:
            snapshot = self._state()
            for table in tables:
                if (
                    snapshot["tables"].get(table.name, {}).get("commit_no")
                    != table.commit_no
                ):
                    raise CommitConflict(f"Another job has changed {table.name}.")
            self._advance(
                snapshot,
                tables={
                    **snapshot["tables"],
                    **_entries(tables, snapshot["commit_no"] + 1),
                },
                notes={**snapshot["notes"], **(notes or {})},
            )
            if snapshot["views"]:
                for table in tables:
                    self._expose(table.name)
            for catalog, published in self._publications(snapshot):
                for table in tables:
                    if table.name in published["tables"]:
                        catalog.show_table(table)

    def reset(self, *tables: StoredTable, buckets: int = 0) -> None:
        """Drop all tables, views and metadata and replace them with `tables` in a single commit."""
        with _COMMIT_LOCK:
            snapshot = self._state()
            entries = _entries(tables, snapshot["commit_no"] + 1)
            self._advance(
                snapshot, tables=entries, views={}, notes={"buckets": buckets}
            )
            self._unregister(snapshot)

    def publish(
        self, database: str, tables: Sequence[str], views: Mapping[str, str]
    ) -> None:
        """Publish tables and their views to a catalog database. Later commits keep it in sync."""
        catalog = CatalogDatabase(self.spark, database)
        with _COMMIT_LOCK:
            stored_tables = [self.table(name) for name in tables]
            catalog.create()
            published = {database: {"tables": list(tables), "views": list(views)}}
            self.commit(notes={"published": self.note("published", {}) | published})
            for table in stored_tables:
                catalog.show_table(table)
            catalog.show_views(views, tables)

    def refresh_publications(self) -> None:
        """Sync all published views with the latest commit, in case a job failed before doing so."""
        with _COMMIT_LOCK:
            for catalog, published in self._publications(self._state()):
                for name in published["tables"]:
                    catalog.show_table(self.table(name))

    def create_views(self, views: Mapping[str, str]) -> dict[str, DataFrame]:
        """Create or replace views in the given order and return their current contents.

        Views are stored as SQL templates that reference tables and earlier views in braces, so SQL
        queries against them reflect later commits to the underlying tables.
        """
        with _COMMIT_LOCK:
            snapshot = self._state()
            self._register({**snapshot["views"], **views})
            self._advance(snapshot, views={**snapshot["views"], **views})
            return {name: self.spark.table(name) for name in views}

    def drop_views(self) -> None:
        """Drop all views, including published ones, ahead of a breaking schema change."""
        with _COMMIT_LOCK:
            snapshot = self._state()
            if snapshot["views"] or snapshot["notes"].get("published"):
                self._advance(
                    snapshot, views={}, notes={**snapshot["notes"], "published": {}}
                )
                self._unregister(snapshot)

    def attach(self) -> None:
        """Register the stored views in this session, picking up commits from other sessions."""
        self._register(self._state()["views"])

    def folders_in_use(self) -> list[str]:
        """List the data folders referenced by the latest commit."""
        tables = self._state()["tables"].values()
        return [
            f"{self.location}/{folder}"
            for entry in tables
            for folder in entry["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted writes. Delete them only when no job is running."""
        all_folders = HadoopPath(self.spark, self.location).find(
            f"[!_]*/{'[0-9a-f]' * 32}"
        )
        return sorted(
            {f"{self.location}/{f}" for f in all_folders} - set(self.folders_in_use())
        )

    def _alias(self, table: str) -> str:
        """Return a temp view name for the table that is unique across warehouses."""
        return f"{table}_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"

    def _expose(self, table: str) -> str:
        """Register the table's committed rows as a temp view and return the view's name."""
        self.read(table).createOrReplaceTempView(self._alias(table))
        return self._alias(table)

    def _register(self, views: Mapping[str, str]) -> None:
        aliases = {table: self._expose(table) for table in self.table_names()}
        for view, sql in views.items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {sql.format(**aliases)}"
            )
            aliases[view] = view

    def _publications(self, snapshot: dict) -> Iterator[tuple[CatalogDatabase, dict]]:
        for database, published in snapshot["notes"].get("published", {}).items():
            if (catalog := CatalogDatabase(self.spark, database)).exists():
                yield catalog, published
            else:
                log.warning(
                    "This session's catalog lacks %s; its views are not updated.",
                    database,
                )

    def _unregister(self, snapshot: dict) -> None:
        for catalog, published in self._publications(snapshot):
            catalog.withdraw(**published)
        if snapshot["views"]:
            for name in (
                *reversed(snapshot["views"]),
                *map(self._alias, snapshot["tables"]),
            ):
                self.spark.catalog.dropTempView(name)

    def _state(self) -> dict:
        """Return the latest snapshot, listing the commit log only if the cached one is stale."""
        with _COMMIT_LOCK:
            if self._commits.holds(_commit_file_name(self._seen["commit_no"] + 1)):
                self._seen = json.loads(
                    self._commits.read_text(self._commits.last_name("*.json"))
                )
            return self._seen

    def _advance(self, snapshot: dict, **changes: dict) -> None:
        """Write the commit after `snapshot`, or raise `CommitConflict` if another job already has."""
        manifest = json.dumps(
            {**snapshot, **changes, "commit_no": snapshot["commit_no"] + 1}
        )
        if not self._commits.publish_text(
            _commit_file_name(snapshot["commit_no"] + 1), manifest
        ):
            raise CommitConflict(f"Another job has just committed to {self.location}.")
        self._seen = json.loads(manifest)


def _commit_file_name(commit_no: int) -> str:
    return f"{commit_no:012d}.json"


def _entries(tables: tuple[StoredTable, ...], commit_no: int) -> dict:
    return {
        table.name: {
            "schema": table.schema.jsonValue(),
            "properties": table.properties,
            "buckets": table.buckets,
            "commit_no": commit_no,
            **{option: getattr(table, option) for option in _LIST_FIELDS},
        }
        for table in tables
    }
