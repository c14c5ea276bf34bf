"""A merge-on-read table stored as a list of immutable Parquet folders."""

from __future__ import annotations

import dataclasses
import functools
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from orderloom.operators.joins import null_safe_filter_join
from orderloom.session import create_small_df
from orderloom.sources.buckets import read_bucketed, write_bucketed
from orderloom.sources.files import HadoopPath

MAX_FOLDERS = 8
TOMBSTONE_COLUMN = "_deleted"

# Data folders written by this process.
_own_folders: set[str] = set()


def remove_current_run_folders(
    spark: SparkSession, unused: Collection[str]
) -> list[str]:
    """Delete the `unused` folders written by the current run, and return the rest."""
    for folder in [path for path in _own_folders.copy() if path in unused]:
        hadoop_path = HadoopPath(spark, folder)
        hadoop_path.file_system.delete(hadoop_path.path, True)
    return [folder for folder in unused if folder not in _own_folders]


@dataclass(frozen=True)
class StoredTable:
    """An immutable version of a table.

    Each write adds a folder and returns a new version, which is invisible to readers until
    `Warehouse.commit`. Write cost therefore scales with the change rather than the table size. If
    the table has a `key`, the latest folder containing a key provides its row. `bookkeeping` lists
    internal columns used only by the writer. `commit_no` is the commit this version is based on.

    If `buckets` is set, every folder is bucketed by the key, which must be non-null. Reads then
    shuffle only the later changes, and `look_up` shuffles only its input. A table that is always
    queried for whole groups of keys lists their shared columns in `group_by`, and is bucketed by
    those instead.
    """

    spark: SparkSession
    location: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    group_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    buckets: int = 0
    bookkeeping: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict)
    folders: tuple[str, ...] = ()
    commit_no: int | None = None

    def read(self) -> DataFrame:
        """Read this version, excluding the `bookkeeping` columns."""
        df = self.read_whole()
        return df.drop(*self.bookkeeping) if self.bookkeeping else df

    def read_whole(self) -> DataFrame:
        """Read this version, including the `bookkeeping` columns."""
        if not self.folders:
            return create_small_df(self.spark, [], self.schema)
        if len(self.folders) == 1:
            return self._scan(self.folders[0], self.schema)
        return self._living(self._merge(self.folders))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return rows for the given keys or groups. The table isn't shuffled if `keys` is small."""
        if not self.folders:
            return self.read()
        join_key = self.group_by or self.key
        versions_df = self._match(self._writes(self.folders), keys, join_key, "semi")
        return self._living(self._newest(versions_df))

    def look_up(self, rows: DataFrame, value_expr: str, alias: str) -> DataFrame:
        """Left join `rows` to this table, adding SQL `value_expr` as `alias` (null if unmatched)."""
        if not self.buckets or len(self.folders) < 2:
            lookup_df = self.read_whole().selectExpr(
                *self.key, f"{value_expr} AS {alias}"
            )
            return rows.join(lookup_df, list(self.key), "left")
        # All folders have the same bucketing, so these joins share one shuffle of `rows`.
        match_columns = [f"_found_{n}" for n in range(len(self.folders))]
        for folder, name in zip(reversed(self.folders), match_columns, strict=True):
            value_struct = struct(
                expr(f"if({TOMBSTONE_COLUMN}, NULL, {value_expr}) AS value")
            ).alias(name)
            lookup_df = self._writes((folder,)).select(*self.key, value_struct)
            rows = rows.join(lookup_df, list(self.key), "left")
        return rows.withColumn(alias, coalesce(*match_columns)["value"]).drop(
            *match_columns
        )

    def last_written(self) -> DataFrame:
        """Return the rows inserted or updated by the latest write."""
        return self._living(self._merge(self.folders[-1:]))

    def replace(self, rows: DataFrame) -> StoredTable:
        """Overwrite the table's contents with `rows`."""
        return self._with_folder((), rows)

    def append(self, rows: DataFrame) -> StoredTable:
        """Append rows to a table without a key, rebalancing to avoid many small files."""
        return self._with_folder(self._compacted().folders, rows.hint("rebalance"))

    def upsert(self, rows: DataFrame, delete: Column | None = None) -> StoredTable:
        """Upsert `rows`, which must have unique keys, and delete those matching `delete`."""
        if delete is not None:
            rows = rows.withColumn(TOMBSTONE_COLUMN, delete)
            if not self.folders:
                rows = self._living(rows)
        return self._with_folder(self._compacted().folders, rows)

    def with_properties(self, **properties) -> StoredTable:
        return dataclasses.replace(self, properties={**self.properties, **properties})

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        path = f"{self.location}/{folder}"
        if self.buckets:
            return read_bucketed(
                self.spark, path, schema, self.group_by or self.key, self.buckets
            )
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*schema.names) if self.partition_by else df

    def _match(
        self, rows: DataFrame, keys: DataFrame, on: tuple[str, ...], how: str
    ) -> DataFrame:
        if self.buckets:
            # Spark uses bucketing for plain equi-joins, but not for null-safe joins.
            return rows.join(keys, list(on), how).select(*rows.columns)
        return null_safe_filter_join(rows, keys, on, how)

    def _living(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
            if self.key
            else rows
        )

    def _writes(self, folders: tuple[str, ...]) -> DataFrame:
        """Union the folders' rows, including a `_write` sequence number and the tombstone flag."""
        schema = StructType(
            [*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        scans = (self._scan(folder, schema) for folder in folders)
        numbered_dfs = (df.withColumn("_write", lit(n)) for n, df in enumerate(scans))
        return functools.reduce(DataFrame.union, numbered_dfs)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in self.schema.names if name not in self.key),
            TOMBSTONE_COLUMN,
        )
        latest_df = versions_df.groupBy(*self.key).agg(
            max_by(values, "_write").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")

    def _merge(self, folders: tuple[str, ...]) -> DataFrame:
        """Merge consecutive folders. The first and largest is only filtered, not aggregated."""
        if not self.key:
            return functools.reduce(
                DataFrame.union, (self._scan(f, self.schema) for f in folders)
            )
        base_df = self._writes(folders[:1]).drop("_write")
        if len(folders) == 1:
            return base_df
        changes_df = self._writes(folders[1:])
        return self._match(base_df, changes_df, self.key, "anti").unionByName(
            self._newest(changes_df)
        )

    def _compacted(self) -> StoredTable:
        """Compact the latest folders into one when `MAX_FOLDERS` is reached.

        Compaction stops before an older folder that is more than twice their combined size.
        """
        if len(self.folders) < MAX_FOLDERS:
            return self
        sizes = [
            HadoopPath(self.spark, f"{self.location}/{f}").size() for f in self.folders
        ]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        df = self._merge(self.folders[start:])
        return self._with_folder(
            self.folders[:start], df if start else self._living(df)
        )

    def _with_folder(self, kept: tuple[str, ...], rows: DataFrame) -> StoredTable:
        actual_types = {
            column.name: column.dataType.simpleString() for column in rows.schema
        }
        mismatched = [
            c.name
            for c in self.schema
            if actual_types.get(c.name) != c.dataType.simpleString()
        ]
        if mismatched:
            raise ValueError(
                f"Rows for {self.name} lack these columns or their types: {mismatched}"
            )
        folder = f"{self.name}/{uuid.uuid4().hex}"
        path = f"{self.location}/{folder}"
        _own_folders.add(path)
        if self.buckets:
            write_bucketed(rows, path, self.group_by or self.key, self.buckets)
        elif self.partition_by:
            rebalanced_df = rows.hint("rebalance", *self.partition_by)
            rebalanced_df.write.parquet(path, partitionBy=list(self.partition_by))
        else:
            rows.write.parquet(path)
        return dataclasses.replace(self, folders=(*kept, folder))
