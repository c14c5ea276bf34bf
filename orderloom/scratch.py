"""Intermediate results, written as Parquet under the shared folder named by `spark.checkpoint.dir`.

A written table cuts the lineage, outlives lost executors and tells the optimizer its real size.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import HadoopPath

# Stack of the scratch paths allocated in each open `temporary_results` block.
_active_scopes: list[list[str]] = []


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="orderloom-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    if _active_scopes:
        _active_scopes[-1].append(path)
    return path


class ScratchSpace:
    """A new folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def store(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` to Parquet and read it back, so it is computed only once."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        _remove_scratch_folder(self.spark, self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Return `df` backed by scratch files. See `temporary_results` for cleanup."""
    return ScratchSpace(df.sparkSession).store(df)


@contextlib.contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this process created while the block was open.

    A job's result may depend on these files, so it must be written or shown inside the block.
    """
    _active_scopes.append([])
    try:
        yield
    finally:
        for path in _active_scopes.pop():
            _remove_scratch_folder(spark, path)


def _remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only called with paths from `new_scratch_path` in this run."""
    hadoop_path = HadoopPath(spark, path)
    hadoop_path.file_system.delete(hadoop_path.path, True)
