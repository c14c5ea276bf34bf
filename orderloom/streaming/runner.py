"""Write file streams to the warehouse with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from orderloom.scratch import ScratchSpace
from orderloom.sources.deliveries import raw_path
from orderloom.sources.files import HadoopPath
from orderloom.sources.update import WarehouseTransaction
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import Table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger settings for a stream.

    Each micro-batch is limited by `max_files` if set, otherwise by `max_bytes`. With an
    `interval` such as "5 minutes", the job keeps polling until it is stopped.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        if self.max_files:
            return spark.readStream.option("maxFilesPerTrigger", self.max_files)
        return spark.readStream.option("maxBytesPerTrigger", self.max_bytes)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a Parquet folder or a single Parquet file as a stream."""
        if HadoopPath(spark, path).is_file():
            # The file source accepts a directory or a glob pattern, but not a plain file path.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        return self.reader(spark).schema(schema).parquet(path)

    def read_deliveries(
        self, spark: SparkSession, folder: str, table: Table
    ) -> DataFrame:
        return self.read(spark, raw_path(folder, table), table.delivery_ddl)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval:
            return writer.trigger(processingTime=self.interval).start()
        return writer.trigger(availableNow=True).start()


def start_stream(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    trigger_config: Pace,
    process_batch: Callable[[WarehouseTransaction, DataFrame], object],
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and commits its writes.

    The epoch ID is stored in the same commit, so a micro-batch that Spark replays after a crash is
    detected and skipped. The warehouse also stores the checkpoint location, so resetting it makes
    the stream start from the beginning.
    """
    progress_key = f"stream/{job_name}"
    if warehouse.note(progress_key) is None:
        initial_progress = {
            "checkpoint": f"_streams/{job_name}-{uuid.uuid4().hex}",
            "epoch": -1,
        }
        warehouse.commit(notes={progress_key: initial_progress})

    def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
        progress = warehouse.note(progress_key)
        if epoch_id <= progress["epoch"]:
            # A replayed batch must still be evaluated so that stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchSpace(warehouse.spark) as scratch:
            txn = WarehouseTransaction(warehouse, scratch)
            process_batch(txn, batch_df)
            warehouse.commit(
                *txn.written, notes={progress_key: {**progress, "epoch": epoch_id}}
            )

    checkpoint = f"{warehouse.location}/{warehouse.note(progress_key)['checkpoint']}"
    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return trigger_config.start(writer.option("checkpointLocation", checkpoint))
