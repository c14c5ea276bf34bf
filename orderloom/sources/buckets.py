"""Bucketed Parquet folders, which Spark can join on the bucket key without a shuffle.

Spark only supports bucketing for catalog tables, so a temporary external table is registered while
a folder is written or resolved. Dropping it affects neither the files nor the DataFrame.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.files import HadoopPath


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write a new folder with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=HadoopPath(df.sparkSession, path).absolute()
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by `write_bucketed` with the same key and number of buckets."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"{bucketing_sql(key, num_buckets)} LOCATION :path",
            args={"path": HadoopPath(spark, path).absolute()},
        )
        return spark.table(name)


def bucketing_sql(key: Sequence[str], num_buckets: int) -> str:
    """Return the CLUSTERED BY clause for CREATE TABLE, or an empty string if unbucketed."""
    return (
        f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
        if num_buckets
        else ""
    )


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"orderloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
