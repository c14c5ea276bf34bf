"""Helpers for running NumPy code over texts on the executors, in chunks of bounded byte size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.scratch import get_scratch_root
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import HadoopPath

CHUNK_BYTES = 4 << 20

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = HadoopPath(
        spark, f"{get_scratch_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    stream = zip_path.file_system.create(zip_path.path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(zip_path.absolute())
    _contexts_with_library.add(context)


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Spread groups evenly over partitions, round-robin by the zero-based int id in `group_col`.

    Groups are sized to fit in memory. The session configuration caps the number of partitions.
    """
    spark = df.sparkSession
    max_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartitionById(min(num_groups, max_partitions), group_col)


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash `columns` to an evenly distributed bucket id in [0, `num_buckets`)."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. A larger text gets its own slice.

    Unused Arrow memory is released after the last slice; otherwise each reused worker would retain
    its peak allocation.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield texts[start:stop]
        start = stop
    pa.default_memory_pool().release_unused()


def add_computed_columns(
    docs: DataFrame, schema_ddl: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in `schema_ddl` to `docs` without a shuffle, replacing same-named columns.

    `compute` takes a chunk of texts as bytes, with nulls as empty, and returns one column per field.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(c, field.type)
            for c, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(compute(chunk)) for chunk in iter_chunks(texts)]
        )

    # Mark the UDF nondeterministic, or the optimizer would copy it into each filter on its result.
    result_col = temp_column_name()
    docs = docs.withColumn(result_col, compute_udf.asNondeterministic()(encode_utf8()))
    return docs.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
