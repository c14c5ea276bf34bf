"""Partition a corpus into bounded-size blocks that can look up corpus-wide counts of their keys.

N-gram and anchor tables grow with the corpus, so they cannot be broadcast, and shuffling one row
per occurrence would move many times the size of the text. Instead, each block pre-aggregates its
keys and sends one array per shard of the key range. Each shard sums the counts from all blocks and
returns the totals to them. A hot key costs its shard only one entry per block.

The texts are shuffled once, and every pass over the blocks reuses that shuffle. Block assignment
depends only on a hash of id and text, so failed tasks can be retried safely, and neither duplicate
texts nor null ids cause skew. Hashing cannot separate fully duplicated rows. If those would
overflow a block, all rows are assigned by position instead and the result is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, monotonically_increasing_id, octet_length

from orderloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    run_start_mask,
)
from orderloom.llm.workers import (
    repartition_round_robin,
    hash_bucket,
    ship_library,
    encode_utf8,
)
from orderloom.scratch import materialize

# Nearly all counts fit in one byte. Those at or above this threshold also go in `large_counts`.
LARGE_COUNT_THRESHOLD = 127
COUNTS_SCHEMA = "counts array<byte>, large_counts array<long>"
KEY_COUNTS_SCHEMA = f"shard int, keys binary, {COUNTS_SCHEMA}"
KEY_BYTES = 8
ROW_OVERHEAD_BYTES = 32

# Maps a block's rows to its distinct uint64 keys in ascending order and a count for each key.
KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class Blocks:
    """`docs` split into blocks of about `block_bytes`, with binary `text`, `checksum` and `block`."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        spark = docs.sparkSession
        ship_library(spark)
        docs = docs.withColumns(
            {"text": encode_utf8(), "checksum": crc32(encode_utf8())}
        )
        total_bytes, max_duplicate_bytes = _sizes(docs)
        self.count = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
        )
        if max_duplicate_bytes > block_bytes:
            position_bucket = hash_bucket(self.count, monotonically_increasing_id())
            bucketed_docs = materialize(docs.withColumn("block", position_bucket))
        else:
            bucketed_docs = docs.withColumn(
                "block", hash_bucket(self.count, "doc_id", "checksum")
            )
        self._rows = repartition_round_robin(bucketed_docs, "block", self.count)

    def corpus_counts(self, count_keys: KeyCounter) -> DataFrame:
        """Return messages with the corpus-wide counts of each block's keys. See `read_counts`."""
        num_shards = self.count

        def build_requests(block: pa.Table) -> pa.Table:
            requests = shard_key_counts(*count_keys(block), num_shards)
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        requests = self._rows.groupBy("block").applyInArrow(
            build_requests, f"{KEY_COUNTS_SCHEMA}, block int"
        )
        shard_groups = repartition_round_robin(requests, "shard", num_shards).groupBy(
            "shard"
        )
        return shard_groups.applyInArrow(
            _resolve_count_requests, f"block int, shard int, {COUNTS_SCHEMA}"
        )

    def receive(
        self,
        messages: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows and `messages` by `block` and apply `process_block` to each group."""
        rows_by_block = self._rows.toDF(*self._rows.columns).groupBy(col("block"))
        messages_by_block = repartition_round_robin(
            messages, "block", self.count
        ).groupBy(col("block"))
        return rows_by_block.cogroup(messages_by_block).applyInArrow(
            process_block, schema
        )


def shard_key_counts(keys: np.ndarray, counts: np.ndarray, num_shards: int) -> pa.Table:
    """Encode ascending keys and their counts as one `KEY_COUNTS_SCHEMA` row per non-empty shard."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "keys": _to_byte_planes(offsets, keys),
            **_pack_counts(offsets, counts),
        }
    )


def read_keys(rows: pa.Table) -> np.ndarray:
    """Decode the keys of all `KEY_COUNTS_SCHEMA` rows into a single array."""
    chunks = rows["keys"].to_pylist()
    planes = np.frombuffer(b"".join(chunks), np.uint8)
    offsets = lengths_to_offsets([len(chunk) // KEY_BYTES for chunk in chunks])
    return (
        np.column_stack([planes[indices] for indices in _byte_plane_indices(offsets)])
        .view("<u8")
        .ravel()
    )


def read_counts(messages: pa.Table) -> np.ndarray:
    """Return the corpus-wide counts of a block's keys, in the order its `KeyCounter` gave them."""
    return unpack_counts(messages.sort_by("shard"))


def unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decode the `COUNTS_SCHEMA` columns of all rows into a single array."""
    counts = flatten_lists(rows["counts"]).astype(np.int64)
    counts[counts == LARGE_COUNT_THRESHOLD] = flatten_lists(rows["large_counts"])
    return counts


def _sizes(docs: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all rows and the maximum bytes added by duplicates of one row."""
    row_bytes = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    group_sizes = docs.groupBy("doc_id", "checksum").agg(
        F.sum(row_bytes).alias("size"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
    )
    total_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("size"), F.max("repeats")
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _to_byte_planes(offsets: np.ndarray, keys: np.ndarray) -> pa.Array:
    """Encode each row's keys as byte planes: all first bytes, then all second bytes, and so on.

    The high bytes of sorted keys then form long runs, which compress well in the shuffle.
    """
    key_bytes = keys.astype("<u8").view(np.uint8)
    planes = np.empty_like(key_bytes)
    for plane, indices in enumerate(_byte_plane_indices(offsets)):
        planes[indices] = key_bytes[plane::KEY_BYTES]
    buffers = [
        None,
        pa.py_buffer((KEY_BYTES * offsets).astype(np.int32)),
        pa.py_buffer(planes),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each byte plane, the index of every key's byte in the `_to_byte_planes` layout."""
    sizes = np.diff(offsets)
    base_indices = np.arange(offsets[-1]) + (KEY_BYTES - 1) * np.repeat(
        offsets[:-1], sizes
    )
    stride = np.repeat(sizes, sizes)
    return (base_indices + plane * stride for plane in range(KEY_BYTES))


def _pack_counts(offsets: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= LARGE_COUNT_THRESHOLD)
    return {
        "counts": to_list_array(
            offsets, np.minimum(counts, LARGE_COUNT_THRESHOLD).astype(np.int8)
        ),
        "large_counts": to_list_array(
            np.searchsorted(large_indices, offsets), counts[large_indices]
        ),
    }


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    keys = read_keys(requests)
    order = np.argsort(keys, kind="stable")
    is_run_start = run_start_mask(keys[order])
    sums = np.add.reduceat(unpack_counts(requests)[order], np.flatnonzero(is_run_start))
    totals = np.empty(len(keys), np.int64)
    totals[order] = sums[np.cumsum(is_run_start) - 1]
    counts = _pack_counts(lengths_to_offsets(list_lengths(requests["counts"])), totals)
    return pa.table({"block": requests["block"], "shard": requests["shard"], **counts})
