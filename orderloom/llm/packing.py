"""Bin packing of documents into fixed-capacity training sequences, splitting only oversized ones.

A sequence can hold at most two pieces longer than a third of its capacity, so these large pieces
are paired by greedy matching. The remaining pieces are then packed using best-fit decreasing.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from orderloom.llm.arrays import lengths_to_offsets, segment_positions
from orderloom.llm.encoding import ID_BYTES, ids_to_bytes, shared_encoder
from orderloom.llm.workers import (
    iter_chunks,
    repartition_round_robin,
    hash_bucket,
    ship_library,
    temp_column_name,
    encode_utf8,
)
from orderloom.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Each output row has `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length`, and `ids` as little-endian unsigned 32-bit integers. `tokenizer_path` is read on the
    driver. A null or empty text yields only `eos_id`, and long texts are not truncated. Duplicate
    rows and null ids produce their own pieces. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = ids_to_bytes([eos_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"]):
                encoded = [ids + eos_bytes for ids in encoder.encode(texts)]
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)), encoded, capacity
                )
                row_offset += len(texts)

    docs = docs.select("doc_id", encode_utf8().alias("text"))
    schema = (
        f"doc_id {docs.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return docs.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_size: int = 200_000
) -> DataFrame:
    """Pack `pieces` contiguously into sequences, adding or replacing `sequence_id` and `offset`.

    Packing uses only `length`. Pieces are hash-partitioned into shards of about `shard_size` rows,
    which share the corpus's length distribution and are packed independently. Every row is
    assigned, including duplicates; ties between pieces of equal length are broken arbitrarily. A
    piece whose length is null, negative or above `capacity` gets nulls in both columns.
    """
    ship_library(pieces.sparkSession)
    row_id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    num_shards = max(1, math.ceil(pieces.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), (row_id_col, "ascending")])
        bins, offsets = pack_lengths(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                row_id_col: shard[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    valid_pieces = pieces.filter(col("length").between(0, capacity))
    lengths = valid_pieces.select(
        row_id_col, "length", hash_bucket(num_shards, row_id_col).alias("shard")
    )
    shard_groups = repartition_round_robin(lengths, "shard", num_shards).groupBy(
        "shard"
    )
    assignments = shard_groups.applyInArrow(
        pack_shard, f"{row_id_col} long, sequence_id long, offset long"
    )
    return pieces.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of the pieces in each `sequence_id`, ordered by offset.

    Pieces that `pack_pieces` left unassigned are dropped.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(concatenated.alias("ids"))
    )


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset within it. `lengths` must be in descending order."""
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    num_large = sum(3 * length > capacity for length in lengths)
    unmatched = _BestFitIndex()
    open_bins = _BestFitIndex()
    for item in reversed(range(num_large)):
        unmatched.add(lengths[item], item)
    while (item := unmatched.take_at_most(capacity)) is not None:
        bin_id = assign_to_bin(item, None)
        if (
            paired_item := unmatched.take_at_most(capacity - bin_loads[bin_id])
        ) is not None:
            assign_to_bin(paired_item, bin_id)
        open_bins.add(capacity - bin_loads[bin_id], bin_id)
    for item in range(num_large, len(lengths)):
        bin_id = assign_to_bin(item, open_bins.take_at_least(lengths[item]))
        open_bins.add(capacity - bin_loads[bin_id], bin_id)
    return bins, offsets


class _BestFitIndex:
    """Index of ids by size that supports popping the entry closest to a size limit."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._numbers: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, entry_id: int) -> None:
        if not self._numbers[size]:
            bisect.insort(self._sizes, size)
        self._numbers[size].append(entry_id)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect.bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect.bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        entry_ids = self._numbers[self._sizes[index]]
        if len(entry_ids) == 1:
            del self._sizes[index]
        return entry_ids.pop()


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], capacity: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in encoded]) // ID_BYTES
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(encoded)), piece_counts)
    piece_idx = segment_positions(piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    offsets = (ID_BYTES * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(encoded))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
