"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A window is a substring of `length` bytes within one document. Its anchor (minimizer) is the minimum
hash of its 32-byte substrings, so identical windows have the same anchor regardless of position.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Shuffle the remaining windows by anchor, combining consecutive windows that share an anchor into
   passages. Windows with a hot anchor are partitioned individually by their own hash. Identical
   passages are deduplicated before and after the shuffle, keeping the earliest, to avoid skew.
3. In each task, compute the BWT of small shards of passages, merge the transforms, and use common
   prefix lengths to find intervals of identical windows. All but the earliest window in an
   interval are duplicates.
4. Send the duplicate spans back to their source documents and remove them.

Hashes are used only to co-locate windows. Equality is determined by comparing their bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from orderloom.llm import bwt
from orderloom.llm.arrays import (
    to_list_array,
    sliding_uint64,
    low_bytes,
    merge_spans,
    lengths_to_offsets,
    run_start_mask,
    segment_positions,
    mix64,
)
from orderloom.llm.blocks import Blocks, read_counts
from orderloom.llm.workers import repartition_round_robin, hash_bucket

ANCHOR_BYTES = 32
NO_WINDOW = 0
# Sized so that the working arrays fit in the CPU caches.
STRIP_BYTES = 1 << 15
MERGE_BYTES = 1 << 17
SHARDS_PER_MERGE = 4
MAX_BYTES_PER_SYMBOL = 7

# Positions are offsets into a block's concatenated texts. A null passage marks a known duplicate.
_PASSAGES_SCHEMA = "route long, passage binary, block int, start long, end long"
_SPANS_SCHEMA = pa.schema({"block": pa.int32(), "start": pa.int64(), "end": pa.int64()})


def remove_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = 4 << 20, crowd: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    An occurrence is earlier if it starts in a document with a smaller `doc_id`, or at a lower
    offset in the same document. Matches are evaluated against the original input. Each output row
    has `doc_id`, `n_bytes`, the maximal `removed` spans as UTF-8 byte offsets (`start`, exclusive
    `end`), and the remaining bytes in `kept`, which may split a multibyte character. `block_bytes`
    and `crowd`, the count at which an anchor is treated as a hot key, do not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last, and ties
    on id are broken by the CRC-32 of the text, so one copy of a duplicate row's text is retained.
    Other columns are ignored, and empty input produces empty output.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    docs = docs.select("doc_id", "text")
    doc_id_ddl = f"doc_id {docs.dtypes[0][1]}"
    blocks = Blocks(docs, block_bytes)

    anchor_counts = blocks.corpus_counts(
        lambda block: _find_anchors(_ConcatenatedTexts.of(block), length).tally
    )
    extract_passages = functools.partial(_extract_candidate_passages, length, crowd)
    passages = blocks.receive(
        anchor_counts,
        extract_passages,
        f"{_PASSAGES_SCHEMA}, {doc_id_ddl}, checksum long",
    )
    passages = passages.withColumn("task", hash_bucket(blocks.count, "route"))
    spans = (
        repartition_round_robin(passages, "task", blocks.count)
        .drop("task")
        .sortWithinPartitions(
            "route", asc_nulls_last("doc_id"), "checksum", "block", "start"
        )
        .mapInArrow(
            functools.partial(_find_repeats, length), "block int, start long, end long"
        )
    )
    output_schema = f"{doc_id_ddl}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return blocks.receive(spans, _remove_spans, output_schema)


class _ConcatenatedTexts(NamedTuple):
    """A block's documents, concatenated into one byte string in corpus order."""

    ids: pa.ChunkedArray
    checksums: pa.ChunkedArray
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _ConcatenatedTexts:
        block = block.sort_by(
            [(column, "ascending") for column in ("doc_id", "checksum", "text")]
        )
        texts = block["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        return cls(block["doc_id"], block["checksum"], b"".join(texts), offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _Anchors(NamedTuple):
    """A block's anchor counts and its runs of consecutive windows that share an anchor."""

    tally: tuple[np.ndarray, np.ndarray]
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _find_anchors(texts: _ConcatenatedTexts, length: int) -> _Anchors:
    ngram_size = min(ANCHOR_BYTES, 1 << length.bit_length() - 1)
    num_ngrams = length - ngram_size + 1
    is_window_start = np.zeros(len(texts.data), bool)
    for start, end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
        is_window_start[start : max(start, end - length + 1)] = True

    packed_bytes = sliding_uint64(texts.data + bytes(length))
    chunks = [[np.empty(0, dtype) for dtype in (int, np.uint64, np.uint64, int, int)]]
    for offset in range(0, len(is_window_start), STRIP_BYTES):
        is_valid = is_window_start[offset : offset + STRIP_BYTES]
        hashes = _hash_ngrams(
            packed_bytes[offset : offset + len(is_valid) + length - 8], ngram_size
        )
        anchors = _rolling_reduce(np.minimum, hashes, num_ngrams) * is_valid
        # A substring is an anchor if it has the minimum hash in any window that contains it.
        anchor_indices = np.flatnonzero(
            hashes
            == _rolling_reduce(np.maximum, np.pad(anchors, num_ngrams - 1), num_ngrams)
        )
        starts = np.flatnonzero(run_start_mask(anchors))
        ends = np.append(starts[1:], len(anchors)) + length - 1
        chunks.append(
            [
                offset + anchor_indices,
                hashes[anchor_indices],
                anchors[starts],
                offset + starts,
                offset + ends,
            ]
        )

    positions, hashes, keys, starts, ends = map(np.concatenate, zip(*chunks))
    occurrences = hashes[np.unique(positions, return_index=True)[1]]
    has_window = keys != NO_WINDOW
    anchor_counts = np.unique(mix64(occurrences), return_counts=True)
    return _Anchors(
        anchor_counts, mix64(keys[has_window]), starts[has_window], ends[has_window]
    )


def _hash_ngrams(packed_bytes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the `ngram_size` bytes (a power of two) at each position. No hash equals `NO_WINDOW`."""
    hashes, covered = np.array(packed_bytes), 8
    while covered < ngram_size:
        hashes = mix64(hashes[:-covered]) + hashes[covered:]
        covered *= 2
    return mix64(hashes) | np.uint64(1)


def _rolling_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over `window_size` consecutive values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _extract_candidate_passages(
    length: int, crowd: int, block: pa.Table, messages: pa.Table
) -> pa.Table:
    """Return the block's distinct passages with repeated anchors, plus their duplicates' spans."""
    texts = _ConcatenatedTexts.of(block)
    anchors = _find_anchors(texts, length)
    counts = read_counts(messages)[np.searchsorted(anchors.tally[0], anchors.keys)]
    first_seen: dict[bytes, tuple[int, int, int]] = {}
    split_passages: set[bytes] = set()
    duplicate_spans = []

    def add_passage(shuffle_key: int, passage: bytes, start: int) -> None:
        span = (start, start + len(passage))
        if passage in first_seen or passage in split_passages:
            duplicate_spans.append(span)
        else:
            first_seen[passage] = (shuffle_key >> 1, *span)

    runs = (anchors.keys, anchors.starts, anchors.ends, counts)
    for key, start, end, count in zip(
        *(column[counts > 1].tolist() for column in runs)
    ):
        passage = texts.data[start:end]
        if count < crowd or passage in split_passages:
            add_passage(key, passage, start)
            continue
        for position in range(start, end - length + 1):
            window = texts.data[position : position + length]
            add_passage(xxhash.xxh3_64_intdigest(window), window, position)
        split_passages.add(passage)

    merged_duplicates = np.column_stack(
        merge_spans(*np.array(duplicate_spans, np.int64).reshape(-1, 2).T)
    )
    candidates = np.array(list(first_seen.values()), np.int64).reshape(-1, 3)
    shuffle_keys, starts, ends = np.vstack(
        [candidates, merged_duplicates[:, [0, 0, 1]]]
    ).T
    doc_indices = texts.owners(starts)
    return pa.table(
        {
            "route": shuffle_keys,
            "passage": pa.array(
                [*first_seen, *[None] * len(merged_duplicates)], pa.binary()
            ),
            "block": pa.repeat(block["block"][0], len(shuffle_keys)),
            "start": starts,
            "end": ends,
            "doc_id": texts.ids.take(doc_indices),
            "checksum": texts.checksums.take(doc_indices),
        }
    )


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from passages that are sorted by `route`, then by corpus order."""
    first_seen: dict[bytes, tuple] = {}
    buffered_bytes, prev_key = 0, None
    for batch in batches:
        is_duplicate = np.zeros(len(batch), bool)
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for row_idx, (
            shuffle_key,
            passage,
            block,
            start,
            _,
            doc_id,
            checksum,
        ) in enumerate(rows):
            if shuffle_key != prev_key and buffered_bytes >= MERGE_BYTES:
                yield _repeated_spans(first_seen, length)
                first_seen, buffered_bytes = {}, 0
            prev_key = shuffle_key
            if passage is None or passage in first_seen:
                is_duplicate[row_idx] = True
            else:
                first_seen[passage] = (doc_id is None, doc_id, checksum, block, start)
                buffered_bytes += len(passage)
        yield batch.select(_SPANS_SCHEMA.names).filter(is_duplicate).cast(_SPANS_SCHEMA)
    if first_seen:
        yield _repeated_spans(first_seen, length)


def _repeated_spans(first_seen: dict[bytes, tuple], length: int) -> pa.RecordBatch:
    passages = sorted(first_seen, key=first_seen.get)
    block_ids, source_offsets = np.array(
        [first_seen[passage][-2:] for passage in passages]
    ).T
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    window_starts = np.sort(
        _find_duplicate_windows(b"".join(passages), offsets, length)
    )
    is_run_start = run_start_mask(window_starts - np.arange(len(window_starts)))
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + length
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = source_offsets[passage_indices] - offsets[passage_indices]
    return pa.record_batch(
        [block_ids[passage_indices], starts + shift, ends + shift], schema=_SPANS_SCHEMA
    )


def _find_duplicate_windows(
    data: bytes, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of windows in the concatenated passages that duplicate an earlier window.

    Packing several bytes into one symbol reduces the number of merge passes by that factor. Each
    passage is encoded at every byte alignment so that no window is missed.
    """
    symbol_bytes = max(w for w in range(1, MAX_BYTES_PER_SYMBOL + 1) if length % w == 0)
    symbol_at = (
        low_bytes(sliding_uint64(data + bytes(1)), symbol_bytes).astype(np.int64) + 1
    )
    transforms, shard_positions = [], []
    for shard in range(min(SHARDS_PER_MERGE, len(offsets) - 1)):
        starts = (
            offsets[shard:-1:SHARDS_PER_MERGE, None] + np.arange(symbol_bytes)
        ).ravel()
        remaining = (
            np.repeat(offsets[shard + 1 :: SHARDS_PER_MERGE], symbol_bytes) - starts
        )
        starts = starts[remaining >= length]
        sizes = remaining[remaining >= length] // symbol_bytes + 1
        positions = np.repeat(starts, sizes) + symbol_bytes * segment_positions(sizes)
        symbols = symbol_at[positions]
        symbols[np.cumsum(sizes) - 1] = bwt.TERMINATOR
        transform, suffix_array = bwt.transform(symbols)
        transforms.append(transform)
        shard_positions.append(positions[suffix_array])

    merge_order, lcp = bwt.merge(transforms, length // symbol_bytes)
    positions = np.concatenate(shard_positions)[merge_order]
    is_interval_start = lcp < length // symbol_bytes
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_interval_start))
    return positions[positions != first_positions[np.cumsum(is_interval_start) - 1]]


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    texts = _ConcatenatedTexts.of(block)
    starts, ends = merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
    # Merging can join spans from adjacent documents, so split them at document boundaries.
    boundaries = np.unique(texts.offsets)
    split_points = boundaries[
        np.searchsorted(starts, boundaries) > np.searchsorted(ends, boundaries, "right")
    ]
    starts = np.sort(np.append(starts, split_points))
    ends = np.sort(np.append(ends, split_points))
    span_offsets = np.searchsorted(starts, texts.offsets)

    deduplicated_texts = []
    for doc_idx in range(len(block)):
        doc_spans = slice(span_offsets[doc_idx], span_offsets[doc_idx + 1])
        retained_ranges = zip(
            [texts.offsets[doc_idx], *ends[doc_spans]],
            [*starts[doc_spans], texts.offsets[doc_idx + 1]],
        )
        deduplicated_texts.append(
            b"".join(texts.data[start:end] for start, end in retained_ranges)
        )
    doc_starts = texts.offsets[texts.owners(starts)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": texts.ids,
            "n_bytes": np.diff(texts.offsets),
            "removed": to_list_array(span_offsets, removed_spans),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
