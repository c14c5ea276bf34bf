"""Benchmark contamination detection using Wu-Manber multi-pattern matching (1994).

Texts are normalised to words delimited by single spaces, so each benchmark n-gram is a plain byte
string. A cursor hashes the current block of bytes and advances by the shift table entry. On a zero
shift, the block hash selects a bucket of patterns, a prefix hash narrows it, and a direct
comparison verifies each match. Buckets are sorted, so boilerplate shared by thousands of items
costs only a few comparisons. Documents are never shuffled.
"""

from __future__ import annotations

import bisect
import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    lit,
    octet_length,
    struct,
)

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64,
    low_bytes,
    merge_spans,
    run_start_mask,
    segment_positions,
)
from orderloom.llm.workers import (
    add_computed_columns,
    hash_bucket,
    temp_column_name,
    encode_utf8,
)
from orderloom.scratch import ScratchSpace

SPACE, BORDER = b" \n"
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()
# (pattern prefix length, block size) in bytes. Each pattern goes in the first class it is long
# enough for, so that a few short items do not reduce the shift distance for all the others.
LENGTH_CLASSES = ((32, 8), (16, 6), (8, 4), (3, 3))
LANE_BYTES = 1024
CONTAMINATION_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    portion_bytes: int = 32 << 20,
) -> DataFrame:
    """Find benchmark matches in `docs` and add or replace `n_words`, `hit_words` and `item_ids`.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A pattern
    is `window` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole item if
    it is shorter. `hit_words` holds the zero-based indices of the words covered by any match;
    `item_ids` holds the ids of the matched items as sorted strings.

    The benchmark is sized first and broadcast in chunks of about `portion_bytes`, with one pass
    over the documents per chunk. Null texts have no words, and long texts are not truncated. All
    rows are preserved, including duplicates. Items with the same id count as one; items with a
    null id contribute to `hit_words` but not `item_ids`. An empty benchmark matches nothing, and
    empty input produces empty output.
    """
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + lit(16))).first()[0] or 1
    num_chunks = math.ceil(total_bytes / portion_bytes)

    def match_chunk(df: DataFrame, chunk_id: int) -> DataFrame:
        chunk = items.filter(
            hash_bucket(num_chunks, "item_id", "text") == chunk_id
        ).toArrow()
        patterns = docs.sparkSession.sparkContext.broadcast(_Patterns(chunk, window))
        return add_computed_columns(
            df, CONTAMINATION_SCHEMA, functools.partial(_find_matches, patterns)
        )

    result = match_chunk(docs, 0)
    prev_col = temp_column_name()
    array_cols = ("hit_words", "item_ids")
    scratch = ScratchSpace(docs.sparkSession)
    for chunk_id in range(1, num_chunks):
        # Delete each pass's intermediate copy of the documents as soon as the next is written.
        with scratch:
            scratch = ScratchSpace(docs.sparkSession)
            result = scratch.store(result)
        result = match_chunk(result.withColumn(prev_col, struct(*array_cols)), chunk_id)
        merged_cols = {
            c: array_sort(array_union(c, col(prev_col)[c])) for c in array_cols
        }
        result = result.withColumns(merged_cols).drop(prev_col)
    return result


class _NormalizedTexts:
    """Texts concatenated into one buffer of single-spaced words, with a delimiter after each text."""

    def __init__(self, texts: list[bytes]):
        joined = b"".join(
            b" %b \n" % text.translate(NORMALIZATION_TABLE) for text in texts
        )
        chars = np.frombuffer(joined + b" ", np.uint8)
        non_space = chars != SPACE
        chars = chars[non_space | np.append(True, non_space[:-1])]
        spaces = np.flatnonzero(chars == SPACE)
        is_word = chars[spaces[:-1] + 1] != BORDER
        self.data = chars.tobytes()
        # Offsets of the spaces around each word, and the index of each text's first word.
        self.before = spaces[:-1][is_word]
        self.after = spaces[1:][is_word]
        self.first_word = np.append(0, np.flatnonzero(~is_word) - np.arange(len(texts)))


class _Patterns:
    """Index of benchmark n-grams, stored as spans of normalised text with a space at each end.

    Patterns are sorted by table, bucket and content, so duplicates are adjacent. `item` maps each
    pattern to its index in the sorted `item_ids`, or to -1 for a null id.
    """

    def __init__(self, items: pa.Table, window: int):
        text = _NormalizedTexts(items["text"].to_pylist())
        word_counts = np.diff(text.first_word)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        item_rows = np.repeat(np.arange(len(items)), window_counts)
        start_words = text.first_word[item_rows] + segment_positions(window_counts)
        self.data = text.data
        self.window = window
        self.starts = text.before[start_words]
        self.ends = (
            text.after[start_words + np.minimum(word_counts, window)[item_rows] - 1] + 1
        )

        self._tables, byte_windows, order = (
            {},
            sliding_uint64(self.data),
            start_words[:0],
        )
        unassigned = np.ones(len(start_words), bool)
        for span, block in LENGTH_CLASSES:
            members = np.flatnonzero(unassigned & (self.ends - self.starts >= span))
            unassigned[members] = False
            if len(members):
                tables = self._tables[len(order)] = _MatchTables(
                    len(members), span, block
                )
                members = members[tables.enter(byte_windows, self.starts[members])]
                for bucket in tables.shared_buckets():
                    members[bucket] = sorted(
                        members[bucket].tolist(), key=self._spelling
                    )
                order = np.append(order, members)

        ids = items["item_id"].to_pylist()
        self.item_ids = sorted(set(ids) - {None})
        id_to_index = {item_id: index for index, item_id in enumerate(self.item_ids)}
        self.item = np.array(
            [id_to_index.get(item_id, -1) for item_id in ids], np.int32
        )[item_rows[order]]
        self.starts, self.ends = self.starts[order], self.ends[order]

    def occurrences(self, text: _NormalizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (offset, low, high) per match, where [low, high) is a range of identical patterns."""
        byte_windows = sliding_uint64(text.data)
        for base_index, tables in self._tables.items() if len(text.after) else ():
            offsets, lows, highs = tables.candidates(byte_windows)
            last_word = np.searchsorted(text.before, offsets) + self.window - 1
            window_ends = text.after.take(last_word, mode="clip") + 1
            candidates = (offsets, window_ends, base_index + lows, base_index + highs)
            for offset, end, low, high in zip(
                *(column.tolist() for column in candidates)
            ):
                for pattern_range in self._confirmed(text.data[offset:end], low, high):
                    yield offset, *pattern_range

    def listed(self, pattern_slices: list[slice]) -> list[str]:
        """Return the sorted ids of the items that contain any of the given patterns."""
        indices = np.unique(np.concatenate([self.item[s] for s in pattern_slices]))
        return [self.item_ids[index] for index in indices[indices >= 0].tolist()]

    def _confirmed(
        self, query: bytes, low: int, high: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the bucket's ranges of identical patterns that prefix `query`, longest first."""
        indices = range(high)
        while (
            end := bisect.bisect_right(indices, query, low, high, key=self._spelling)
        ) > low:
            closest = self._spelling(end - 1)
            high = bisect.bisect_left(
                indices, closest, low, end - 1, key=self._spelling
            )
            if query.startswith(closest):
                yield high, end
            elif high > low:
                query = os.path.commonprefix([query, closest])

    def _spelling(self, pattern_id: int) -> bytes:
        return self.data[self.starts[pattern_id] : self.ends[pattern_id]]


class _MatchTables:
    """Wu-Manber shift table and hash buckets over the first `span` bytes of each pattern."""

    def __init__(self, num_patterns: int, span: int, block: int):
        self.span = span
        self.block = block
        self.last_block = span - block
        self.bits = min(25, max(16, (8 * span * num_patterns).bit_length()))
        self.shifts = np.full(1 << self.bits, self.last_block + 1, np.uint8)
        self.keys = np.empty(0, np.int64)

    def enter(self, byte_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index the patterns at `starts` and return the indices that sort them by bucket."""
        for offset in range(self.last_block + 1):
            self.shifts[self._block_hash(byte_windows, starts + offset)] = (
                self.last_block - offset
            )
        keys = self._bucket_key(byte_windows, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        return order

    def shared_buckets(self) -> Iterator[slice]:
        """Return a slice for each bucket that holds more than one pattern."""
        bounds = np.append(np.flatnonzero(run_start_mask(self.keys)), len(self.keys))
        shared = np.flatnonzero(np.diff(bounds) > 1)
        return map(slice, bounds[shared].tolist(), bounds[shared + 1].tolist())

    def _block_hash(self, byte_windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hashes = low_bytes(
            byte_windows[offsets], self.block
        ) * GOLDEN_RATIO_64 >> np.uint64(64 - self.bits)
        return hashes.view(np.int64)

    def _bucket_key(self, byte_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine each span's last-block hash (high bits) with its prefix hash (low bits)."""
        prefix = low_bytes(
            byte_windows[starts], min(8, self.span)
        ) * GOLDEN_RATIO_64 >> np.uint64(32)
        return self._block_hash(
            byte_windows, starts + self.last_block
        ) << 32 | prefix.view(np.int64)

    def candidates(self, byte_windows: np.ndarray) -> np.ndarray:
        """Return candidate match offsets and their bucket bounds, using one cursor per text lane."""
        num_offsets = len(byte_windows) - self.span + 1
        cursors = np.arange(0, num_offsets, LANE_BYTES)
        limits = np.minimum(cursors + LANE_BYTES, num_offsets)
        zero_shift_offsets = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hash(byte_windows, cursors + self.last_block)
            ]
            zero_shift_offsets.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]

        offsets = np.concatenate(zero_shift_offsets)
        keys = self._bucket_key(byte_windows, offsets)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        return np.stack([offsets, low, high])[:, low < high]


def _find_matches(shared: Broadcast, texts: pa.Array) -> list:
    patterns = shared.value
    text = _NormalizedTexts(texts.to_pylist())
    offsets, lows, highs = (
        np.fromiter(patterns.occurrences(text), (np.int64, 3)).reshape(-1, 3).T
    )
    start_words = np.searchsorted(text.before, offsets)
    end_words = np.searchsorted(
        text.after, offsets + patterns.ends[lows] - patterns.starts[lows]
    )
    starts, ends = merge_spans(start_words, end_words)
    hits = np.repeat(starts, ends - starts) + segment_positions(ends - starts)
    hit_offsets = np.searchsorted(hits, text.first_word)
    hits -= np.repeat(text.first_word[:-1], np.diff(hit_offsets))

    matches_by_doc = [[] for _ in range(len(texts))]
    doc_indices = np.searchsorted(text.first_word, start_words, "right") - 1
    for doc_index, low, high in set(
        zip(doc_indices.tolist(), lows.tolist(), highs.tolist())
    ):
        matches_by_doc[doc_index].append(slice(low, high))
    item_ids = [
        patterns.listed(matches) if matches else [] for matches in matches_by_doc
    ]
    return [np.diff(text.first_word), to_list_array(hit_offsets, hits), item_ids]
