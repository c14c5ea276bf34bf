"""NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def low_bytes(values: np.ndarray, num_bytes: int) -> np.ndarray:
    """Keep the lowest `num_bytes` bytes of each value, i.e. the start of a `sliding_uint64` window."""
    return values & np.uint64((1 << 8 * num_bytes) - 1)


def hash_all(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(texts: pa.Array) -> pa.Array:
    """Reinterpret binary texts as strings without UTF-8 validation."""
    return texts.cast(pa.binary()).view(pa.string())


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


class TokenizedTexts(NamedTuple):
    """Tokens of a batch of texts, in order: `codes` index `vocabulary` and `owners` index the texts."""

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: list[bytes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split binary texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(to_string_array(texts))
    encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list_lengths(token_lists)
    )
    is_nonempty = codes != encoded.dictionary.index(b"").as_py()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(codes[is_nonempty], text_indices[is_nonempty], vocabulary)
