"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

See Holt and McMillan, "Merging of multi-string BWTs with applications", 2014. For longest common
prefixes (LCP) and skipping settled rows, see Egidi and Manzini, "Lightweight BWT and LCP merging via
the Gap algorithm", 2017. Symbols are positive integers, and each string ends in a `TERMINATOR`.
Terminators never compare equal, even to each other, so matches cannot cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, run_start_mask

TERMINATOR = 0


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and suffix array of one shard's strings by prefix doubling."""
    suffixes = _Intervals(symbols)
    prefix_length = 1
    while len(suffixes.unsettled):
        suffixes.refine(suffixes.unsettled_rows() + prefix_length)
        prefix_length *= 2
    return symbols[suffixes.order - 1], suffixes.order


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by their first `depth` symbols, without the source texts.

    Rows are numbered globally across all BWTs. Returns the merged row order and the LCP array,
    capped at `depth`. Row order within a shard is preserved; pass h only resolves the order between
    shards, among rows that still share a prefix of h symbols.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    inverse_lf = [_argsort_symbols(bwt) for bwt in bwts]
    first_column = np.concatenate(
        [bwt[mapping] for bwt, mapping in zip(bwts, inverse_lf)]
    )
    next_row = np.concatenate(
        [offset + mapping for offset, mapping in zip(offsets, inverse_lf)]
    )

    interleave = _Intervals(first_column)
    lcp = np.zeros(len(first_column), np.int32)
    for prefix_length in range(1, depth + 1):
        lcp[interleave.unsettled[~interleave.opens]] = prefix_length
        if prefix_length == depth or not len(interleave.unsettled):
            break
        interleave.refine(next_row[interleave.unsettled_rows()])
    return interleave.order, lcp


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort of `symbols`. Sorting packed (symbol, index) values is much faster."""
    index_bits = len(symbols).bit_length()
    if int(symbols.max()).bit_length() + index_bits > 63:
        return np.argsort(symbols, kind="stable")
    return (
        np.sort(symbols << index_bits | np.arange(len(symbols))) & (1 << index_bits) - 1
    )


class _Intervals:
    """Rows in `order`, partitioned into intervals by common prefix. Singleton intervals are settled.

    `unsettled` holds the remaining positions in `order`; `opens` marks those that start an interval.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = _argsort_symbols(symbols)
        self.unsettled = np.arange(len(symbols))
        self._interval = np.empty(len(symbols), np.int64)
        sorted_symbols = symbols[self.order]
        self._split(
            self.order, run_start_mask(sorted_symbols) | (sorted_symbols == TERMINATOR)
        )

    def unsettled_rows(self) -> np.ndarray:
        return self.order[self.unsettled]

    def refine(self, successors: np.ndarray) -> None:
        """Split each interval according to the intervals of its rows' `successors`."""
        rows = self.unsettled_rows()
        keys = self._interval[rows] * len(self.order) + self._interval[successors]
        # Each shard's rows already form an ascending run, so the stable sort only has to merge them.
        permutation = np.argsort(keys, kind="stable")
        self.order[self.unsettled] = rows = rows[permutation]
        self._split(rows, run_start_mask(keys[permutation]))

    def _split(self, rows: np.ndarray, is_start: np.ndarray) -> None:
        self._interval[rows] = np.maximum.accumulate(self.unsettled * is_start)
        is_unsettled = ~(is_start & np.append(is_start[1:], True))
        self.unsettled, self.opens = (
            self.unsettled[is_unsettled],
            is_start[is_unsettled],
        )
