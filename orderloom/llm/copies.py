"""Remove exact and near duplicates from a training sample.

Texts are compared by MinHash signatures of their word bigrams (Broder, "On the resemblance and
containment of documents", 1997). Unlike a small SimHash, this also matches short texts after a few
edits. Only the signatures are collected to the driver, and the sample size bounds their number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from orderloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    flatten_lists,
    hash_all,
    run_start_mask,
    mix64,
)
from orderloom.llm.workers import add_computed_columns

SKETCH_SIZE, BANDS = 64, 16
# Minimum estimated Jaccard similarity of word bigrams for two texts to count as duplicates.
MIN_SIMILARITY = 0.7


def deduplicate_sample(
    sample: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Deduplicate a `labelled_sample`, keeping the row with the smallest id in each group.

    Texts with different labels are never duplicates, since the model learns from their differences.
    """

    def compute_signatures(texts: pa.Array) -> list:
        offsets = np.arange(len(texts) + 1) * SKETCH_SIZE
        return [
            to_list_array(
                offsets, _minhash_signatures(tokenize(texts), len(texts)).ravel()
            )
        ]

    table = (
        add_computed_columns(sample, "sketch array<int>", compute_signatures)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return sample
    representatives = _find_representatives(
        flatten_lists(table["sketch"]).reshape(-1, SKETCH_SIZE),
        table["label"].to_numpy(),
    )
    representative_ids = sample.sparkSession.createDataFrame(
        table.select(["doc_id"]).take(np.unique(representatives))
    )
    return sample.join(broadcast(representative_ids), "doc_id", "semi")


def _minhash_signatures(tokens: TokenizedTexts, num_texts: int) -> np.ndarray:
    """Compute each text's minimum bigram hash under each of `SKETCH_SIZE` permutations."""
    hashes = hash_all(tokens.vocabulary)[tokens.codes]
    starts = np.flatnonzero(run_start_mask(tokens.owners))
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[starts] = 0
    bigram_hashes = mix64(previous_hashes) + hashes
    signatures = np.zeros((num_texts, SKETCH_SIZE), np.int32)
    for permutation in range(SKETCH_SIZE):
        bigram_hashes = mix64(bigram_hashes)
        signatures[tokens.owners[starts], permutation] = np.minimum.reduceat(
            bigram_hashes, starts
        ).astype(np.int32)
    return signatures


def _find_representatives(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Map each row to its group's first row, using one comparison per LSH band regardless of skew."""
    band_edges = []
    for band in np.split(signatures, BANDS, axis=1):
        keys = np.column_stack([labels, band])
        _, first_rows, bucket_ids = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        candidates = first_rows[bucket_ids.ravel()]
        matches = np.flatnonzero(
            (signatures == signatures[candidates]).mean(axis=1) >= MIN_SIMILARITY
        )
        band_edges.append(np.column_stack([candidates[matches], matches]))
    parents = np.arange(len(labels))
    edges = np.concatenate(band_edges)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return parents
