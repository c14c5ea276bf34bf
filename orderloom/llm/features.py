"""Sparse feature matrices and size-limited samples of labelled texts for model training."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from orderloom.llm.arrays import to_list_array, flatten_lists, list_lengths
from orderloom.llm.workers import add_computed_columns, encode_utf8


class SparseMatrix(NamedTuple):
    """Sparse matrix with `height` rows in coordinate (COO) format. Duplicate entries are summed."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest `doc_id` hashes.

    Pre-filters to about twice that many rows before sorting. Otherwise every task would send its
    own top `max_rows` rows.
    """
    id_hash = xxhash64("doc_id")
    fraction = min(1, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `max_rows` documents, sampled by id hash.

    Null ids and labels are dropped. Ids are deduplicated, keeping the minimum label and text.
    """
    labels = labels.select("doc_id", col(label_col).cast("int").alias("label")).dropna()
    sampled = bounded_sample(
        labels.groupBy("doc_id").agg(F.min("label").alias("label")), max_rows
    )
    texts = docs.select("doc_id", encode_utf8().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def collect_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], SparseMatrix]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the features and labels of a `labelled_sample`. The texts stay on the executors."""

    def compute_feature_columns(texts: pa.Array) -> list:
        features = extract_features(texts)
        order = np.argsort(features.rows, kind="stable")
        offsets = np.searchsorted(features.rows[order], np.arange(len(texts) + 1))
        columns = features.columns.astype(np.int32)
        values = features.values.astype(np.float32)
        return [
            to_list_array(offsets, columns[order]),
            to_list_array(offsets, values[order]),
        ]

    features_df = add_computed_columns(
        sample, "columns array<int>, values array<float>", compute_feature_columns
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    rows = np.repeat(np.arange(len(table)), list_lengths(table["columns"]))
    columns = flatten_lists(table["columns"]).astype(np.int64)
    values = flatten_lists(table["values"])
    return SparseMatrix(len(table), rows, columns, values), table["label"].to_numpy()
