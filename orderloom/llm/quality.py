"""Document quality scoring with ordinal regression on hashed text features.

The model is fitted on a bounded sample of rated documents and has a fixed size, so scoring is one
pass over the corpus without a shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import hash_all, split_words
from orderloom.llm.features import SparseMatrix, collect_features, labelled_sample
from orderloom.llm.ordinal import OrdinalModel, fit_ordinal
from orderloom.llm.workers import add_computed_columns

WORD_CELLS = 1 << 17
SHAPE_CELLS = 1 << 12
LENGTH_CELLS = 32
REPEAT_CELLS = 2
# Pseudocount added to each text to dampen the features of short texts. It has its own bucket.
SMOOTHING_WORDS = 20
FEATURE_GROUP_SIZES = (WORD_CELLS, SHAPE_CELLS, LENGTH_CELLS, REPEAT_CELLS, 1)
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


def fit_quality(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 8000, penalty: float = 0.1
) -> OrdinalModel | None:
    """Fit a model on at most `max_rows` documents that have an integer `grade` in `ratings`.

    Ratings with a null `doc_id` or grade are ignored. If an id has several ratings, the lowest is
    used. Returns None if there are no rated documents to train on.
    """
    sample = labelled_sample(docs, ratings, "grade", max_rows)
    features, grades = collect_features(sample, text_features)
    return (
        fit_ordinal(features, grades, sum(FEATURE_GROUP_SIZES), penalty)
        if len(grades)
        else None
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel | None, min_grade: int
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` to `docs`.

    `keep` is true if that probability is at least 0.5. Existing columns with these three names are
    overwritten; all rows and other columns are preserved. Null, empty and blank texts all get the
    same grade, and long texts are not truncated. If `model` is None, every document gets
    `min_grade` and is kept.
    """
    model = model or OrdinalModel(
        np.array([min_grade]), np.zeros(sum(FEATURE_GROUP_SIZES)), np.empty(0)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.Array) -> list:
        grade_probs = broadcast_model.value.chances(text_features(texts))
        tail_probs = broadcast_model.value.tail(grade_probs, min_grade)
        return [
            grade_probs @ broadcast_model.value.grades,
            tail_probs,
            tail_probs >= 0.5,
        ]

    return add_computed_columns(
        docs,
        "expected_grade double, tail_probability double, keep boolean",
        grade_batch,
    )


def text_features(texts: pa.Array) -> SparseMatrix:
    """Return the square root of each text's relative word frequency per feature bucket.

    Each word counts towards four buckets: its spelling, its shape (case and punctuation), its
    length, and whether it repeats the previous word.
    """
    word_ids, doc_indices, vocabulary = split_words(texts)
    shapes = [
        b"%d%d" % (word.istitle(), word.isupper())
        + word.translate(DIGITS_AS_ZERO, LETTERS)
        for word in vocabulary
    ]
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    is_repeat = np.zeros(len(word_ids), np.int64)
    is_repeat[1:] = (word_ids[1:] == word_ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    feature_groups = (
        (hash_all(vocabulary).view(np.int64) % WORD_CELLS)[word_ids],
        (hash_all(shapes).view(np.int64) % SHAPE_CELLS)[word_ids],
        np.minimum(lengths, LENGTH_CELLS - 1)[word_ids],
        is_repeat,
    )
    group_offsets = np.cumsum([0, *FEATURE_GROUP_SIZES])
    num_features = sum(FEATURE_GROUP_SIZES)
    row_offsets = doc_indices.astype(np.int64) * num_features
    bucket_counts = [
        np.unique(row_offsets + group_offset + buckets, return_counts=True)
        for group_offset, buckets in zip(group_offsets, feature_groups)
    ]
    pseudocounts = np.arange(1, len(texts) + 1) * num_features - 1, np.full(
        len(texts), SMOOTHING_WORDS
    )
    flat_indices, counts = map(np.concatenate, zip(*bucket_counts, pseudocounts))
    rows, columns = np.divmod(flat_indices, num_features)
    frequencies = counts / (
        np.bincount(doc_indices, minlength=len(texts))[rows] + SMOOTHING_WORDS
    )
    return SparseMatrix(len(texts), rows, columns, np.sqrt(frequencies))
