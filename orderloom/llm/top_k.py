"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Each shard of vectors is indexed as one sorted list per dimension. Query weights can have either
sign, so each list is scanned inwards from both ends, and a batch of queries shares one scan. A
list's unread values lie between its two cursors, which gives a lower and an upper bound on every
candidate's score. A query terminates once no candidate outside its top k has an upper bound that
reaches the k-th lower bound. Exact scores are computed only then, for the top k. Spark merges the
per-shard results.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    transform,
)

from orderloom.llm.arrays import flatten_lists, list_lengths
from orderloom.llm.workers import repartition_round_robin, hash_bucket, ship_library

QUERY_BATCH_SIZE = 128
# Bounds are first checked after scanning a small fraction of each list, then after increasingly
# large reads, each capped at a fraction of the remaining entries.
FIRST_SHARE = 0.02
READ_GROWTH = 10
MAX_SHARE = 0.6
FLOAT64_EXACT_LIMIT = 1 << 52
INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to floor(scale * x) as `vector`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(forall("embedding", is_finite)).select(
        "vec_id", quantized.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an integer array `vector`. A query never matches its
    own id, and ties are broken by the smaller `vec_id`. Each task compares about `block_size`
    queries with `shard_size` candidates, and nothing is broadcast.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores
    that overflow 64 bits are clamped to the long range. Duplicate candidates are ranked separately;
    queries with the same id are deduplicated to the smallest vector. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    spark = candidates.sparkSession
    ship_library(spark)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    min_shards = spark.sparkContext.defaultParallelism / num_blocks
    num_shards = math.ceil(max(min_shards, candidates.count() / shard_size))

    def replicate_to_tasks(
        df: DataFrame, first_task: Column, num_tasks: int, step: int
    ):
        task_ids = explode(
            sequence(first_task, first_task + (num_tasks - 1) * step, lit(step))
        )
        df = df.toDF("vec_id", "vector").withColumn("task", task_ids)
        return repartition_round_robin(df, "task", num_blocks * num_shards).groupBy(
            col("task")
        )

    query_groups = replicate_to_tasks(
        queries, hash_bucket(num_blocks, "vec_id") * num_shards, num_shards, 1
    )
    shard_id = hash_bucket(num_shards, "vec_id", "vector")
    candidate_groups = replicate_to_tasks(
        _limit_duplicates(candidates, k), shard_id, num_blocks, num_shards
    )
    search = functools.partial(_search_shard, k)
    shard_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row to shuffle less data; no more can be in the top `k`."""
    counts = candidates.groupBy("vec_id", "vector").count()
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    return counts.select("vec_id", explode(copies).alias("vector"))


def _search_shard(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        weights, vectors = _as_matrices(queries["vector"], candidates["vector"])
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            for query_idx, row_idx in sorted_lists.winners(
                weights[batch], query_ids[batch, None] == candidate_ids, k
            ):
                scores = (weights[start + query_idx] * vectors[row_idx]).sum(axis=1)
                scores = np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(
                    np.int64
                )
                results.append(
                    np.stack(
                        [query_ids[start + query_idx], candidate_ids[row_idx], scores]
                    )
                )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _as_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Zero-pad both inputs to the same width, as float64 if that is exact, else as Python ints."""
    num_dims = int(max(1, list_lengths(queries).max(), list_lengths(candidates).max()))
    matrices, max_magnitude = [], 2 * num_dims * len(candidates)
    for vectors in (queries, candidates):
        matrix = np.zeros((len(vectors), num_dims), np.int64)
        matrix[np.arange(num_dims) < list_lengths(vectors)[:, None]] = flatten_lists(
            vectors
        )
        max_magnitude *= max(1, int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    return [
        matrix.astype(float if max_magnitude < FLOAT64_EXACT_LIMIT else object)
        for matrix in matrices
    ]


class SortedLists:
    """Per-dimension lists of a matrix's row indices and values, sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.entries_read = 0

    def winners(
        self, weights: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, row indices) of the top `k` non-excluded rows as queries finish."""
        num_rows, num_dims = self.rows.shape
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones_like(self.values)
        # Bounds are on num_rows * score - row index, so ties are broken by the lowest row index.
        weights, tiebreaker = weights * num_rows, np.arange(num_rows).astype(
            weights.dtype
        )
        active_queries = np.arange(len(weights))
        low = 0
        high = num_rows
        while len(active_queries):
            target_read_size = max(FIRST_SHARE * num_rows, READ_GROWTH * 2 * low)
            step = math.ceil(min(target_read_size, MAX_SHARE * (high - low)) / 2)
            for scan_range in (slice(low, low + step), slice(high - step, high)):
                seen_values[self.rows[scan_range], np.arange(num_dims)] = self.values[
                    scan_range
                ]
                unseen_mask[self.rows[scan_range], np.arange(num_dims)] = 0
            low, high = low + step, high - step
            self.entries_read += 2 * step * num_dims

            active_weights = weights[active_queries]
            cursor_scores = np.stack(
                [
                    active_weights * self.values[low - 1],
                    active_weights * self.values[high],
                ]
            )
            partial_scores = active_weights @ seen_values.T - tiebreaker
            partial_scores[excluded[active_queries]] = -math.inf
            lower_bounds = partial_scores + cursor_scores.min(axis=0) @ unseen_mask.T
            upper_bounds = partial_scores + cursor_scores.max(axis=0) @ unseen_mask.T
            kth_idx = max(num_rows - k, 0)
            threshold = np.partition(lower_bounds, kth_idx, axis=1)[:, [kth_idx]]
            is_candidate = (upper_bounds >= threshold) & ~excluded[active_queries]
            is_finished = is_candidate.sum(axis=1) <= k
            query_idx, row_idx = np.nonzero(is_candidate[is_finished])
            yield active_queries[is_finished][query_idx], row_idx
            active_queries = active_queries[~is_finished]
