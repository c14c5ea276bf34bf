import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.samples import frame, sort_rows, collect_sorted

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
VECTORS_3D = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=30
)


def brute_force(queries, rows, k=10):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def create_vectors_df(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


@given(VECTORS_3D, VECTORS_3D, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_pruned_search_returns_exact_top_k_with_ties(rows, queries, k):
    excluded = np.eye(len(queries), len(rows), dtype=bool)
    batches = SortedLists(np.array(rows, float)).winners(
        np.array(queries, float), excluded, k
    )
    expected = brute_force(enumerate(queries), list(enumerate(rows)), k)
    assert sorted(p for batch in batches for p in zip(*batch)) == sorted(
        e[::2] for e in expected
    )


def test_search_terminates_early_when_unseen_candidates_cannot_reach_top_k():
    matrix = np.random.default_rng(1).integers(-5, 5, (1000, 8)).astype(float)
    matrix[:3] = 100
    index = SortedLists(matrix)
    ((_, rows),) = index.winners(np.ones((1, 8)), np.zeros((1, 1000), bool), 3)
    assert rows.tolist() == [0, 1, 2]
    assert index.entries_read < 0.05 * matrix.size


def test_search_over_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-9, 9) for _ in range(6)]) for n in range(-50, 200)]
    rows += [(n, [9] * 6) for n in range(200, 320)] + [
        (400, []),
        (410, [7]),
        (411, [50] * 9),
    ] * 2
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [99] * 6), (500, None), (510, [99, None])]
    result = top_inner_products(
        create_vectors_df(spark, queries + invalid_rows),
        create_vectors_df(spark, rows + invalid_rows),
        10,
        100,
        15,
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(dict(queries).items(), rows)
    )


def test_search_handles_skewed_ids_and_duplicate_rows(spark):
    rows = [(n, [n % 7 - 3, n % 11 - 5]) for n in range(100)]
    rows += [(101, [n - 50, 1]) for n in range(100)] + [(102, [-2, 9])] * 100
    result = top_inner_products(
        create_vectors_df(spark, rows[:30]),
        create_vectors_df(spark, rows),
        shard_size=20,
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows[:30], rows)
    )


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 3])]
    result = top_inner_products(
        create_vectors_df(spark, rows[:1]), create_vectors_df(spark, rows)
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows[:1], rows)
    )


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = list(
        enumerate([[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]])
    )
    embeddings = frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    assert collect_sorted(quantize(embeddings), "vec_id", "vector") == [
        (0, [512, -1]),
        (1, []),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df).collect() == []
    assert top_inner_products(empty_df, vectors_df).collect() == []
