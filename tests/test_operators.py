"""Tests for operators against brute-force results, with low thresholds to cover every code path."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc

from orderloom.operators.baskets import (
    memberships,
    count_distinct_partners,
    find_frequent_pairs,
)
from orderloom.operators.graphs import connected_components
from orderloom.operators.pagerank import basket_pagerank
from orderloom.operators.ranks import exact_quantiles, add_row_numbers
from orderloom.scratch import materialize
from orderloom.session import default_setting, create_small_df
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def baskets():
    """Return small baskets, large overlapping ones and a duplicate, skewed toward one hot item."""
    rng = random.Random(0)
    sizes = [rng.choice([1, 2, 2, 3, 5]) for _ in range(150)] + [
        20,
        25,
        30,
        30,
        40,
        50,
        70,
    ]
    sampled = [
        set(rng.sample(range(90), size)) | set(range(rng.randrange(2)))
        for size in sizes
    ]
    return [*sampled, sampled[-1], {500}]


@pytest.fixture(scope="module")
def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows = create_small_df(
        spark, [*rows, *rows[:9], (None, 1), (1, None)], "o bigint, p bigint"
    )
    return materialize(memberships(rows, "o", "p"))


def count_shared_baskets(baskets):
    return Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )


def test_find_frequent_pairs(members, baskets):
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = count_shared_baskets(baskets).items()
    expected = [
        (a, b, support[a], support[b], n)
        for (a, b), n in pair_counts
        if a < b and n > 1
    ]
    assert collect_sorted(find_frequent_pairs(members, tile=7)) == sorted(expected)


def test_count_distinct_partners(members, baskets):
    expected = Counter(item for item, _ in count_shared_baskets(baskets))
    assert dict(collect_sorted(count_distinct_partners(members, large=4, tile=7))) == {
        **expected,
        500: 0,
    }


def test_pagerank_with_salted_hubs(members, baskets):
    weights = np.zeros((90, 90))
    for (a, b), count in count_shared_baskets(baskets).items():
        weights[a, b] = count
    scores = np.full(90, 1 / 90)
    for _ in range(7):
        scores = 0.15 / 90 + 0.85 * weights @ (scores / weights.sum(axis=0))
    actual = collect_sorted(
        basket_pagerank(members.filter("size > 1"), 7, 0.85, min_hot=0)
    )
    assert [score for _, score in actual] == pytest.approx(scores, rel=1e-9)


def test_large_baskets_avoid_pair_explosion(spark):
    """Two 100,000-item baskets sharing three items would yield ten billion pairs if expanded."""
    size = 100_000
    df = spark.range(2 * size).selectExpr(
        f"id DIV {size} AS o", f"id - 3 * (id DIV {size}) AS p"
    )
    members_df = materialize(memberships(df, "o", "p"))
    assert find_frequent_pairs(members_df).count() == 3
    counts_df = count_distinct_partners(members_df).groupBy("partners").count()
    assert collect_sorted(counts_df) == [(size - 1, 2 * size - 6), (2 * size - 4, 3)]


def test_connected_components_on_chain_star_and_ring(spark):
    chain = [(n, n + 1) for n in range(1000)]
    star = [(n, 2500) for n in range(2000, 2400)]
    ring = [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)]
    edges_df = create_small_df(
        spark, [*chain, *star, *ring, (4000, 4000)], "a int, b int"
    )
    component_sizes_df = connected_components(edges_df).groupBy("group").count()
    assert collect_sorted(component_sizes_df) == [(0, 1001), (2000, 401), (3000, 3)]


def test_exact_quantiles(spark):
    rng = random.Random(0)
    groups = {
        None: [rng.randint(-50, 50) for _ in range(400)],
        "one": [7],
        "ties": [1] * 9 + [90],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "middle": 0.5, "tail": 0.9, "most": 1.0}
    actual_df = exact_quantiles(
        create_small_df(spark, rows, "g string, v int"), ["g"], "v", quantiles, 3
    )
    assert actual_df.count() == len(groups)
    for group, n, *values in actual_df.collect():
        assert n == len(groups[group])
        expected = np.quantile(groups[group], [0, 0.5, 0.9, 1])
        assert list(map(float, values)) == pytest.approx(expected)


def test_row_numbers_and_running_totals_span_partitions(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id < 900, NULL, 'few') AS g", "id % 3 AS amount"
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = add_row_numbers(
            df, ["g"], [desc("amount"), asc("id")], ["amount"]
        ).collect()
    for group in (None, "few"):
        rows = sorted(
            (r for r in actual if r.g == group), key=lambda r: (-r.amount, r.id)
        )
        cumsum = list(itertools.accumulate(r.amount for r in rows))
        assert [(r.position, r.running_amount) for r in rows] == list(
            enumerate(cumsum, start=1)
        )
        assert {(r.group_size, r.total_amount) for r in rows} == {
            (len(rows), cumsum[-1])
        }
