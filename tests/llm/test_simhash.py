import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from orderloom.llm.simhash import (
    lsh_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from orderloom.scratch import materialize
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted,
)
from tests.support import settings


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(hashes, radius):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    hashes = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(hashes, find_near_pairs(set(hashes), 3))
    doc_hashes = sorted(
        (doc_id, h) for (doc_id, _), h in zip(rows, hashes) if doc_id is not None
    )
    min_doc_ids = {components[h]: doc_id for doc_id, h in reversed(doc_hashes)}
    return [
        (doc_id, h, min_doc_ids.get(components[h]))
        for (doc_id, _), h in zip(rows, hashes)
    ]


ROWS = [
    (n, prose(n % 6, 600) + " " + prose(n, n // 6).upper()) for n in range(48)
] + edge_case_rows()


def test_groups_match_brute_force(spark):
    actual = near_duplicate_groups(documents(spark, ROWS), tile_size=2).collect()
    expected = brute_force(ROWS)
    assert sort_rows((d, fp % 2**64, c) for d, fp, c in actual) == sort_rows(expected)
    assert len({c for _, _, c in expected}) < len({fp for _, fp, _ in expected})


@pytest.mark.parametrize(
    "cells, count", [(1, 1), (5, 4), (60_000, 4), (10**7, 10), (10**9, 20)]
)
def test_lsh_masks_have_enough_bits_for_bucket_count(cells, count):
    masks = lsh_masks(cells, radius=3)
    assert len(masks) == count and all(2 ** mask.bit_count() >= cells for mask in masks)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("cells", [1, 100, 10**7, 10**11])
def test_fingerprints_within_hamming_radius_match_on_at_least_one_mask(cells, radius):
    masks = lsh_masks(cells, radius)
    for flipped in map(
        sum, itertools.combinations([1 << bit for bit in range(64)], radius)
    ):
        assert any(not flipped & mask for mask in masks)


# A cell_size below 1 simulates the bucket count of a very large corpus with few fingerprints.
@pytest.mark.parametrize("cell_size", [10_000, 20, 1e-4, 1e-6])
def test_tiling_and_bucketing_preserve_connected_components(spark, cell_size):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flipped = rng.sample(range(64), rng.choice([1, 3, 3, 4]))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped))
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = link_fingerprints(df, radius=3, tile_size=16, cell_size=cell_size).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, find_near_pairs(signed, 3)
    )


def verify_dedup_and_get_plan(spark, rows, broadcast_threshold):
    """Assert that deduplication keeps one complete row per group and return its physical plan."""
    docs = materialize(documents(spark, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        deduplicated_df = drop_near_duplicates(docs)
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        actual = collect_sorted(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.schema == docs.schema
    component_ids = {component_id for _, _, component_id in brute_force(rows)}
    assert actual == sort_rows((doc_id, dict(rows)[doc_id]) for doc_id in component_ids)
    return plan


def test_dedup_with_broadcast_does_not_shuffle_text(spark):
    plan = verify_dedup_and_get_plan(spark, list(dict.fromkeys(ROWS)), "10m")
    assert "Exchange hashpartitioning" not in plan


def test_dedup_without_broadcast_shuffles_text_once(spark):
    plan = verify_dedup_and_get_plan(spark, list(dict.fromkeys(ROWS)), "-1")
    assert (
        "Exchange" not in plan[: plan.index("LeftAnti")] and plan.count("Exchange") == 2
    )


def test_identical_rows_are_deduplicated_before_shuffle(spark):
    plan = verify_dedup_and_get_plan(spark, ROWS + ROWS[-1:] * 30 + ROWS[6:8] * 3, "-1")
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
