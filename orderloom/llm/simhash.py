"""Near-duplicate detection with SimHash, using exact tile-by-tile fingerprint comparison.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. A tile holds a
bounded number of fingerprints with the same popcount. Tile pairs whose popcounts differ by more
than the radius cannot contain a match and are skipped; the rest are compared by Hamming distance.

Popcount pruning alone is still quadratic, so large inputs are first hashed into LSH buckets. When
fingerprints are split into bit blocks, a matching pair differs in at most `radius` blocks, so it
shares a bucket for at least one combination of the remaining blocks (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). The number of buckets and blocks grows with the
corpus, which keeps the bucket size constant without missing any match.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderloom.llm.workers import (
    add_computed_columns,
    hash_bucket,
    temp_column_name,
    encode_utf8,
)
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import ScratchSpace, materialize

SEED = 42
BUCKET_SIZE = 1 << 14
SHINGLE_BATCH_SIZE = 1 << 16
EDGE_BATCH_SIZE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Documents are connected if their fingerprints differ in at most `radius` bits. Null and empty
    texts have fingerprint zero and are matched like any other; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are clustered too, but `component_id` is null
    only if every id in the component is null. Other columns are ignored, and an empty input returns
    an empty result.
    """
    doc_keys, clusters = _cluster_documents(docs, shingle_words, radius, tile_size)
    representatives = skew_safe_join(
        clusters, _select_representatives(clusters), "group"
    ).select("fingerprint", "keeper")
    assigned = skew_safe_join(doc_keys, representatives, "fingerprint")
    return assigned.select(
        "row.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by a hash of the text.

    The documents are anti-joined with the materialized keys of the rows to drop. If Spark can
    broadcast those keys, the texts are not shuffled; otherwise that join shuffles them.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    doc_keys, clusters = _cluster_documents(docs, shingle_words, radius, tile_size)
    representatives = _select_representatives(clusters).selectExpr(
        "keeper AS row", "true AS one_stays"
    )
    key_counts = doc_keys.groupBy("row").count().join(representatives, "row", "left")
    duplicate_keys = materialize(key_counts.filter("one_stays IS NULL OR count > 1"))
    duplicate_keys = duplicate_keys.withColumnRenamed("row", key_col)
    keyed_docs = docs.withColumn(key_col, _row_key())
    deduplicated = keyed_docs.join(duplicate_keys.select(key_col), key_col, "anti")
    tied_keys = duplicate_keys.filter("one_stays")
    if not tied_keys.isEmpty():
        # Avoid partitioning by the join key itself, so duplicates are reduced before the shuffle.
        dedup_window = Window.partitionBy(
            f"{key_col}.doc_id", f"{key_col}.hash"
        ).orderBy(key_col)
        tied_docs = keyed_docs.join(tied_keys.select(key_col), key_col, "semi")
        ranked = tied_docs.withColumn(row_number_col, row_number().over(dedup_window))
        deduplicated = deduplicated.union(
            ranked.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    buckets = _lsh_buckets(max(1, math.ceil(fingerprints.count() / cell_size)), radius)
    bucketed = fingerprints.select("fingerprint", explode(buckets).alias("cell"))
    # A stratum encodes (bucket, popcount). The multiplier keeps buckets more than `radius` apart.
    bucketed = bucketed.withColumn(
        "stratum", col("cell") * 256 + bit_count("fingerprint")
    )
    tile_counts = bucketed.groupBy("stratum").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        skew_safe_join(bucketed, tile_counts, "stratum")
        .groupBy("stratum", hash_bucket(col("tiles"), "fingerprint").alias("tile"))
        .agg(collect_list("fingerprint").alias("prints"))
    )
    candidate_strata = explode(sequence("stratum", col("stratum") + radius)).alias(
        "stratum"
    )
    probes = tiles.select(
        struct("stratum", "tile").alias("home"), "prints", candidate_strata
    )
    probes = (
        skew_safe_join(
            probes.withColumnRenamed("prints", "visitors"), tile_counts, "stratum"
        )
        .withColumn("tile", explode(sequence(lit(0), col("tiles").cast("int") - 1)))
        .filter(col("home") <= struct("stratum", "tile"))
    )
    tile_pairs = probes.join(tiles, ["stratum", "tile"]).select("visitors", "prints")
    return tile_pairs.mapInArrow(
        functools.partial(_compare_tiles, radius), "a long, b long"
    )


def lsh_masks(num_buckets: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` agree on at least one.

    More bit blocks give wider masks, which can fill more buckets, but also more masks. The block
    count that minimizes comparisons is used. For radius 3 that gives one empty mask for up to 4
    buckets, 4 masks for up to about 160,000, and 10 for up to 33 million (500 billion fingerprints).
    """
    if not 0 <= radius <= 64:
        raise ValueError("The radius must be from 0 to 64 bits.")

    def estimate_cost(num_blocks: int) -> float:
        return math.comb(num_blocks, radius) / min(
            num_buckets, 1 << (num_blocks - radius) * (64 // num_blocks)
        )

    num_blocks = min(range(max(1, radius), 65), key=estimate_cost)
    block_width = 64 // num_blocks
    block_masks = [
        (1 << block_width) - 1 << block * block_width for block in range(num_blocks)
    ]
    return list(map(sum, itertools.combinations(block_masks, num_blocks - radius)))


def _row_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(encode_utf8()).alias("hash"),
    )


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("group").agg(F.min("first").alias("keeper"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents by fingerprint and return two DataFrames.

    The first has each document's `row` key and `fingerprint`. The second has each distinct
    `fingerprint` with its smallest row key (`first`) and its connected component (`group`).
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    doc_keys = docs.select(_row_key().alias("row"), "text")
    doc_keys = materialize(
        add_computed_columns(doc_keys, "fingerprint long", compute_fingerprints).drop(
            "text"
        )
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.store(
            doc_keys.groupBy("fingerprint").agg(F.min("row").alias("first"))
        )
        components = connected_components(
            link_fingerprints(fingerprints, radius, tile_size, BUCKET_SIZE)
        )
        fingerprints = fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return doc_keys, materialize(
            fingerprints.withColumn("group", coalesce("group", "fingerprint"))
        )


def _lsh_buckets(num_buckets: int, radius: int) -> Column:
    """Return the bucket ids of a `fingerprint`: one of `num_buckets` per mask from `lsh_masks`."""
    masks = np.array(lsh_masks(num_buckets, radius), np.uint64).view(np.int64).tolist()
    keys = (xxhash64(col("fingerprint").bitwiseAND(mask)) for mask in masks)
    return array(
        *(pmod(key, lit(num_buckets)) + i * num_buckets for i, key in enumerate(keys))
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["prints"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            matches = np.flatnonzero(distances <= radius)
            pairs = np.column_stack(
                [left[matches // len(right)], right[matches % len(right)]]
            )
            if len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
                edge_buffer.append(pairs)
                num_buffered += len(pairs)
            if num_buffered >= EDGE_BATCH_SIZE:
                yield _to_star_edges(np.concatenate(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce `edges` to one edge between each fingerprint and the smallest in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[parents[is_child]], "b": nodes[is_child]})
