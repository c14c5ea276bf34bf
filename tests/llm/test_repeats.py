import itertools
import os.path
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bwt
from orderloom.llm.repeats import remove_repeats
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose

SHARDS = st.lists(
    st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=1), min_size=1
)


def brute_force(rows, min_length):
    seen = set()
    rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    for doc_id, data in sorted(
        rows, key=lambda row: (row[0] is None, row[0], zlib.crc32(row[1]))
    ):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        span_boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        )
        retained = bytes(itertools.compress(data, ~removed_mask))
        yield doc_id, len(data), span_boundaries.reshape(-1, 2).tolist(), retained


def found(result):
    rows = result.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(list, r.removed)), bytes(r.kept)) for r in rows
    )


@given(SHARDS, st.integers(1, 10))
@settings(deadline=None, database=None)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = [symbol for string in strings for symbol in (*string, bwt.TERMINATOR)]
        transform, suffix_array = bwt.transform(np.array(symbols))
        transforms.append(transform)
        suffixes += [
            symbols[i : symbols.index(bwt.TERMINATOR, i)][:depth] for i in suffix_array
        ]
    suffix_order, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[index] for index in suffix_order]
    assert merged == sorted(suffixes)
    prefixes = map(os.path.commonprefix, itertools.pairwise(merged))
    assert lcp.tolist() == [0, *map(len, prefixes)]


@pytest.mark.parametrize("length, crowd", [(100, 4096), (100, 3), (23, 6), (8, 50)])
def test_remove_repeats_matches_brute_force(spark, length, crowd):
    rng = random.Random(length)
    passage = prose("shared", 120)
    rows = [
        (900, "ab " * 400),
        (901, passage + "!" + passage),
        (902, "a" * 101),
        *edge_case_rows(),
    ]
    rows += [
        (doc_id, f"{n} {prose(str(doc_id))}")
        for doc_id in (None, 950)
        for n in range(6)
    ]
    for doc_id in range(80):
        start = rng.randrange(300)
        size = rng.choice([0, 60, 92, 95, 99, 130, 300])
        text = (
            prose(doc_id % 70, 20) + passage[start : start + size] + prose(-doc_id, 3)
        )
        rows.append((doc_id, text))
    result = remove_repeats(
        documents(spark, rows), length, block_bytes=20_000, crowd=crowd
    )
    assert found(result) == sort_rows(brute_force(rows, length))


def test_min_length_is_inclusive_and_matches_do_not_cross_document_boundaries(spark):
    text = "".join(f"{n:03}," for n in range(50))
    rows = [
        (1, text[:50]),
        (2, text[50:100]),
        (3, text),
        (4, text[:99]),
        (5, text[:100]),
    ]
    rows += [(n, text) for n in range(6, 40)]
    removed_spans = {
        row[0]: row[2] for row in found(remove_repeats(documents(spark, rows)))
    }
    duplicate_spans = dict.fromkeys(range(6, 40), [[0, 200]])
    assert (
        removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [[0, 100]]} | duplicate_spans
    )


@pytest.mark.parametrize("crowd", [4096, 3])
def test_keeps_one_copy_of_text_duplicated_across_blocks(spark, crowd):
    text = f"{prose(1)} {prose(2)} {prose(1)}"
    rows = [(50, text)] * 60 + [(None, prose("unnamed"))] * 60
    rows += [(n, prose(n)) for n in range(2, 99)]
    result = remove_repeats(documents(spark, rows), block_bytes=5000, crowd=crowd)
    assert found(result) == sort_rows(brute_force(rows, 100))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
