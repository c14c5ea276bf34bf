import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.blocks import Blocks, shard_key_counts, read_keys, unpack_counts
from tests.llm.samples import documents, prose


@given(
    st.dictionaries(st.integers(0, 2**64 - 1), st.integers(0, 2**40)),
    st.integers(1, 500),
)
@settings(deadline=None, database=None)
def test_sharding_round_trips_keys_and_counts(counts_by_key, num_shards):
    keys = sorted(counts_by_key)
    counts = [counts_by_key[key] for key in keys]
    rows = shard_key_counts(
        np.array(keys, np.uint64), np.array(counts, np.int64), num_shards
    )
    assert read_keys(rows).tolist() == keys
    assert unpack_counts(rows).tolist() == counts
    assert [
        key for n in range(len(rows)) for key in read_keys(rows[n : n + 1]).tolist()
    ] == keys
    assert all(0 <= shard < num_shards for shard in rows["shard"].to_pylist())


@pytest.mark.parametrize("ids", [range(300), [7] * 300, [None] * 300])
def test_duplicate_texts_do_not_skew_blocks_regardless_of_ids(spark, ids):
    rows = [(doc_id, prose("copied")) for doc_id in ids] + [
        (n, prose(n)) for n in range(300, 900)
    ]
    blocks = Blocks(documents(spark, rows).select("doc_id", "text"), block_bytes=20_000)
    empty_messages = spark.range(0).selectExpr("int(id) AS block")
    sizes = blocks.receive(
        empty_messages, lambda block, _: pa.table({"n": [len(block)]}), "n long"
    )
    sizes = [row.n for row in sizes.collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 2 * len(rows) / blocks.count
