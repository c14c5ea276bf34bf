import collections
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.packing import (
    assemble_sequences,
    pack_lengths,
    pack_pieces,
    tokenize_and_chunk,
)
from tests.llm.samples import (
    documents,
    frame,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, capacity, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def assert_contiguous(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and within capacity."""
    sequence_lengths = collections.Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    edge_case_texts = [
        "It's ΟΔΟΣ  é ́e\x1cx y 12.5%",
        "a<|endoftext|>b <|startoftext|> <|",
    ]
    rows = [*enumerate([*edge_case_texts, "a " * 63, "a " * 64]), *edge_case_rows()]
    pieces = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path(name), capacity=64
    ).collect()
    actual = sort_rows((*row[:-1], bytes(row.ids)) for row in pieces)
    assert actual == sort_rows(reference_pieces(rows, 64, tokenizer_path(name)))


def test_packing_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = pack_lengths([70, 60, 55, 40, 35, 28, 10, 2], capacity=100)
    assert bins == [0, 1, 2, 1, 2, 0, 2, 0]
    assert offsets == [0, 0, 0, 60, 55, 70, 90, 98]


@given(st.lists(st.integers(1, 60)))
@settings(deadline=None, database=None)
def test_packing_is_contiguous_and_leaves_no_mergeable_bins(lengths):
    lengths.sort(reverse=True)
    bins, offsets = pack_lengths(lengths, 60)
    assert_contiguous(zip(bins, offsets, lengths), 60)
    smallest_loads = sorted(np.bincount(bins, lengths))[:2] if lengths else []
    assert len(smallest_loads) < 2 or sum(smallest_loads) > 60


def test_sequences_have_high_utilization_and_preserve_all_pieces(spark):
    rows = [(n, prose(n, n % 50)) for n in range(600)] + edge_case_rows()
    pieces = tokenize_and_chunk(documents(spark, rows), tokenizer_path(), capacity=128)
    packed = pack_pieces(pieces, capacity=128, shard_size=400)
    placements = packed.collect()
    sequences = dict(assemble_sequences(packed).collect())
    assert_contiguous(((p.sequence_id, p.offset, p.length) for p in placements), 128)
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in placements
    )
    assert len(placements) == len(list(reference_pieces(rows, 128, tokenizer_path())))
    assert sum(p.length for p in placements) > 0.98 * 128 * len(sequences)


def test_pieces_with_invalid_length_get_null_offset(spark):
    rows = [(None, 5), (-1, 5), (11, 5), (10, 5)]
    packed = pack_pieces(
        frame(spark, rows, length=pa.int64(), offset=pa.int64()), capacity=10
    )
    assert dict(collect_sorted(packed, "length", "offset")) == {
        None: None,
        -1: None,
        11: None,
        10: 0,
    }


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    docs = documents(spark, [(1, "a"), (2, "a " * 9), (3, "a " * 9)])
    pieces = tokenize_and_chunk(docs, tokenizer_path())
    (sequence,) = assemble_sequences(pack_pieces(pieces, capacity=4)).collect()
    assert sequence.ids == pieces.filter("doc_id = 1").first().ids


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )
