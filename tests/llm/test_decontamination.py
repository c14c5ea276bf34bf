import collections
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from orderloom.llm.decontamination import find_contamination
from orderloom.scratch import get_scratch_root
from tests.llm.samples import (
    documents,
    frame,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = collections.defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        spans = [(i, i + n) for n in ngram_sizes for i in range(len(words) - n + 1)]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hit_positions = sorted(
            {position for span in spans for position in range(*span)}
        )
        ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        } - {None}
        yield doc_id, len(words), hit_positions, sorted(map(str, ids))


def benchmark(spark, items):
    return frame(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("portion_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force(spark, portion_bytes):
    sizes = [2, 3, 5, 9, 10, 11, 40, 40]
    items = [(n, prose(f"item {n}", size)) for n, size in enumerate(sizes, 7)]
    items += [
        (1, "X"),
        (2, None),
        (3, "?!"),
        (None, prose("secret", 12)),
        (100, items[-1][1]),
    ]
    items += [(7, "a a a a a a a a a a a"), items[0]]
    rows = [(500, "a " * 3000), (501, prose("item 6", 5)), *edge_case_rows()]
    for doc_id in range(120):
        words = (items[doc_id % len(items)][1] or "").split()[doc_id % 4 :][
            : 8 + doc_id % 7
        ]
        leaked_text = ",  ".join(words).title()
        rows.append(
            (doc_id, f"{prose(doc_id, doc_id)} {leaked_text}.{prose(-doc_id, 9)}")
        )
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), 10, portion_bytes
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows, items)
    )


def test_multiple_benchmark_batches_leave_one_scratch_copy_of_documents(spark):
    items = [(n, prose(n, 12)) for n in range(4)]
    scratch_root = Path(get_scratch_root(spark))
    existing_dirs = set(scratch_root.glob("scratch-*"))
    result = find_contamination(
        documents(spark, items), benchmark(spark, items), portion_bytes=60
    )
    assert len(set(scratch_root.glob("scratch-*")) - existing_dirs) == 1
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(items, items)
    )


def test_distinguishes_items_with_common_prefix(spark):
    # Synthetic question template: some items are prefixes of it and others extend it.
    template = "considering everything described beforehand which of the following statements about"
    words = template.split()
    items = [(n, f"{template} {prose(n, 3)}") for n in range(400)]
    items += [(400 + n, " ".join(words[:n])) for n in range(3, 10)]
    rows = [(n, f"{' '.join(words[n % 4 :])} {prose(n, 2)} " * 20) for n in range(40)]
    rows += [
        (40 + n, " ".join(words[:n]) + suffix)
        for n in range(10)
        for suffix in ("", " a", "z z")
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows, items)
    )


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_rows(count, max_words):
        sizes = (rng.randint(4, max_words) for _ in range(count))
        vocabulary = ["a", "ab", "abababababababab"]
        return list(
            enumerate(" ".join(rng.choices(vocabulary, k=size)) for size in sizes)
        )

    rows = generate_rows(200, 40)
    items = generate_rows(300, 14)
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted(result, *RESULT_COLUMNS) == sort_rows(
        brute_force(rows, items)
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(n, "two one") for n in range(9)])
    result = find_contamination(docs, benchmark(spark, [(1, "one two")]))
    assert set(result.columns) == {*docs.columns, "item_ids"}
    assert result.filter("size(hit_words) > 0").count() == 0


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == [(1, 2, [], []), (2, 0, [], [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
