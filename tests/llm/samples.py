"""Synthetic test documents, including edge cases."""

import itertools
import random

import pyarrow as pa

SYLLABLES = "ka lo mi nu ré sa ti vo wu zé bra cho".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block shard task row keep score spans label columns n_words hit_words fingerprint held_out
    length content vector payload
""".split()


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(WORDS, [1 / (1 + n) for n in range(len(WORDS))], k=words)
    )


def edge_case_rows(first_id=1000):
    """Return null, empty, blank, very long and unusual texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "ÄÖ \x00 😀 İ\x0bEND",
        prose("long", 30_000),
        "a" * 5000,
    ]
    duplicate_row = (first_id + len(texts), prose("repeated"))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, prose("unnamed")),
    ]


def frame(spark, rows, **types):
    """Create a three-partition DataFrame, adding a null column for each conflicting name."""
    columns = {
        name: pa.nulls(len(rows), pa.int32()) for name in CONFLICTING_COLUMN_NAMES
    }
    columns |= {
        n: pa.array([row[i] for row in rows], t)
        for i, (n, t) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string())


def collect_sorted(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)
