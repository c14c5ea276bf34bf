import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from orderloom.scratch import materialize
from tests.llm.samples import (
    documents,
    frame,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted,
)
from tests.llm.test_packing import reference_pieces, tokenizer_path

# The low-quality text, duplicates, benchmark contamination and email address are synthetic.
CLEAN_DOCS = [(n, prose(n, 400)) for n in range(60)]
LOW_QUALITY_DOCS = [(n, prose(n).replace(" ", "$$$ ")) for n in range(100, 120)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1].replace(" ", "\n")),
    (201, CLEAN_DOCS[1][1] + " ka"),
]
BENCHMARK_ITEMS = [(1, prose("question", 30))]
CONTAMINATED_DOCS = [(300, f"{prose(300)} {prose('question', 12)}")]
PRIVATE, REDACTED = (
    [(400, f"{prose(400)} {suffix}")] for suffix in ("jo@example.org", "[EMAIL]")
)


def write_tables(spark, data_dir, rows):
    labels = [(n, 1, 0) for n, _ in CLEAN_DOCS + edge_case_rows()] + [
        (n, 0, 0) for n, _ in LOW_QUALITY_DOCS
    ]
    labels += [(None, 0, 0), (400, None, None)]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": frame(
            spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": frame(
            spark, BENCHMARK_ITEMS, item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def assert_packed(packed_df, rows):
    pieces = reference_pieces(rows, 2048, tokenizer_path())
    expected = sort_rows(
        (doc_id, piece, zlib.crc32(ids)) for doc_id, piece, _, _, ids in pieces
    )
    assert collect_sorted(packed_df, "doc_id", "piece", "ids_crc32") == expected


def test_each_stage_returns_expected_rows_and_preserves_edge_cases_and_extra_columns(
    spark, tmp_path
):
    docs = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PRIVATE
        + edge_case_rows(),
    )
    distinct_edge_cases = [
        row for row in dict.fromkeys(edge_case_rows()) if row[0] not in (1001, 1002)
    ]
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + PRIVATE + edge_case_rows(),
        CLEAN_DOCS + CONTAMINATED_DOCS + PRIVATE + distinct_edge_cases,
        CLEAN_DOCS + PRIVATE + distinct_edge_cases,
        CLEAN_DOCS + REDACTED + distinct_edge_cases,
    ]
    schema = docs.schema
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.schema == schema
        actual = collect_sorted(
            docs, "doc_id", "text", "n_chars", "keep", "row", "hit_words"
        )
        expected_rows = (
            (n, text, text if text is None else len(text)) for n, text in expected
        )
        assert actual == sort_rows((*row, None, None, None) for row in expected_rows)
    assert_packed(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)),
        expected_by_stage[-1],
    )


@pytest.mark.parametrize(
    "rows, survivors",
    [
        (
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + PRIVATE,
            CLEAN_DOCS + REDACTED,
        ),
        ([], []),
    ],
)
def test_end_to_end_pipeline_packs_retained_documents(spark, tmp_path, rows, survivors):
    write_tables(spark, tmp_path, rows)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    assert_packed(spark.read.parquet(str(tmp_path / "packed")), survivors)
