"""Compare reports with brute-force reference implementations on the smallest sample tables."""

import hashlib
import math
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom.crosscheck import duckdb_sql
from orderloom.llm import queries
from tests.llm import test_decontamination, test_repeats, test_simhash, test_top_k
from tests.llm.samples import sort_rows, collect_sorted
from tests.llm.test_packing import assert_contiguous, reference_pieces, tokenizer_path
from tests.llm.test_warc import reference_records
from tests.support import assert_df_equal


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


def rows_of(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def assert_report(report, schema, expected):
    assert report.schema.simpleString().startswith(f"struct<{schema.replace(' ', ',')}")
    assert collect_sorted(report, *report.columns[: len(schema.split())]) == sort_rows(
        expected
    )


def test_repeated_passages(spark, folder):
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in test_repeats.brute_force(
            rows_of(folder), 100
        )
    )
    schema = "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string"
    assert_report(queries.repeated_passages(spark, folder), schema, expected)


def test_archived_pages(spark, folder, tmp_path):
    pages = queries.read_table(spark, folder, "pages")
    pages.union(pages.withColumn("page_id", 1000 - pages.page_id)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    records = reference_records(rows_of(tmp_path, "pages", ("page_id", "html")))
    expected = ((page_id, len(payload), *rest) for page_id, payload, *rest in records)
    payload = "payload_bytes:bigint payload_digest:string"
    schema = f"page_id:bigint {payload} record_type:string refers_to:bigint"
    assert_report(queries.archived_pages(spark, str(tmp_path)), schema, expected)


def test_packed_sequences(spark, folder):
    packed_df = queries.packed_sequences(spark, folder)
    pieces = reference_pieces(rows_of(folder), 2048, tokenizer_path())
    schema = "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint"
    assert_report(
        packed_df, schema, ((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    )
    assert_contiguous(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 2048
    )


def test_nearest_vectors(spark, folder):
    embeddings = rows_of(folder, "embeddings", ("vec_id", "embedding"))
    rows = [
        (n, [math.floor(1024 * x) for x in embedding]) for n, embedding in embeddings
    ]
    expected = test_top_k.brute_force([row for row in rows if row[0] % 100 == 0], rows)
    schema = "query_id:bigint rank:int vec_id:bigint score:bigint"
    assert_report(queries.nearest_vectors(spark, folder), schema, expected)


def test_near_duplicates(spark, folder):
    expected = (
        (d, f"{fp:016x}", c) for d, fp, c in test_simhash.brute_force(rows_of(folder))
    )
    schema = "doc_id:bigint fingerprint:string component_id:bigint"
    assert_report(queries.near_duplicates(spark, folder), schema, expected)


def test_benchmark_contamination(spark, folder):
    items = rows_of(folder, "benchmark", ("item_id", "text"))
    expected = (
        (doc_id, n_words, len(hits), len(ids), digest(ids), bool(hits))
        for doc_id, n_words, hits, ids in test_decontamination.brute_force(
            rows_of(folder), items
        )
    )
    count_fields = "n_words:bigint n_hit:bigint n_items:bigint"
    schema = f"doc_id:bigint {count_fields} items_sha256:string contaminated:boolean"
    assert_report(queries.benchmark_contamination(spark, folder), schema, expected)


@pytest.mark.parametrize(
    "report", [queries.nearest_vectors, queries.benchmark_contamination]
)
def test_reports_match_duckdb_sql(spark, folder, report):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert_df_equal(
        report(spark, folder),
        connection.sql(duckdb_sql(report.__name__)).to_arrow_table(),
    )
