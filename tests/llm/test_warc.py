import base64
import datetime
import hashlib
import io

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from orderloom.llm.seekable import SeekableReader, SeekableWriter
from orderloom.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.samples import frame, sort_rows, edge_case_rows, prose, collect_sorted

# Synthetic test pages, including one that attempts header injection.
PAGES = [(n, f"http://example.org/{n}", f"<p>{prose(n % 40)}</p>") for n in range(60)]
PAGES += [(70, "http://example.org/ä b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n")]
PAGES += [(page_id, None, html) for page_id, html in edge_case_rows()]


def pages(spark, rows):
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def reference_records(rows):
    """Yield (page_id, payload, digest, record type, referenced page ID) per (page_id, html) row."""
    first_id_by_payload = {}
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, payload, digest, *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    timestamp = datetime.datetime(2025, 1, 2, 3, 4, 5, tzinfo=datetime.UTC)
    write_archive(
        pages(spark, PAGES), str(path), timestamp, frame_bytes=2000, bundle_bytes=3000
    )
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    records_by_id = {record.record_id: record for record in records}
    actual = []
    for r in records:
        response = records_by_id[r.refers_to or r.record_id]
        referenced_page_id = r.refers_to and response.page_id
        payload = bytes(response.payload)
        actual.append(
            (r.page_id, payload, r.payload_digest, r.record_type, referenced_page_id)
        )
    assert sort_rows(actual) == sort_rows(
        reference_records((n, html) for n, _, html in PAGES)
    )
    urls = {record.page_id: record.url for record in records}
    assert urls[70] == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"
    assert (urls[3], urls[1000]) == ("http://example.org/3", "about:blank")


def test_bundles_are_valid_zstandard_and_index_locates_records_in_frames(
    spark, archive
):
    index = read_index(spark, str(archive)).collect()
    assert len(index) == len(PAGES) and len({entry.bundle for entry in index}) > 3
    assert any(entry.frame and entry.offset for entry in index)
    for entry in index:
        compressed = (archive / "bundles" / entry.bundle).read_bytes()
        frame = SeekableReader(io.BytesIO(compressed)).frame(entry.frame)
        record = frame[entry.offset : entry.offset + entry.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"ID: <{entry.record_id}>\r\nWARC-Date: 2025-01-02T03:04:05Z".encode()
            in record
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            compressed, read_across_frames=True
        )
        assert record in stream.read()


def test_fetches_individual_records_by_id(spark, archive):
    subset = read_archive(spark, str(archive)).filter("page_id % 7 = 0")
    fetched = fetch_records(subset.union(subset), str(archive))
    assert collect_sorted(fetched, *subset.columns) == collect_sorted(
        subset, *subset.columns
    )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archive(pages(spark, PAGES[:1]), str(archive))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archive(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    revisits = read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_sorted(revisits, "page_id") == [(4,)]


@pytest.mark.parametrize("place", [12, -1, -12])
def test_seekable_reader_detects_corruption(place):
    writer = SeekableWriter(level=3)
    writer.add_frame(prose(1).encode())
    compressed = bytearray(writer.frames[0] + writer.seek_table())
    compressed[place] ^= 1
    with pytest.raises(ValueError):
        SeekableReader(io.BytesIO(compressed)).frame(0)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
