"""Read and write web archives as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. `bundles/` stores the records, a few per independent frame, and `index/`
is a Parquet table mapping each record id to its bundle, frame and offset within the frame, so
fetching a record takes one small read. Bundles are content-addressed, and only those in the
committed index belong to the archive, so retried or lost tasks are safe. Executors access the
directory through pyarrow's file systems.
"""

from __future__ import annotations

import base64
import contextlib
import datetime
import functools
import hashlib
import itertools
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.seekable import SeekableReader, SeekableWriter
from orderloom.llm.workers import ship_library, encode_utf8
from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import ScratchSpace
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import HadoopPath

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BLANK_LINE = b"\r\n\r\n"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
BATCH_BYTES = 8 << 20

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    archive_path: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to a new archive at `archive_path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id (nulls last) is the response, and the others are revisit records that refer to it. Null html
    is written as empty, a null url as about:blank, and invalid URL characters are percent-encoded.
    A large page produces an oversized frame. Rows with the same id and payload get the same record
    id and type. Other columns are ignored, and an empty input produces an empty archive. Fails if
    the archive already exists.
    """
    spark = pages.sparkSession
    ship_library(spark)
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    pages = pages.select(
        col("page_id").cast("long"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    # Deduplicate on SHA-256, since the SHA-1 digest stored in the records has known collisions.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    writer_factory = functools.partial(
        _BundleWriter, _bundle_folder(spark, archive_path), frame_bytes, level
    )
    write_partition = functools.partial(
        _write, writer_factory, bundle_bytes, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    )
    with ScratchSpace(spark) as scratch:
        joined = skew_safe_join(pages, scratch.store(originals), "content", "left")
        joined = joined.select("page_id", "url", "payload", "content", "original")
        joined.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{archive_path}/index")


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the index: `record_id`, `page_id`, `bundle`, `frame`, in-frame `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_path}/index"
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all records as `RECORDS_SCHEMA` rows by iterating over each bundle's seek table.

    Response payloads are verified against their digests. A revisit record has no payload, and its
    `refers_to` holds the record id of the original response.
    """
    ship_library(spark)
    bundle_folder = _bundle_folder(spark, archive_path)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (name,) in _rows(batches):
            with _open_bundle(bundle_folder, name) as bundle:
                for frame in map(bundle.frame, range(len(bundle))):
                    offset = 0
                    while offset < len(frame):
                        record, offset = _parse_record(frame, offset)
                        yield record

    bundle_names = read_index(spark, archive_path).select("bundle").distinct()
    bundle_names = bundle_names.repartition(get_shuffle_partitions(spark), "bundle")
    return bundle_names.mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def fetch_records(record_ids: DataFrame, archive_path: str) -> DataFrame:
    """Look up `RECORDS_SCHEMA` rows by `record_id`, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    ship_library(spark)
    bundle_folder = _bundle_folder(spark, archive_path)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, bundle_rows in itertools.groupby(_rows(batches), lambda row: row[0]):
            with _open_bundle(bundle_folder, name) as bundle:
                for frame_idx, frame_rows in itertools.groupby(
                    bundle_rows, lambda row: row[1]
                ):
                    frame = bundle.frame(frame_idx)
                    yield from (
                        _parse_record(frame, offset)[0] for _, _, offset in frame_rows
                    )

    locations = read_index(spark, archive_path).join(
        record_ids.select("record_id"), "record_id", "semi"
    )
    locations = locations.select("bundle", "frame", "offset")
    locations = locations.repartition(get_shuffle_partitions(spark), "bundle")
    locations = locations.sortWithinPartitions(locations.columns)
    return locations.mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def _bundle_folder(spark: SparkSession, archive_path: str) -> str:
    return urllib.parse.quote(
        f"{HadoopPath(spark, archive_path).absolute()}/bundles", safe="/:@"
    )


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextlib.contextmanager
def _open_bundle(bundle_folder: str, name: str) -> Iterator[SeekableReader]:
    file_system, path = _file_system(bundle_folder)
    with file_system.open_input_file(f"{path}/{name}") as file:
        yield SeekableReader(file)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[0]) + len(record[-1] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=RECORDS_SCHEMA)


class _BundleWriter:
    """Buffers records into frames and writes the frames to successive bundle files."""

    def __init__(self, bundle_folder: str, frame_bytes: int, level: int):
        self._folder = bundle_folder
        self._frame_bytes = frame_bytes
        self._level = level
        self._frame = bytearray()
        self.current = SeekableWriter(level)
        self.index: list[tuple] = []

    def add(self, record_id: str, page_id: int | None, record: bytes) -> None:
        location = (len(self.current.frames), len(self._frame), len(record))
        self.index.append((record_id, page_id, *location))
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()

    def publish(self) -> pa.RecordBatch:
        """Publish the current bundle atomically and return its index entries."""
        if self._frame:
            self._end_frame()
        file_system, path = _file_system(self._folder)
        file_system.create_dir(path)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        content_hash = hashlib.sha256()
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for chunk in (*self.current.frames, self.current.seek_table()):
                file.write(chunk)
                content_hash.update(chunk)
        name = f"{content_hash.hexdigest()[:32]}.warc.zst"
        file_system.move(temp_path, f"{path}/{name}")
        entries = pa.record_batch(
            [*zip(*self.index), [name] * len(self.index)], schema=INDEX_SCHEMA
        )
        self.current, self.index = SeekableWriter(self._level), []
        return entries

    def _end_frame(self) -> None:
        self.current.add_frame(bytes(self._frame))
        self._frame.clear()


def _write(
    new_bundles: functools.partial,
    bundle_bytes: int,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    writer = new_bundles()
    for page_id, url, payload, content_hash, original_page_id in _rows(batches):
        record_id = _record_id(page_id, content_hash)
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": urllib.parse.quote(url, URL_SAFE_CHARS) or "about:blank",
            "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        block = HTTP_HEADER_TEMPLATE % len(payload) + BLANK_LINE
        if original_page_id in (None, page_id):
            block += payload
        else:
            headers["WARC-Type"], headers["WARC-Profile"] = "revisit", REVISIT_PROFILE
            headers["WARC-Refers-To"] = (
                f"<{_record_id(original_page_id, content_hash)}>"
            )
        writer.add(record_id, page_id, _format_record(headers, block))
        if writer.current.size >= bundle_bytes:
            yield writer.publish()
    if writer.index:
        yield writer.publish()


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}.{content_hash.hex()}").urn


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record(headers: dict, block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _parse_record(frame: bytes, offset: int) -> tuple[tuple, int]:
    """Parse the record at `offset`; return a `RECORDS_SCHEMA` row and the next record's offset."""
    header_end = frame.index(BLANK_LINE, offset)
    version, *lines = frame[offset:header_end].decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"No record starts at offset {offset}.")
    headers = dict(line.split(": ", 1) for line in lines)
    start = header_end + len(BLANK_LINE)
    end = start + int(headers["Content-Length"])
    record_id = headers["WARC-Record-ID"].strip("<>")
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        frame[start:end].partition(BLANK_LINE)[2] if record_type == "response" else None
    )
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(f"The payload of {record_id} does not match its digest.")
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    refers_to = headers.get("WARC-Refers-To", "").strip("<>") or None
    record = (
        record_id,
        record_type,
        page_id,
        headers["WARC-Target-URI"],
        refers_to,
        digest,
        payload,
    )
    return record, end + len(BLANK_LINE)
