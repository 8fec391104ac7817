"""Encode WARC 1.1 (ISO 28500) records and read archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.arc import MAX_LINE_BYTES, CorruptArchiveError, read_exactly
from skytally.storage import folders
from skytally.storage.task_files import TaskFileReader

_BATCH_BYTES = 4 << 20
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")

# Maps output columns to the WARC header fields they are read from.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files as one row per record, streaming each file in a single task.

    The columns are `path`, `record_id`, `record_type`, `url`, `date`, `payload_digest`, `refers_to`, `http_headers`
    and `payload`. Missing fields are null, and revisit records have an empty payload. A truncated record or a
    SHA-1 block digest mismatch fails the job.
    """
    return list_archives(spark, input_dir, "warc").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def list_archives(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    """Recursively list the `path` of each plain or gzipped archive, distributed across tasks by file size."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.option("pathGlobFilter", f"*.{{{extension},{extension}.gz}}")
    return reader.load(folders.escape_glob(input_dir)).select("path")


@contextmanager
def open_archive(file_reader: TaskFileReader, path: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if gzipped."""
    with file_reader.open(path) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def format_sha1_digest(content: bytes) -> str:
    """Return the content's SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (with the trailing blank line) and payload. Headers are empty if absent."""
    header_end = block.startswith(b"HTTP/") and _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: header_end.end()], block[header_end.end() :])
        if header_end
        else (b"", block)
    )


def encode_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a separate gzip member so readers can seek to it. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compression_level,
        mtime=0,
    )


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline(MAX_LINE_BYTES):
        if version.isspace():
            continue
        fields, name = {}, ""
        while (
            line := stream.readline(MAX_LINE_BYTES).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name in fields:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError("a WARC record lacks its version or length")
        block = read_exactly(stream, int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != format_sha1_digest(block):
            raise CorruptArchiveError(
                f"the record {fields.get('warc-record-id')} contradicts its digest"
            )
        yield fields, block


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches, flushing when the size threshold is reached."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_reader = TaskFileReader()

    def read_rows(path: str) -> Iterator[tuple]:
        with open_archive(file_reader, path) as stream:
            for fields, block in read_warc_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                yield path, *map(fields.get, _FIELD_COLUMNS.values()), headers.decode(
                    "latin-1"
                ), payload

    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return to_record_batches(
        (row for path in paths for row in read_rows(path)), _RECORD_SCHEMA
    )
