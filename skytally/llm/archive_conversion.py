"""Convert legacy ARC files to WARC, deduplicating payloads.

The files are streamed twice: once to index payload digests and once to convert them. Only the index is shuffled.
"""

import gzip
import posixpath
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm import warc
from skytally.llm.arc import ArcRecord, CorruptArchiveError, read_arc_records
from skytally.plans.joins import prepare_for_skew_join
from skytally.plans.lineage import staged, materialize
from skytally.storage import folders
from skytally.storage.task_files import TaskFileReader

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_RESPONSE_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "offset": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "arc_path": pa.string(),
        "warc_path": pa.string(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
        "damage": pa.string(),
    }
)


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write `{name}.warc.gz` per ARC file, and report `arc_path`, `warc_path`, `n_records`, `n_revisits`, `damage`.

    The file description becomes a `warcinfo` record, an HTTP exchange a `response` and anything else a `resource`.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the original keeps its payload
    and the rest become `revisit` records that refer to it. The original is the response with the lowest `precedence`,
    an expression over `url`, `date` and `http_headers` that defaults to the date. Nulls sort first, and ties are
    broken by file name and offset.

    A corrupt file is converted up to the first error, which is reported in `damage`. Empty files are skipped.
    Record IDs are deterministic, so a retried task writes identical output.
    """
    arc_folder, warc_folder = (
        folders.qualify_path(spark, folder) for folder in (arc_folder, warc_folder)
    )
    archives = warc.list_archives(spark, arc_folder, "arc")
    archives = archives.withColumn(
        "name", F.substr("path", F.lit(len(arc_folder.rstrip("/")) + 2))
    )
    responses = archives.mapInArrow(
        _list_responses, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    sort_key = (F.col("date") if precedence is None else precedence).alias("precedence")
    responses = responses.where(F.col("payload_bytes") >= min_revisit_bytes)
    responses = responses.select(
        "payload_digest",
        F.struct(sort_key, "name", "offset", "url", "date").alias("record"),
    )

    with staged(responses) as responses, folders.TemporaryFolder(
        spark, warc_folder
    ) as staging_folder:
        originals = responses.groupBy("payload_digest").agg(
            F.min("record").alias("first"), F.count("*").alias("count")
        )
        duplicates = responses.join(
            prepare_for_skew_join(originals.where("count > 1")), "payload_digest"
        ).where("record != first")
        revisit = F.struct(
            "record.offset", F.col("first").dropFields("precedence").alias("first")
        )
        revisits = duplicates.groupBy("record.name").agg(
            F.collect_list(revisit).alias("revisits")
        )
        # Rows are tiny but each represents a whole file, so Spark must not coalesce them into a few partitions.
        work_items = archives.join(revisits, "name", "left").repartition(
            max(1, archives.rdd.getNumPartitions())
        )
        convert_partition = partial(
            _convert_files, warc_folder, staging_folder, compression_level
        )
        return materialize(
            work_items.mapInArrow(convert_partition, from_arrow_schema(_REPORT_SCHEMA))
        )


def record_id(name: str, offset: int, url: str, date: str) -> str:
    """Return a deterministic WARC record ID for the record at the given offset of an ARC file."""
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {name} {offset}')}>"
    )


class _ArcFile:
    """Iterable over an ARC file's records that stops at the first corruption error and stores it in `damage`."""

    def __init__(self, files: TaskFileReader, path: str) -> None:
        self._files, self._path = files, path
        self.damage: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        with warc.open_archive(self._files, self._path) as stream:
            try:
                yield from read_arc_records(stream)
            except _CORRUPTION_ERRORS as error:
                self.damage = str(error)


def _list_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = TaskFileReader()

    def read_response_rows(path: str, name: str) -> Iterator[tuple]:
        for record in _ArcFile(files, path):
            headers, payload = warc.split_http(record.content)
            if headers:
                digest = warc.format_sha1_digest(payload)
                yield name, record.offset, record.url, record.date, headers.decode(
                    "latin-1"
                ), digest, len(payload)

    archives = (archive for batch in batches for archive in batch.to_pylist())
    return warc.to_record_batches(
        (row for archive in archives for row in read_response_rows(**archive)),
        _RESPONSE_SCHEMA,
    )


def _convert_files(
    warc_folder: str, staging_folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = TaskFileReader()

    def convert_file(name: str, path: str, revisits: list[dict] | None) -> tuple:
        originals_by_offset = {
            revisit["offset"]: revisit["first"] for revisit in revisits or []
        }
        source = _ArcFile(files, path)
        type_counts = Counter()

        def encode(record: ArcRecord) -> bytes:
            fields, block = _to_warc_record(
                name, record, originals_by_offset.get(record.offset)
            )
            type_counts[fields["WARC-Type"]] += 1
            return warc.encode_record(fields, block, level)

        files.write(
            warc_path := f"{warc_folder}/{name}.warc.gz",
            map(encode, source),
            staging_folder,
        )
        return (
            path,
            warc_path,
            type_counts.total(),
            type_counts["revisit"],
            source.damage,
        )

    archives = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    return warc.to_record_batches(
        (convert_file(**archive) for archive in archives), _REPORT_SCHEMA
    )


def _to_warc_record(
    name: str, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to WARC header fields and a content block, as a revisit of `original` if given."""
    fields = {
        "WARC-Record-ID": record_id(name, record.offset, record.url, record.date),
        "WARC-Date": record.date,
    }
    if record.url.startswith("filedesc://"):
        fields |= {
            "WARC-Filename": f"{posixpath.basename(name)}.warc.gz",
            "Content-Type": "application/warc-fields",
        }
        description = (
            b"format: WARC File Format 1.1\r\narc-filedesc: %b\r\n"
            % b" ".join(record.content.split())
        )
        return {"WARC-Type": "warcinfo", **fields}, description

    headers, payload = warc.split_http(record.content)
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.address in ("-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": warc.format_sha1_digest(payload),
        "ARC-Checksum": record.checksum,
        "Content-Type": (
            "application/http; msgtype=response" if headers else content_type
        ),
    }
    if original is None:
        return {
            "WARC-Type": "response" if headers else "resource",
            **fields,
        }, record.content
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(**original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return {"WARC-Type": "revisit", **fields}, headers
