"""Tests for converting ARC files to WARC and reading them back, using synthetic valid and corrupt crawls."""

import base64
import gzip
import hashlib
import io

import pytest

from skytally.llm.arc import CorruptArchiveError, read_arc_records
from skytally.llm.archive_conversion import REVISIT_PROFILE, convert_archives
from skytally.llm.warc import encode_record, read_warc, read_warc_records
from tests.building import write_files
from tests.comparing import rows

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that looks like the start of another record.
ADVERSARIAL_PAYLOAD = b"caf\xc3\xa9\xff\r\n\r\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\r\n"


def make_arc_record(header_fields: str, content: bytes) -> bytes:
    return f"{header_fields} {len(content)}\n".encode() + content + b"\n"


ARC_V1_FILE = b"".join(
    [
        make_arc_record(
            "filedesc://one.arc 0 19960923142103 text/plain",
            b"1 0 Made Up\nURL IP-address Archive-date\n",
        ),
        make_arc_record(
            "http://a.example/with space 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP_OK_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(
            "dns:a.example 192.0.2.2 199611041421 text/dns",
            b"a.example. IN A 192.0.2.1",
        ),
        make_arc_record(
            "http://a.example/empty 192.0.2.1 19961104142105 no-type", HTTP_OK_HEADER
        ),
    ]
)
ARC_V2_FILE = b"".join(
    [
        make_arc_record(
            "filedesc://two.arc 0.0.0.0 19950923142103 text/plain 200 - - 0 two.arc",
            b"2 0 Made Up\nURL\n",
        ),
        make_arc_record(
            "http://b.example/ 192.0.2.3 19951104142103 text/html 200 fac069 - 209 two.arc",
            HTTP_OK_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(
            "http://b.example/empty 192.0.2.3 19971104142103 text/html 302 - /moved 400 two.arc",
            HTTP_OK_HEADER,
        ),
        make_arc_record(
            "http://b.example/large 192.0.2.3 19971104142104 image/png 200 - - 600 two.arc",
            HTTP_OK_HEADER + bytes(20 << 20),
        ),
    ]
)


def test_arc_v1_and_v2_round_trip_with_deduplicated_payloads(spark, tmp_path):
    files = {
        "one.arc": ARC_V1_FILE,
        "deeper/two.arc.gz": gzip.compress(ARC_V2_FILE),
        "notes.txt": "stray",
    }
    source = write_files(tmp_path / "old crawl", files)
    target = str(tmp_path / "new")
    assert (
        rows(
            convert_archives(spark, source, target), "n_records", "n_revisits", "damage"
        )
        == [(4, 1, None)] * 2
    )

    records = {
        row.url: row
        for row in read_warc(spark, target)
        .filter("record_type != 'warcinfo'")
        .collect()
    }
    urls = {row.record_id: url for url, row in records.items()}
    assert {
        url: (row.record_type, row.date, urls.get(row.refers_to), row.payload)
        for url, row in records.items()
    } == {
        "http://a.example/with%20space": (
            "revisit",
            "1996-11-04T14:21:03Z",
            "http://b.example/",
            b"",
        ),
        "dns:a.example": (
            "resource",
            "1996-11-04T14:21:00Z",
            None,
            b"a.example. IN A 192.0.2.1",
        ),
        "http://a.example/empty": ("response", "1996-11-04T14:21:05Z", None, b""),
        "http://b.example/": (
            "response",
            "1995-11-04T14:21:03Z",
            None,
            ADVERSARIAL_PAYLOAD,
        ),
        "http://b.example/empty": (
            "revisit",
            "1997-11-04T14:21:03Z",
            "http://a.example/empty",
            b"",
        ),
        "http://b.example/large": (
            "response",
            "1997-11-04T14:21:04Z",
            None,
            bytes(20 << 20),
        ),
    }
    digest = (
        f"sha1:{base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()}"
    )
    assert [
        row.http_headers for row in records.values() if row.payload_digest == digest
    ] == [HTTP_OK_HEADER.decode()] * 2

    warc_bytes = (tmp_path / "new/one.arc.warc.gz").read_bytes()
    assert gzip.decompress(warc_bytes).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert f"WARC-Profile: {REVISIT_PROFILE}\r\n".encode() in gzip.decompress(
        warc_bytes
    )
    convert_archives(spark, source, target)
    assert (tmp_path / "new/one.arc.warc.gz").read_bytes() == warc_bytes


def test_deduplication_breaks_ties_by_position_and_respects_min_revisit_bytes(
    spark, tmp_path
):
    source = write_files(
        tmp_path / "old", {"a.arc": ARC_V1_FILE * 2, "b.arc": ARC_V1_FILE}
    )
    report = convert_archives(spark, source, str(tmp_path / "new"), min_revisit_bytes=1)
    assert [row[1:] for row in rows(report, "arc_path", "n_records", "n_revisits")] == [
        (8, 1),
        (4, 1),
    ]


def test_corrupt_file_is_converted_up_to_first_error(spark, tmp_path):
    files = {
        "a.arc": ARC_V1_FILE[:-9],
        "b.arc.gz": gzip.compress(ARC_V1_FILE)[:-9],
        "c.arc": "<p>\n",
        "d.arc": "",
    }
    report = rows(
        convert_archives(
            spark, write_files(tmp_path / "old", files), str(tmp_path / "new")
        )
    )
    assert [row[2] for row in report][::2] == [3, 0]
    assert len(report) == 3 and all(row[4] for row in report)
    assert read_warc(spark, str(tmp_path / "new")).count() == sum(
        row[2] for row in report
    )


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    assert rows(convert_archives(spark, str(tmp_path), str(tmp_path / "new"))) == []
    assert rows(read_warc(spark, str(tmp_path / "new"))) == []


@pytest.mark.parametrize(
    ("right", "wrong"),
    [(b"1 0 Made", b"3 0 Made"), (b"19961104142105", b"19961304142105")],
)
def test_unknown_version_or_invalid_date_raises(right, wrong):
    with pytest.raises(CorruptArchiveError):
        list(read_arc_records(io.BytesIO(ARC_V1_FILE.replace(right, wrong))))


def test_modified_block_fails_digest_check():
    encoded = gzip.decompress(encode_record({"WARC-Type": "resource"}, b"right", 1))
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(read_warc_records(io.BytesIO(encoded.replace(b"right", b"wrong"))))
