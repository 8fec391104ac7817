"""Parser for legacy ARC web archives (v1 and v2). Each record is a header line and a payload of declared length."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

MAX_LINE_BYTES = 16 << 20

# Crawlers left spaces in URLs and content types, so the pattern anchors on the date to separate the fields.
_COMMON_FIELDS = (
    rb"(?P<url>.*?) (?P<address>\S+) (?P<date>\d{12,17}) (?P<content_type>.*?)"
)
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d+)\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?:\d+|-) (?P<checksum>\S+) \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}


class CorruptArchiveError(ValueError):
    """Raised when a corrupt record prevents reading the rest of an archive."""


class ArcRecord(NamedTuple):
    """An ARC record. `offset` is the header's byte offset in the uncompressed file, and `date` is in ISO 8601."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    checksum: str | None
    content: bytes


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield a file's records, starting with the `filedesc` record that declares the version of subsequent headers."""
    version, position = None, 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        is_filedesc = line.startswith(b"filedesc://")
        if is_filedesc:
            header = _HEADER_LINES[2].fullmatch(line) or _HEADER_LINES[1].fullmatch(
                line
            )
        else:
            header = version and _HEADER_LINES[version].fullmatch(line)
        if not header:
            raise CorruptArchiveError(f"no ARC header line at byte {offset}")
        content = read_exactly(stream, int(header["length"]))
        position += len(content)
        if is_filedesc:
            if content[:2] not in (b"1 ", b"2 "):
                raise CorruptArchiveError(f"unknown ARC version at byte {offset}")
            version = int(content[:1])
        url, address, content_type = (
            _escape_non_printable(header[name])
            for name in ("url", "address", "content_type")
        )
        checksum = header.groupdict().get("checksum", b"-")
        checksum = None if checksum == b"-" else _escape_non_printable(checksum)
        yield ArcRecord(
            offset,
            url.replace(" ", "%20"),
            address,
            _to_iso_timestamp(header["date"]),
            content_type,
            checksum,
            content,
        )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so memory use is bounded by the file size even if `length` is corrupt."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, 1 << 24))):
            raise CorruptArchiveError(
                f"the last record lacks {length} of its declared bytes"
            )
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _escape_non_printable(field: bytes) -> str:
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _to_iso_timestamp(digits: bytes) -> str:
    """Convert YYYYMMDDhhmmss to ISO 8601, allowing for old crawlers that omitted seconds or added milliseconds."""
    parts = (
        digits[:4],
        digits[4:6],
        digits[6:8],
        digits[8:10],
        digits[10:12],
        digits[12:14] or b"0",
    )
    try:
        return f"{datetime(*map(int, parts)).isoformat()}Z"
    except ValueError as error:
        raise CorruptArchiveError(f"{digits.decode()} is no date") from error
