"""Single-file I/O from Python tasks using Arrow filesystems.

Spark's readers and writers handle all table I/O. Tasks open files directly only for operations Spark does not
support: writing raw bytes under a specific file name, streaming a file, or reading just its beginning.
Locations must be fully qualified and not percent-encoded, as returned by `folders.qualify_path`.
"""

import io
import posixpath
import uuid
from collections.abc import Iterable
from functools import cache

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

CHUNK_BYTES = 1 << 20


class TaskFileReader:
    """Reads and writes files within a task, caching one connection per filesystem."""

    def __init__(self) -> None:
        self._connect = cache(fs.FileSystem.from_uri)

    def open(self, location: str) -> io.BufferedReader:
        """Open a file as a buffered binary stream, without decompressing it."""
        filesystem, path = self._resolve(location)
        return io.BufferedReader(
            filesystem.open_input_stream(path, compression=None), CHUNK_BYTES
        )

    def first_line(self, location: str) -> str:
        """Return the first line that is not empty or all spaces, without its trailing LF or CRLF."""
        filesystem, path = self._resolve(location)
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace", newline="\n"
        ) as stream:
            lines = (line.removesuffix("\n").removesuffix("\r") for line in stream)
            return next((line for line in lines if line.strip(" ")), "")

    def write(self, location: str, chunks: Iterable[bytes], staging_dir: str) -> None:
        """Write a file atomically, so task retries and speculative execution are safe.

        Each attempt writes to its own temporary file in `staging_dir`, then moves it to the final location.
        """
        filesystem, path = self._resolve(location)
        _, temp_path = self._resolve(f"{staging_dir}/{uuid.uuid4().hex}")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            stream.writelines(chunks)
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(temp_path, path)

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, remainder = location.split(":", 1)
        authority, path = remainder.removeprefix("//").split("/", 1)
        filesystem, root = self._connect(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return filesystem, f"{root.rstrip('/')}/{path}"
