"""Extract a data directory's downloaded archives in plain Python, as a reference for testing the landing step."""

import io
import re
import zipfile
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import make_arrow_table


@dataclass
class ExtractedArchive:
    name: str
    month: tuple[int, int] | tuple[None, None]
    downloaded: bool
    members: list[bytes] | None

    @property
    def lines(self) -> list[str]:
        return split_lines(self.members[-1].decode())


def split_lines(text: str) -> list[str]:
    lines = re.split("\r?\n", text)
    return lines if lines[-1] else lines[:-1]


def extract_archives(data_dir: str) -> list[ExtractedArchive]:
    archives = []
    for row in pq.read_table(f"{data_dir}/flight_archives.parquet").to_pylist():
        name, members = row["archive_name"], None
        candidate_months = (
            (year, month) for year in range(2015, 2030) for month in range(1, 13)
        )
        month = next(
            (
                month
                for month in candidate_months
                if name.endswith("_%d_%d.zip" % month)
            ),
            (None, None),
        )
        if row["http_status"] == 200 and zipfile.is_zipfile(io.BytesIO(row["content"])):
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = [
                archive.read(member)
                for member in archive.namelist()
                if member.endswith(".csv")
            ]
        archives.append(
            ExtractedArchive(name, month, row["http_status"] == 200, members)
        )
    return archives


def get_valid_archives(data_dir: str, months) -> list[ExtractedArchive]:
    return [
        archive
        for archive in extract_archives(data_dir)
        if archive.members and archive.month in months
    ]


def to_line_tables(archives: list[ExtractedArchive]) -> dict[str, pa.Table]:
    """Build the `flight_files` and `flight_lines` tables, treating each archive as a separate CSV file."""
    lines_by_path = {
        f"raw/flights/volumes/{index}.csv": archive.lines
        for index, archive in enumerate(archives)
    }
    files = (
        {"path": path, "header_line": lines[0]}
        for path, lines in lines_by_path.items()
        if lines
    )
    lines = (
        {"line_id": 0, "path": path, "line": line}
        for path, lines in lines_by_path.items()
        for line in lines[1:]
    )
    return {
        "flight_files": make_arrow_table("flight_files", files),
        "flight_lines": make_arrow_table("flight_lines", lines),
    }
