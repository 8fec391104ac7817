"""Builders for small test inputs. All flights, airlines and airports are synthetic."""

import datetime
import io
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.plans.partitions import collect_partition_values
from skytally.schema import CORE_COLUMNS
from skytally.sinks.datasets import FolderDataset
from skytally.sources.lookups import Lookups
from skytally.sources.tables import TABLE_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
}

HEADER = ",".join(column for column in CORE_COLUMNS if column != "Tail_Number")

LOOKUP_FILES = {
    "raw/airlines.csv": 'Code,Description\r\n"AA","Alpha Air"\r\n"07","Seven, Inc."\r\n',
    "raw/airports.csv": 'Code,Description\r\n"1","Town, QA: One"\r\n"2","City, QB: Two"\r\n',
}


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def flight(
    date: str | None = "2024-01-10", file: tuple[int, int] | None = None, **columns
) -> dict:
    """Build a report with default values. `file` is the source file's (year, month), by default that of `date`."""
    flight_date = parse_date(date or "2024-01-10")
    file_year, file_month = file or (flight_date.year, flight_date.month)
    return {
        "file_year": file_year,
        "file_month": file_month,
        "Year": flight_date.year,
        "Quarter": (flight_date.month + 2) // 3,
        "Month": flight_date.month,
        "FlightDate": date and flight_date,
        "Reporting_Airline": "AA",
        "Tail_Number": "Z-1",
        "Flight_Number_Reporting_Airline": 1,
        "OriginAirportID": 1,
        "DestAirportID": 2,
        "CRSDepTime": 900,
        "CRSElapsedTime": 60,
        "Distance": 100,
        "DepDelayMinutes": 5,
        "ArrDelayMinutes": 7,
    } | columns


def make_flight_csv(*dates: str) -> str:
    """Build flight CSV text with one default report per date."""
    lines = (
        ",".join(str(flight(date)[column]) for column in HEADER.split(","))
        for date in dates
    )
    return "\n".join([HEADER, *lines, ""])


def make_arrow_table(name: str, records) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_COLUMNS[name].items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def make_flights_df(spark: SparkSession, *reports: dict) -> DataFrame:
    """Build a flights DataFrame, assigning a sequential record_id to reports that lack one."""
    records = (
        {"record_id": record_id} | report
        for record_id, report in enumerate(reports, start=1)
    )
    return spark.createDataFrame(make_arrow_table("flights", records))


def make_lookups(
    spark: SparkSession,
    airlines=(("AA", "Alpha Air"),),
    airports=((1, "Town, QA: One"), (2, "City, QB: Two")),
) -> Lookups:
    tables = (
        make_arrow_table(
            name,
            ({"Code": code, "Description": description} for code, description in pairs),
        )
        for name, pairs in {"airlines": airlines, "airports": airports}.items()
    )
    return Lookups.of(*map(spark.createDataFrame, tables))


def make_lookup_files_df(
    spark: SparkSession, contents: dict[str, str] = LOOKUP_FILES
) -> DataFrame:
    records = ({"path": path, "content": content} for path, content in contents.items())
    return spark.createDataFrame(make_arrow_table("lookup_files", records))


def make_zip(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive_row(name: str, content: bytes | str, http_status: int = 200) -> dict:
    """Build an archive row. String content is zipped as the only CSV member, along with a readme."""
    zip_bytes = (
        make_zip({"flights.csv": content, "readme.html": "hello"})
        if isinstance(content, str)
        else content
    )
    return {"archive_name": name, "http_status": http_status, "content": zip_bytes}


def make_archives_df(spark: SparkSession, *archive_rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("flight_archives", archive_rows))


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_data_folder(root: Path, **tables) -> str:
    """Write all source tables to `root` as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), root / f"{name}.parquet"
        )
    return str(root)


def snapshot_mtimes(root: Path | str) -> dict[str, int]:
    """Return the modification time of every non-hidden file under `root`, keyed by relative path."""
    files = (file for file in Path(root).rglob("[!._]*") if file.is_file())
    return {str(file.relative_to(root)): file.stat().st_mtime_ns for file in files}


class Outage(Exception):
    """A simulated storage failure."""


class FailingDataset(FolderDataset):
    """A dataset that injects a failure before or just after each write to the given tables."""

    def __init__(
        self, dataset: FolderDataset, *failing_tables: str, after_writing: bool = False
    ) -> None:
        super().__init__(dataset.spark, dataset.root)
        self.failing = failing_tables
        self.after_writing = after_writing

    def _save(self, writer, table) -> None:
        if self.after_writing or table.name not in self.failing:
            super()._save(writer, table)
        if table.name in self.failing:
            raise Outage(table.name)


class CommitFailingDataset(FolderDataset):
    """A dataset whose rewrites fail after deleting the old partitions but before committing the new ones."""

    def replace_partitions(self, table, df, emptied=()) -> None:
        super().replace_partitions(
            table, df.limit(0), emptied=collect_partition_values(df, table.partition_by)
        )
        raise Outage(table.name)
