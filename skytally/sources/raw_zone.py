"""Read the raw zone, which stores the source CSV files unmodified.

{root}/raw/flights/{year}/{MM}.csv    one month: a file, or a directory of part files (volumes)
{root}/raw/airlines.csv
{root}/raw/airports.csv
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.months import FileMonth
from skytally.schema import AIRLINE_LOOKUP_COLUMNS, AIRPORT_LOOKUP_COLUMNS, CORE_COLUMNS
from skytally.sources.csv_files import CsvFiles, percent_decode, read_csv_file
from skytally.sources.lookups import Lookups
from skytally.storage import folders

FLIGHTS_PATH = "raw/flights"
AIRLINES_PATH = "raw/airlines.csv"
AIRPORTS_PATH = "raw/airports.csv"
LOOKUP_PATHS = (AIRLINES_PATH, AIRPORTS_PATH)

# Glob and regex for flight files. Other extensions and more deeply nested paths are ignored.
FLIGHT_FILE_GLOB = "raw/flights/*/*.csv"
FLIGHT_FILE_PATTERN = r"raw/flights/[^/]*/[^/]*\.csv"

_MONTH_PATTERN = r"^raw/flights/([0-9]{4})/(0[1-9]|1[0-2])\.csv$"


def month_path(month: FileMonth) -> str:
    """Return the path of a month's flight data, relative to the root."""
    return f"{FLIGHTS_PATH}/{month.year}/{month.month:02d}.csv"


class RawZone:
    """Reads the raw zone under `root`, the directory or bucket that contains `raw/`.

    Flight records include the source file columns `path`, `file_year` and `file_month`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = folders.qualify_path(spark, f"{root}/").rstrip("/")

    def location(self, path: str) -> str:
        """Return the fully qualified location of a root-relative path."""
        return f"{self.root}/{path}"

    def has(self, path: str) -> bool:
        """Return whether a root-relative path exists."""
        return folders.exists(self.spark, self.location(path))

    def months(self) -> list[FileMonth]:
        """List the landed months, oldest first."""
        paths = (
            f"{FLIGHTS_PATH}/{year}/{name}"
            for year in folders.list_names(self.spark, self.location(FLIGHTS_PATH))
            for name in folders.list_names(
                self.spark, self.location(f"{FLIGHTS_PATH}/{year}")
            )
        )
        return [
            FileMonth(*map(int, match.groups()))
            for path in paths
            if (match := re.match(_MONTH_PATTERN, path))
        ]

    def relative_path(self, uri: Column) -> Column:
        """Convert a source file URI to a root-relative path."""
        return F.substr(percent_decode(uri), F.lit(len(self.root) + 2))

    def flight_path(self, uri: Column) -> Column:
        """Extract the flight file path from a file or volume URI, or an empty string if it does not match."""
        return F.regexp_extract(
            self.relative_path(uri), rf"\A({FLIGHT_FILE_PATTERN})(?:/[^/]+)?\z", 1
        )

    def files(self, *globs: str) -> CsvFiles:
        """Return the files matching root-relative paths or globs, including all volumes. The result may be empty."""
        absolute_globs = (f"{folders.escape_glob(self.root)}/{glob}" for glob in globs)
        return CsvFiles(
            self.spark,
            (
                match
                for glob in absolute_globs
                for match in folders.expand_glob(self.spark, glob)
            ),
        )

    def read_flights(
        self,
        files: CsvFiles,
        columns: Mapping[str, str] = CORE_COLUMNS,
        numbered: bool = False,
    ) -> DataFrame:
        """Read flights from the given files using each file's own header. `numbered` adds a `record_id`."""
        path = self.flight_path(F.col("file"))
        year, month = (
            F.regexp_extract(path, _MONTH_PATTERN, group).try_cast("int")
            for group in (1, 2)
        )
        return files.read(
            columns, {"path": path, "file_year": year, "file_month": month}, numbered
        )

    def read_history(
        self, columns: Mapping[str, str] = CORE_COLUMNS, numbered: bool = False
    ) -> DataFrame:
        """Read flights from all landed files, across all years."""
        return self.read_flights(
            CsvFiles(self.spark, self._required(FLIGHT_FILE_GLOB)), columns, numbered
        )

    def read_months(
        self,
        months: Iterable[FileMonth],
        columns: Mapping[str, str] = CORE_COLUMNS,
        numbered: bool = False,
    ) -> DataFrame:
        """Read the given months' files without filtering by flight date. No other files are listed or opened."""
        files = CsvFiles(
            self.spark,
            (
                location
                for month in months
                for location in self._required(month_path(month))
            ),
        )
        return self.read_flights(files, columns, numbered)

    def read_month(
        self,
        year: int | str,
        month: int | str,
        columns: Mapping[str, str] = CORE_COLUMNS,
    ) -> DataFrame:
        """Read one month's flight file. Raise before reading any data if the month is invalid or missing."""
        return self.read_months([FileMonth.of(year, month)], columns)

    def read_lookup_file(self, path: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a landed lookup file with the given schema."""
        (location,) = self._required(path)
        return read_csv_file(self.spark, location, columns)

    def read_lookups(self) -> Lookups:
        """Read the most recently landed airline and airport lookups."""
        return Lookups.of(
            self.read_lookup_file(AIRLINES_PATH, AIRLINE_LOOKUP_COLUMNS),
            self.read_lookup_file(AIRPORTS_PATH, AIRPORT_LOOKUP_COLUMNS),
        )

    def _required(self, glob: str) -> list[str]:
        if not (locations := self.files(glob).locations):
            raise FileNotFoundError(f"{self.location(glob)} has not been landed")
        return locations
