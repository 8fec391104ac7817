"""Read downloaded lookup files as (path, content) rows and parse them without landing them first."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schema import AIRLINE_LOOKUP_COLUMNS, AIRPORT_LOOKUP_COLUMNS
from skytally.sources.csv_files import parse_csv_texts
from skytally.sources.lookups import Lookups
from skytally.sources.raw_zone import AIRLINES_PATH, AIRPORTS_PATH, LOOKUP_PATHS


def read_lookup_files(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read `airlines.csv` and `airports.csv` from a download directory, keyed by their target raw zone paths."""
    locations = [f"{download_dir}/{path.removeprefix('raw/')}" for path in LOOKUP_PATHS]
    files_df = spark.read.format("binaryFile").load(locations)
    path = F.concat(F.lit("raw/"), "_metadata.file_name")
    return files_df.select(path.alias("path"), F.col("content").cast("string"))


def parse_airlines(lookup_files_df: DataFrame) -> DataFrame:
    """The airline file as rows of (Code, Description)."""
    return _parse_lookup_file(lookup_files_df, AIRLINES_PATH, AIRLINE_LOOKUP_COLUMNS)


def parse_airports(lookup_files_df: DataFrame) -> DataFrame:
    """The airport file as rows of (Code, Description); a code that is no number is null."""
    return _parse_lookup_file(lookup_files_df, AIRPORTS_PATH, AIRPORT_LOOKUP_COLUMNS)


def parse_lookups(lookup_files_df: DataFrame) -> Lookups:
    """Parse the airline and airport files into `Lookups`."""
    return Lookups.of(parse_airlines(lookup_files_df), parse_airports(lookup_files_df))


def _parse_lookup_file(
    lookup_files_df: DataFrame, path: str, columns: Mapping[str, str]
) -> DataFrame:
    return parse_csv_texts(
        lookup_files_df.filter(F.col("path") == path).select("content"), columns
    )
