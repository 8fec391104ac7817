"""Read flight files as unparsed text for the raw zone audits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.csv_text import is_blank
from skytally.sources.raw_zone import FLIGHT_FILE_GLOB, FLIGHT_FILE_PATTERN, RawZone
from skytally.sources.tables import read_table


@dataclass(frozen=True)
class RawText:
    """Unparsed flight data: `files` as (path, header_line) and non-blank data `lines` as (line_id, path, line)."""

    files: DataFrame
    lines: DataFrame


def read_raw_text(spark: SparkSession, data_dir: str) -> RawText:
    """Read the `flight_files` and `flight_lines` tables, excluding blank lines and non-flight files."""
    is_flight_file = F.col("path").rlike(rf"\A{FLIGHT_FILE_PATTERN}\z")
    return RawText(
        read_table(spark, data_dir, "flight_files").filter(is_flight_file),
        read_table(spark, data_dir, "flight_lines").filter(
            is_flight_file & ~is_blank(F.col("line"))
        ),
    )


def read_raw_text_from_zone(zone: RawZone) -> RawText:
    """Read flight files from the raw zone. Each volume has its own header, so it is treated as a separate file."""
    files = zone.files(FLIGHT_FILE_GLOB)
    path = zone.relative_path(F.col("file")).alias("path")
    return RawText(
        files.headers().select(path, "header_line"),
        files.records().select(
            F.monotonically_increasing_id().alias("line_id"), path, "line"
        ),
    )
