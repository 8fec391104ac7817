"""Read the Parquet tables in a data directory with explicit schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skytally.schema import (
    AIRLINE_LOOKUP_COLUMNS,
    AIRPORT_LOOKUP_COLUMNS,
    FLIGHT_COLUMNS,
    to_ddl,
)

TABLE_COLUMNS = {
    "flights": FLIGHT_COLUMNS,
    "reissued_flights": FLIGHT_COLUMNS,
    "airlines": AIRLINE_LOOKUP_COLUMNS,
    "airports": AIRPORT_LOOKUP_COLUMNS,
    "lookup_files": {"path": "string", "content": "string"},
    "flight_files": {"path": "string", "header_line": "string"},
    "flight_lines": {"line_id": "bigint", "path": "string", "line": "string"},
    "flight_archives": {
        "archive_name": "string",
        "http_status": "int",
        "content": "binary",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `{data_dir}/{name}.parquet`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed flights table, with one row per flight report."""
    return read_table(spark, data_dir, "flights")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids running a job on Python workers."""
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))
