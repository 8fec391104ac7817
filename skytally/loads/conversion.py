"""Convert the raw zone to a directory of typed Parquet tables so downstream jobs do not have to parse CSV."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.audits.raw_files import inferred_columns
from skytally.schema import (
    AIRLINE_LOOKUP_COLUMNS,
    AIRPORT_LOOKUP_COLUMNS,
    FLIGHT_COLUMNS,
    REPORTED_COLUMNS,
)
from skytally.series.totals import flight_measures
from skytally.sinks.datasets import FolderDataset, Table
from skytally.sources.raw_text import read_raw_text_from_zone
from skytally.sources.raw_zone import AIRLINES_PATH, AIRPORTS_PATH, RawZone

TYPED_FLIGHTS = Table(
    "flights.parquet", FLIGHT_COLUMNS | {"path": "string"}, ("Year", "Month")
)

_TYPED_LOOKUPS = {
    AIRLINES_PATH: Table("airlines.parquet", AIRLINE_LOOKUP_COLUMNS),
    AIRPORTS_PATH: Table("airports.parquet", AIRPORT_LOOKUP_COLUMNS),
}

log = logging.getLogger(__name__)


def convert_flights(
    zone: RawZone, data_dir: str, all_columns: bool = False
) -> DataFrame:
    """Overwrite the flights table in `data_dir` with all raw zone rows and return the written table.

    Rows are partitioned by their own Year and Month, regardless of source file, and keep that file's `path`.
    `all_columns` also includes columns outside the declared schema. Inferring their types requires an extra scan.
    """
    dataset = FolderDataset(zone.spark, data_dir)
    extra_columns = _undeclared_columns(zone) if all_columns else {}
    table = replace(TYPED_FLIGHTS, columns=TYPED_FLIGHTS.columns | extra_columns)
    dataset.replace(
        table, zone.read_history(REPORTED_COLUMNS | extra_columns, numbered=True)
    )
    return dataset.read(table)


def convert_lookups(zone: RawZone, data_dir: str) -> None:
    """Overwrite the airlines and airports tables in `data_dir` from the raw zone lookup files."""
    dataset = FolderDataset(zone.spark, data_dir)
    for path, table in _TYPED_LOOKUPS.items():
        dataset.replace(table, zone.read_lookup_file(path, table.columns))


def summarize_periods(typed_flights: DataFrame) -> DataFrame:
    """Return the source file count, date range and totals for each partition of the converted flights."""
    return typed_flights.groupBy("Year", "Month").agg(
        F.count_distinct("path").alias("n_files"),
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
        *flight_measures(),
    )


def _undeclared_columns(zone: RawZone) -> dict[str, str]:
    """Infer types for columns outside the declared schema, skipping names that collide or are invalid identifiers."""
    columns = {}
    used_names = {name.lower() for name in TYPED_FLIGHTS.columns}
    for name, data_type in inferred_columns(read_raw_text_from_zone(zone)).items():
        if name.isidentifier() and name.lower() not in used_names:
            columns[name] = data_type
            used_names.add(name.lower())
        elif name not in REPORTED_COLUMNS:
            log.warning(
                "the column %r is left out: its name is taken or is not a plain word",
                name,
            )
    return columns
