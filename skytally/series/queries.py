"""Queries that build the dimensions, enriched fact table and daily series from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.schema import AIRLINE, DEST, ORIGIN
from skytally.series.enrich import enrich_flights
from skytally.series.newest_reports import get_latest_reports
from skytally.series.preview import preview
from skytally.series.revisions import find_revised_rows
from skytally.series.totals import series_totals, stacked_totals
from skytally.sources.lookup_files import parse_airlines, parse_airports
from skytally.sources.lookups import (
    read_lookups,
    to_airline_dimension,
    to_airport_dimension,
)
from skytally.sources.tables import read_flights, read_table


def airline_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension from the downloaded lookup file, keeping every row."""
    return to_airline_dimension(
        parse_airlines(read_table(spark, data_dir, "lookup_files"))
    )


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension from the downloaded lookup file, extracting names from the descriptions."""
    return to_airport_dimension(
        parse_airports(read_table(spark, data_dir, "lookup_files"))
    )


def enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with their airline, origin and destination names."""
    return enrich_flights(read_flights(spark, data_dir), read_lookups(spark, data_dir))


def series_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and delay minutes by day and airline."""
    return series_totals(
        read_flights(spark, data_dir), read_lookups(spark, data_dir), AIRLINE
    )


def series_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and delay minutes by day and origin airport."""
    return series_totals(
        read_flights(spark, data_dir), read_lookups(spark, data_dir), ORIGIN
    )


def series_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and delay minutes by departure day and destination airport."""
    return series_totals(
        read_flights(spark, data_dir), read_lookups(spark, data_dir), DEST
    )


def series_unique_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three series with deduplicated lookups, so duplicate codes do not inflate the totals."""
    return stacked_totals(
        read_flights(spark, data_dir), read_lookups(spark, data_dir).unique()
    )


def series_newest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three series after applying reissued files, counting only each flight's latest report."""
    flights = get_latest_reports(
        read_flights(spark, data_dir), read_table(spark, data_dir, "reissued_flights")
    )
    return stacked_totals(flights, read_lookups(spark, data_dir).unique())


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series rows revised by later files, with their originally published and current totals."""
    return find_revised_rows(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def preview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows of each series for review before publishing."""
    return preview(read_flights(spark, data_dir), read_lookups(spark, data_dir))
