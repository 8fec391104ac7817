"""Approximate queries on the flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.estimates import summaries
from skytally.sinks.datasets import create_scratch_dataset
from skytally.sources.tables import read_flights


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper percentiles of arrival delay per airline and year, which totals and means hide."""
    return summaries.delay_percentiles(read_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per origin airport and monthly file, then merge them to estimate distinct aircraft per origin."""
    dataset = create_scratch_dataset(spark)
    dataset.replace(
        summaries.AIRCRAFT_SKETCHES,
        summaries.sketch_aircraft(read_flights(spark, data_dir)),
    )
    return summaries.count_aircraft(dataset.read(summaries.AIRCRAFT_SKETCHES))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with at least 0.2% of each year's flights."""
    return summaries.busiest_routes(read_flights(spark, data_dir))


def sample_flights_by_airline(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted stratified sample that covers small and large airlines equally."""
    return summaries.sample_by_airline(read_flights(spark, data_dir), seed=seed)
