"""Network analysis queries over the flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.network.routes import (
    compute_airport_centrality,
    find_earliest_arrivals,
    find_fewest_legs,
    find_largest_hub,
    find_monthly_components,
)
from skytally.sources.tables import read_flights


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality per year, indicating where delays would propagate from."""
    return compute_airport_centrality(read_flights(spark, data_dir))


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs, and their total miles, between airport pairs in each airline's network."""
    return find_fewest_legs(read_flights(spark, data_dir))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's monthly network to identify disconnected groups of airports."""
    return find_monthly_components(read_flights(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the largest hub on each day, using actual flight times."""
    flights = read_flights(spark, data_dir)
    return find_earliest_arrivals(flights, find_largest_hub(flights))
