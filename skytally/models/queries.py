"""Model queries over the flights in a data directory. Predictive models train on the history and test on later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.models import change_points, late_arrival
from skytally.models.explanatory import (
    assign_airport_clusters,
    fit_arrival_delay_regressions,
    estimate_delay_effects,
)
from skytally.models.forecast import forecast_airlines
from skytally.months import FIRST_DAY_AFTER_HISTORY
from skytally.sinks.datasets import create_scratch_dataset
from skytally.sources.tables import read_flights


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the late-arrival model, then score every later flight using its schedule features."""
    flights = read_flights(spark, data_dir)
    dataset = create_scratch_dataset(spark)
    late_arrival.train(
        flights.filter(F.col("FlightDate") < FIRST_DAY_AFTER_HISTORY), dataset
    )
    return late_arrival.score(
        flights.filter(F.col("FlightDate") >= FIRST_DAY_AFTER_HISTORY), dataset
    )


def fit_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance per airline, and evaluate on later flights."""
    return fit_arrival_delay_regressions(
        read_flights(spark, data_dir), FIRST_DAY_AFTER_HISTORY
    )


def fit_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of airline, airport, hour and month on departure delay, in minutes."""
    return estimate_delay_effects(read_flights(spark, data_dir))


def forecast_airline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airline's daily flights and arrival delay for the four weeks after the history, with actuals."""
    return forecast_airlines(read_flights(spark, data_dir), FIRST_DAY_AFTER_HISTORY)


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four peer groups by size and delay, so that reports can compare similar airports."""
    return assign_airport_clusters(read_flights(spark, data_dir))


def airport_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each airport's history into periods of stable on-time performance."""
    return change_points.detect_stable_periods(read_flights(spark, data_dir))
