"""Compact summaries of the flight table: quantile and cardinality sketches, busiest routes and a weighted sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.predicates import all_present
from skytally.operators.sampling import stratified_sample
from skytally.schema import FILE_COLUMNS, ROUTE_KEY
from skytally.sinks.datasets import Table

AIRCRAFT_SKETCHES = Table(
    "aircraft_sketches",
    {
        "OriginAirportID": "bigint",
        **FILE_COLUMNS,
        "n_flights": "bigint",
        "sketch": "binary",
    },
)

# HyperLogLog with 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
_SKETCH_LOG_REGISTERS = 13

_SAMPLE_COLUMNS = (
    "record_id",
    "file_year",
    "Reporting_Airline",
    "FlightDate",
    "DepDelayMinutes",
    "ArrDelayMinutes",
)


def delay_percentiles(flights: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per year and airline code using a mergeable sketch."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "ArrDelayMinutes", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        flights.filter(all_present("ArrDelayMinutes"))
        .groupBy("Year", "Reporting_Airline")
        .agg(
            F.count("*").alias("n_flights"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def sketch_aircraft(flights: DataFrame) -> DataFrame:
    """Build `aircraft_sketches` rows: a flight count and an HLL sketch of tail numbers per origin and monthly file."""
    # Hash the values first, because a string sketch would skip empty tail numbers.
    sketch = F.hll_sketch_agg(F.xxhash64("Tail_Number"), _SKETCH_LOG_REGISTERS)
    return (
        flights.filter(all_present("OriginAirportID", "Tail_Number"))
        .groupBy("OriginAirportID", *FILE_COLUMNS)
        .agg(F.count("*").alias("n_flights"), sketch.alias("sketch"))
    )


def count_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct aircraft per origin, by file year and overall (null `file_year`)."""
    grouping_sets = [["OriginAirportID", "file_year"], ["OriginAirportID"]]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n_flights").alias("n_flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_aircraft"),
    )


def busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes with at least `min_share` of a file year's flights.

    Each task's partial counts per route are already as small as a frequency sketch, so `est_flights` is exact.
    """
    routes = (
        flights.filter(all_present(*ROUTE_KEY))
        .groupBy("file_year", *ROUTE_KEY)
        .agg(F.count("*").alias("est_flights"))
    )
    routes = routes.withColumn(
        "year_flights", F.sum("est_flights").over(Window.partitionBy("file_year"))
    )
    frequent_routes = routes.filter(
        F.col("est_flights") / F.col("year_flights") >= min_share
    )
    return frequent_routes.select(
        "file_year", *ROUTE_KEY, "year_flights", "est_flights"
    )


def sample_by_airline(
    flights: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` flights per airline code and file year. Weights sum to the total flight count."""
    strata = ["file_year", "Reporting_Airline"]
    return stratified_sample(
        flights.select(*_SAMPLE_COLUMNS), strata, "record_id", sample_size, seed
    )
