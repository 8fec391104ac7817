"""Flight counts and delay totals by airline, origin and destination name.

Each series aggregates the enriched fact table, where a duplicate lookup code fans out a flight in all three series.
Building that table would add three long strings to every flight and hash them. Instead, flights carry numeric
surrogate keys and a weight for the join fan-out, and the names are joined back after aggregation.
Partial aggregation limits the single shuffle to one row per day and name from each task, regardless of airport skew.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.plans.joins import broadcast_if_small
from skytally.schema import ALL_SERIES, DAY_COLUMNS, MEASURES, Series
from skytally.sources.lookups import Lookups

# Unique key of the three daily series when they are stacked in one DataFrame.
STACKED_KEY = ("series", *DAY_COLUMNS, "name")


def flight_measures(weight: Column | int = 1) -> list[Column]:
    """Return weighted count and delay aggregates. All flights count; a delay sum is null only if all inputs are."""
    return [
        F.sum(F.lit(weight)).alias("n_flights"),
        F.sum(F.col("ArrDelayMinutes") * weight).alias("total_mins_delay_arr"),
        F.sum(F.col("DepDelayMinutes") * weight).alias("total_mins_delay_dep"),
    ]


def summed_measures() -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def arr_delay_per_flight() -> Column:
    """Compute arrival delay per flight from aggregated totals. The denominator includes flights with a null delay."""
    return (F.col("total_mins_delay_arr") / F.col("n_flights")).alias(
        "arr_delay_per_flight"
    )


def series_totals(
    flights: DataFrame,
    lookups: Lookups,
    series: Series,
    by: Collection[str] = DAY_COLUMNS,
) -> DataFrame:
    """Aggregate the measures of one series by name and the flight columns in `by` (daily grain by default)."""
    keyed_df = _with_name_ids(flights, lookups, [series]).withColumnRenamed(
        series.label, "name_id"
    )
    return _aggregate_by_name(
        keyed_df, lookups.of_series(series), by
    ).withColumnRenamed("name", series.name_column)


def stacked_totals(
    flights: DataFrame,
    lookups: Lookups,
    by: Collection[str] = DAY_COLUMNS,
    series: Collection[Series] = ALL_SERIES,
) -> DataFrame:
    """Aggregate multiple series in a single scan of the flights, returning rows of (series, *by, name, *measures)."""
    id_columns = [*by, "ArrDelayMinutes", "DepDelayMinutes", "weight"]
    labels = [dim.label for dim in series]
    keyed_df = _with_name_ids(flights, lookups, series).unpivot(
        id_columns, labels, "series", "name_id"
    )
    names = lookups.airlines.select("name").union(lookups.airports.select("name"))
    return _aggregate_by_name(keyed_df, names, ["series", *by])


def _name_id() -> Column:
    """Hash `name` into a surrogate key. Hashing needs no coordination; `_build_name_lookup` checks for collisions."""
    return F.when(F.col("name").isNotNull(), F.xxhash64("name")).alias("name_id")


def _with_name_ids(
    flights: DataFrame, lookups: Lookups, series: Collection[Series]
) -> DataFrame:
    """Add a name ID column under each series' label, and `weight`, the number of enriched rows each row represents.

    Dimensions outside `series` are joined only for their duplicate codes. If there are none, Spark eliminates
    those joins at runtime.
    """
    weight, name_id = F.lit(1), _name_id()
    for dim in ALL_SERIES:
        lookup = lookups.of_series(dim)
        count_column = f"{dim.label}_copies"
        if dim in series:
            code_counts = (
                lookup.groupBy("code", name_id)
                .count()
                .toDF(dim.code_column, dim.label, count_column)
            )
        else:
            code_counts = (
                lookup.groupBy("code")
                .count()
                .filter("count > 1")
                .toDF(dim.code_column, count_column)
            )
        flights = flights.join(broadcast_if_small(code_counts), dim.code_column, "left")
        weight *= F.coalesce(count_column, F.lit(1))
    return flights.withColumn("weight", weight)


def _aggregate_by_name(
    keyed_df: DataFrame, names: DataFrame, by: Collection[str]
) -> DataFrame:
    totals = keyed_df.groupBy(*by, "name_id").agg(*flight_measures(F.col("weight")))
    return totals.join(
        broadcast_if_small(_build_name_lookup(names)), "name_id", "left"
    ).select(*by, "name", *MEASURES)


def _build_name_lookup(names: DataFrame) -> DataFrame:
    """Build a lookup from `name_id` to `name`. A hash collision fails the job instead of merging distinct names."""
    min_name, max_name = F.min("name"), F.max("name")
    collision_error = F.raise_error(
        F.format_string(
            "the names '%s' and '%s' have the same hash", min_name, max_name
        )
    )
    return names.groupBy(_name_id()).agg(
        F.when(min_name != max_name, collision_error).otherwise(min_name).alias("name")
    )
