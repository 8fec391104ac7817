"""Reports about routes and their scheduled services."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    MINUTES_PER_DAY,
    departure_epoch_minutes,
    has_valid_departure_time,
    is_cancelled,
    is_diverted,
    month_start,
)
from skytally.functions.predicates import all_present
from skytally.operators.combining import count_within_partitions
from skytally.operators.percentiles import exact_percentiles
from skytally.operators.sequences import with_run_length, with_distance_to_next_match
from skytally.plans.joins import broadcast_if_few, broadcast_if_small
from skytally.plans.lineage import checkpoint
from skytally.plans.partitions import repartition_by_keys
from skytally.schema import DEST, ORIGIN, ROUTE_KEY
from skytally.series.enrich import with_names
from skytally.series.totals import (
    arr_delay_per_flight,
    flight_measures,
    summed_measures,
)
from skytally.sources.lookups import Lookups, airport_region

AIRLINE_ROUTE_KEY = ("Reporting_Airline", *ROUTE_KEY)
SERVICE_KEY = ("Reporting_Airline", "Flight_Number_Reporting_Airline", *ROUTE_KEY)

# Departures are partitioned into time blocks of this length to limit skew from busy routes.
_BLOCK_MINUTES = 32 * MINUTES_PER_DAY


def route_summary(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Return airport names, traffic, and mean, median and 90th percentile arrival delay per year and directed route."""
    keys = ["Year", *ROUTE_KEY]
    valid_flights = flights.filter(all_present(*keys))
    delay_stats = exact_percentiles(
        valid_flights,
        keys,
        "ArrDelayMinutes",
        percents=[50, 90],
        category="Reporting_Airline",
    )
    return with_names(delay_stats, lookups.unique(), [ORIGIN, DEST]).select(
        *keys,
        ORIGIN.name_column,
        DEST.name_column,
        F.col("n_rows").alias("n_flights"),
        F.col("n_categories").alias("n_airlines"),
        *(
            F.col(statistic).alias(f"{statistic}_arr_delay")
            for statistic in ("mean", "p50", "p90")
        ),
    )


def chronically_late(
    flights: DataFrame, severe_delay_minutes: int = 30, min_flights: int = 10
) -> DataFrame:
    """Find months when most of a service's flights were cancelled or severely delayed, with the consecutive month count.

    A service flies once a day, so only the latest record per day is kept. Deduplication shuffles every record, so
    service-months with too few cancelled or severely delayed records to qualify (nearly all) are filtered out first.
    """
    is_disrupted = is_cancelled() | (F.col("ArrDelayMinutes") > severe_delay_minutes)
    service_month_key = [*SERVICE_KEY, "month_start"]
    records = flights.filter(all_present(*SERVICE_KEY, "FlightDate")).select(
        "*", month_start()
    )
    candidates = (
        records.filter(is_disrupted)
        .groupBy(service_month_key)
        .count()
        .filter(F.col("count") * 2 > min_flights)
    )
    daily = (
        records.join(
            broadcast_if_few(checkpoint(candidates)), service_month_key, "left_semi"
        )
        .groupBy(*service_month_key, "FlightDate")
        .agg(F.max_by(is_disrupted, "record_id").alias("is_bad"))
    )
    chronic_months = (
        daily.groupBy(service_month_key)
        .agg(F.count("*").alias("n_flights"), F.count_if("is_bad").alias("n_bad"))
        .filter(
            (F.col("n_flights") >= min_flights)
            & (F.col("n_bad") * 2 > F.col("n_flights"))
        )
    )
    return with_run_length(
        chronic_months, SERVICE_KEY, _month_index(), "months_running"
    )


def service_periods(flights: DataFrame) -> DataFrame:
    """Find each run of consecutive calendar months an airline flew a route, showing launches, seasons and closures."""
    flown = flights.filter(
        all_present(*AIRLINE_ROUTE_KEY, "FlightDate") & ~is_cancelled()
    )
    monthly = with_run_length(
        flown.groupBy(*AIRLINE_ROUTE_KEY, month_start()).count(),
        AIRLINE_ROUTE_KEY,
        _month_index(),
        "n",
    )
    return monthly.groupBy(
        *AIRLINE_ROUTE_KEY,
        F.add_months("month_start", 1 - F.col("n")).alias("first_month"),
    ).agg(
        F.max("month_start").alias("last_month"),
        F.count("*").alias("n_months"),
        F.sum("count").alias("n_flights"),
    )


def rebooking_waits(
    flights: DataFrame, max_wait_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Count total and rebookable cancellations per airline code and month, with the mean rebooking wait.

    The wait is the scheduled time until the airline's next flight on the same route that was neither cancelled nor
    diverted. A cancellation is rebookable if that flight is within `max_wait_minutes`. Cancellations add no minutes
    to the delay series, although they affect passengers the most.
    """
    departures = flights.filter(
        all_present(*AIRLINE_ROUTE_KEY, "FlightDate") & has_valid_departure_time()
    ).select(
        *AIRLINE_ROUTE_KEY,
        month_start(),
        departure_epoch_minutes().alias("due_out"),
        is_cancelled().alias("cancelled"),
        (~(is_cancelled() | is_diverted())).alias("completed"),
    )
    minute_totals = (
        repartition_by_keys(
            count_within_partitions(departures, "n"), [*AIRLINE_ROUTE_KEY, "due_out"]
        )
        .groupBy(*AIRLINE_ROUTE_KEY, "month_start", "due_out")
        .agg(
            F.sum(F.col("n") * F.col("cancelled").cast("int")).alias("n"),
            F.bool_or("completed").alias("completed"),
        )
    )
    waits = with_distance_to_next_match(
        minute_totals,
        AIRLINE_ROUTE_KEY,
        "due_out",
        F.col("completed"),
        max_wait_minutes,
        _BLOCK_MINUTES,
    )
    n_rebookable = F.sum(F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0))
    return (
        waits.filter("n > 0")
        .groupBy("Reporting_Airline", "month_start")
        .agg(
            F.sum("n").alias("n_cancelled"),
            n_rebookable.alias("n_rebookable"),
            F.try_divide(F.sum(F.col("wait") * F.col("n")), n_rebookable).alias(
                "mean_wait_mins"
            ),
        )
    )


def region_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate quarterly flights and delay by origin and destination region, using the published airport lookup.

    A code listed in several regions maps to the first in sort order, and a code without a region maps to null,
    so the joins neither drop nor duplicate flights.
    """
    quarter_key = ["Year", "Quarter"]
    region_cols = dict(zip(ROUTE_KEY, ("origin_region", "dest_region")))
    region_lookup = airports.groupBy("Code").agg(
        F.min(airport_region(F.col("Description")))
    )
    routes = flights.groupBy(*quarter_key, *ROUTE_KEY).agg(*flight_measures())
    for join_key, region_col in region_cols.items():
        routes = routes.join(
            broadcast_if_small(region_lookup.toDF(join_key, region_col)),
            join_key,
            "left",
        )
    return (
        routes.groupBy(*quarter_key, *region_cols.values())
        .agg(*summed_measures())
        .select("*", arr_delay_per_flight())
    )


def _month_index() -> Column:
    return F.year("month_start") * 12 + F.month("month_start")
