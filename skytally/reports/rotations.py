"""Reports on aircraft rotations: utilization, turnarounds and delay propagation between consecutive legs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import (
    LATE_MINUTES,
    MINUTES_PER_DAY,
    count_days_of_month,
    departure_epoch_minutes,
    has_valid_departure_time,
    is_cancelled,
    month_start,
    normalized_tail_number,
)
from skytally.functions.predicates import all_present
from skytally.operators.combining import keep_latest_within_partitions
from skytally.operators.sequences import with_unbounded_lag, with_bounded_lag
from skytally.plans.partitions import repartition_by_keys
from skytally.schema import ROUTE_KEY

AIRCRAFT_KEY = ("Reporting_Airline", "Tail_Number")

_LEG_COLUMNS = (*ROUTE_KEY, "CRSElapsedTime", "DepDelayMinutes", "ArrDelayMinutes")
_PREVIOUS_LEG_COLUMNS = ("record_id", "DestAirportID", "due_in", "ArrDelayMinutes")

# A placeholder tail number such as UNKNOWN can cover a whole fleet, so keys are split into time blocks to limit skew.
_BLOCK_MINUTES = 64 * MINUTES_PER_DAY


def turnarounds(
    flights: DataFrame, max_ground_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Compute planned and actual ground time for legs that depart from the aircraft's previous destination.

    `inherited_mins` is the departure delay, capped at the previous leg's arrival delay.
    """
    legs = with_unbounded_lag(
        _get_timed_legs(flights),
        AIRCRAFT_KEY,
        "due_out",
        _PREVIOUS_LEG_COLUMNS,
        _BLOCK_MINUTES,
    )
    planned_ground_mins = F.col("due_out") - F.col("previous.due_in")
    dep_delay = F.col("DepDelayMinutes")
    inbound_delay = F.col("previous.ArrDelayMinutes")
    is_same_airport = F.col("previous.DestAirportID") == F.col("OriginAirportID")
    turnaround_legs = legs.filter(
        is_same_airport & planned_ground_mins.between(0, max_ground_minutes)
    )
    return turnaround_legs.select(
        "record_id",
        F.col("previous.record_id").alias("previous_record_id"),
        "OriginAirportID",
        planned_ground_mins.alias("planned_ground_mins"),
        (planned_ground_mins + dep_delay - inbound_delay).alias("actual_ground_mins"),
        F.when(
            dep_delay.isNotNull() & inbound_delay.isNotNull(),
            F.least(dep_delay, inbound_delay),
        ).alias("inherited_mins"),
    )


def delay_chains(flights: DataFrame) -> DataFrame:
    """Find the root leg of each delay chain per aircraft and day, with the total downstream departure delay.

    A leg inherits delay if it departs late from the airport where the previous leg arrived late.
    """
    # Put the hash first so that the window's sort resolves nearly every comparison on a single number.
    aircraft_day_key = ["day_hash", *AIRCRAFT_KEY, "FlightDate"]
    rotation_window = Window.partitionBy(aircraft_day_key).orderBy("CRSDepTime")
    inherits_delay = (
        (F.lag("DestAirportID").over(rotation_window) == F.col("OriginAirportID"))
        & (F.lag("ArrDelayMinutes").over(rotation_window) >= LATE_MINUTES)
        & (F.col("DepDelayMinutes") >= LATE_MINUTES)
    )
    legs_with_chain_id = (
        _get_flown_legs(flights)
        .withColumn("day_hash", F.xxhash64(*AIRCRAFT_KEY, "FlightDate"))
        .withColumn("inherits", F.coalesce(inherits_delay, F.lit(False)))
        .withColumn("chain", F.count_if(~F.col("inherits")).over(rotation_window))
    )
    chains = legs_with_chain_id.groupBy(*aircraft_day_key, "chain").agg(
        F.min_by("record_id", "CRSDepTime").alias("root_record_id"),
        F.max_by("record_id", "CRSDepTime").alias("last_record_id"),
        F.min_by("OriginAirportID", "CRSDepTime").alias("root_airport_id"),
        F.count_if("inherits").alias("n_followers"),
        F.sum(F.when(F.col("inherits"), F.col("DepDelayMinutes"))).alias(
            "knock_on_mins"
        ),
    )
    return chains.filter(F.col("n_followers") > 0).drop(*aircraft_day_key, "chain")


def rotation_breaks(flights: DataFrame, max_idle_days: int = 7) -> DataFrame:
    """Count legs that are inconsistent with the aircraft's previous leg, per airline code and month.

    An overlapping leg is scheduled to depart before the previous leg's scheduled arrival, suggesting a wrong tail number.
    A displaced leg's origin differs from the previous destination, suggesting a missing record or an empty ferry flight.
    Legs are not compared across gaps of more than `max_idle_days` between departures, such as for maintenance.
    """
    is_overlapping = F.col("due_out") < F.col("previous.due_in")
    is_displaced = F.col("OriginAirportID") != F.col("previous.DestAirportID")
    legs = _get_timed_legs(flights.withColumn("Tail_Number", normalized_tail_number()))
    return (
        with_bounded_lag(
            legs,
            AIRCRAFT_KEY,
            "due_out",
            _PREVIOUS_LEG_COLUMNS,
            max_idle_days * MINUTES_PER_DAY,
            _BLOCK_MINUTES,
        )
        .groupBy("Reporting_Airline", month_start())
        .agg(
            F.count("*").alias("n_legs"),
            F.count_if(is_overlapping).alias("n_overlapping"),
            F.count_if(is_displaced).alias("n_displaced"),
            (F.count_if(is_overlapping | is_displaced) / F.count("*")).alias(
                "broken_share"
            ),
        )
    )


def utilization(flights: DataFrame) -> DataFrame:
    """Compute active aircraft, and their legs and scheduled hours per day in service, by airline code and month.

    Tail numbers are matched case-insensitively. Placeholders and free-text notes are excluded.
    """
    aircraft_totals = (
        _get_timed_legs(flights.withColumn("Tail_Number", normalized_tail_number()))
        .groupBy(*AIRCRAFT_KEY, month_start())
        .agg(
            count_days_of_month(F.col("FlightDate")).alias("days"),
            F.count("*").alias("legs"),
            F.sum("CRSElapsedTime").alias("minutes"),
        )
    )
    return aircraft_totals.groupBy("Reporting_Airline", "month_start").agg(
        F.count("*").alias("n_aircraft"),
        F.sum("days").alias("n_aircraft_days"),
        (F.sum("legs") / F.sum("days")).alias("legs_per_day"),
        (F.sum("minutes") / 60 / F.sum("days")).alias("hours_per_day"),
    )


def _get_timed_legs(flights: DataFrame) -> DataFrame:
    """Return flown legs with a positive scheduled duration, adding scheduled departure and arrival in epoch minutes."""
    legs = _get_flown_legs(flights.filter(F.col("CRSElapsedTime") > 0))
    return legs.withColumns(
        {
            "due_out": departure_epoch_minutes(),
            "due_in": departure_epoch_minutes() + F.col("CRSElapsedTime"),
        }
    )


def _get_flown_legs(flights: DataFrame) -> DataFrame:
    """Return deduplicated, non-cancelled legs with a known aircraft and departure time.

    Only the latest record per aircraft and departure minute is kept, so an aircraft has at most 1440 legs per day.
    """
    flown = flights.filter(
        all_present(*AIRCRAFT_KEY, "FlightDate")
        & has_valid_departure_time()
        & ~is_cancelled()
    )
    dedup_key = [*AIRCRAFT_KEY, "FlightDate", "CRSDepTime"]
    records = keep_latest_within_partitions(
        flown.select(*dedup_key, *_LEG_COLUMNS, "record_id"), dedup_key, ["record_id"]
    )
    repartitioned = repartition_by_keys(records, [*AIRCRAFT_KEY, "FlightDate"])
    return repartitioned.groupBy(dedup_key).agg(
        *(F.max_by(column, "record_id").alias(column) for column in _LEG_COLUMNS),
        F.max("record_id").alias("record_id")
    )
