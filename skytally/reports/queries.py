"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.reports import (
    airlines,
    airports,
    change_drivers,
    connections,
    rotations,
    routes,
)
from skytally.sources.lookups import read_lookups
from skytally.sources.tables import read_flights, read_table


def airline_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the airline series to month, quarter, year, airline and grand total for drill-down."""
    return airlines.period_rollup(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def airline_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines within each month by arrival delay per flight, and add the previous month's rank."""
    return airlines.monthly_ranking(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def airline_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's 7-day, 28-day and year-to-date arrival delay as a gap-filled daily series."""
    return airlines.rolling_delay(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def on_time_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's on-time, late, diverted and cancelled flights by month."""
    return airlines.scorecard(read_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's yearly arrival delay by cause, including the unexplained remainder."""
    return airlines.cause_breakdown(read_flights(spark, data_dir))


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's arrival delay with that of its competitors on the same routes."""
    return airlines.route_adjusted_delay(read_flights(spark, data_dir))


def en_route_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that each airline's late departures recover en route, by distance band."""
    return airlines.recovery_en_route(read_flights(spark, data_dir))


def worst_origin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten origins with the most departure delay in each quarter."""
    return airports.top_origins_by_delay(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def airport_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily departures and arrivals to show whether it adds or absorbs delay."""
    return airports.daily_balance(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def dest_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination's monthly traffic and arrival delay year over year."""
    return airports.year_over_year(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days, and runs of consecutive days, when an airport's departure delay far exceeds its trailing baseline."""
    return airports.disruption_days(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily departure delays between airports."""
    return airports.delay_correlation(read_flights(spark, data_dir))


def airline_share_at_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest airline per airport and year, with its share of the airport's delay."""
    return airports.airline_shares(read_flights(spark, data_dir))


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's departure delay by weekday and scheduled hour."""
    return airports.weekday_and_hour(read_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window per month, with its mean departure delay."""
    return airports.peak_hours(read_flights(spark, data_dir))


def airport_congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's departure delay by hourly load band."""
    return airports.delay_by_load(read_flights(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's yearly traffic, airline count, and exact median and 90th percentile of arrival delay."""
    return routes.route_summary(
        read_flights(spark, data_dir), read_lookups(spark, data_dir)
    )


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services that are severely delayed or cancelled on most of their days in a month."""
    return routes.chronically_late(read_flights(spark, data_dir))


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each airline started and stopped each route, which explains step changes in an airport's series."""
    return routes.service_periods(read_flights(spark, data_dir))


def cancellation_rebooking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's wait time from a cancelled flight to its next completed flight on the same route."""
    return routes.rebooking_waits(read_flights(spark, data_dir))


def region_delay_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly traffic and delay by region pair, for maps where airport-level data is too granular."""
    return routes.region_flows(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's active aircraft count and utilization by month."""
    return rotations.utilization(read_flights(spark, data_dir))


def aircraft_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping and discontinuous aircraft legs as a data quality check on tail numbers."""
    return rotations.rotation_breaks(read_flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned and actual ground time before each leg, and its inherited delay."""
    return rotations.turnarounds(read_flights(spark, data_dir))


def delay_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root flight of each delay propagation chain, with its total downstream delay."""
    return rotations.delay_chains(read_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airline, airport and month."""
    return connections.count_connections(read_flights(spark, data_dir))


def delay_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each airline's yearly change in mean arrival delay into performance, mix, and new and dropped routes."""
    return change_drivers.decompose_delay_change(read_flights(spark, data_dir))
