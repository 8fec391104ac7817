"""Reports about airports.

Each report first aggregates flights to one row per airport and minute, day or longer period, so hubs do not skew window
partitions. Reports that take `lookups` are consistent with the daily series, including for duplicate lookup codes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import (
    LATE_MINUTES,
    departure_hour,
    departure_epoch_minutes,
    has_valid_departure_time,
    day_start_epoch_minutes,
)
from skytally.functions.predicates import all_present
from skytally.operators.correlation import pairwise_correlation
from skytally.operators.sequences import with_run_length
from skytally.schema import DEST, ORIGIN
from skytally.series.totals import arr_delay_per_flight, series_totals, stacked_totals
from skytally.sources.lookups import Lookups

# Correlations below this magnitude are floating-point noise, so their sign is meaningless.
_CORRELATION_EPSILON = 1e-8


def top_origins_by_delay(
    flights: DataFrame, lookups: Lookups, top_n: int = 10
) -> DataFrame:
    """Return each quarter's top named origins by total departure delay, with their share of the delay at all origins."""
    quarter_key = ["Year", "Quarter"]
    delay = F.col("total_mins_delay_dep")
    totals = series_totals(
        flights.filter(all_present(*quarter_key)), lookups, ORIGIN, by=quarter_key
    )
    shares = totals.withColumn(
        "delay_share",
        F.try_divide(delay, F.sum(delay).over(Window.partitionBy(quarter_key))),
    )
    rank_window = Window.partitionBy(quarter_key).orderBy(
        delay.desc(), "Origin_AirportName"
    )
    return (
        shares.filter(F.col("Origin_AirportName").isNotNull() & (delay > 0))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            *quarter_key,
            "position",
            "Origin_AirportName",
            "n_flights",
            delay,
            "delay_share"
        )
    )


def daily_balance(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Compare departures with arrivals per day and airport name. Positive `mins_added` means the airport adds delay."""
    origin_dest_totals = stacked_totals(
        flights, lookups, by=["FlightDate"], series=[ORIGIN, DEST]
    )

    def sum_for_series(series, measure: str) -> Column:
        return F.sum(F.when(F.col("series") == series.label, F.col(measure)))

    balance = origin_dest_totals.groupBy(
        "FlightDate", F.col("name").alias("airport_name")
    ).agg(
        F.zeroifnull(sum_for_series(ORIGIN, "n_flights")).alias("n_departures"),
        F.zeroifnull(sum_for_series(DEST, "n_flights")).alias("n_arrivals"),
        sum_for_series(ORIGIN, "total_mins_delay_dep").alias("mins_delay_out"),
        sum_for_series(DEST, "total_mins_delay_arr").alias("mins_delay_in"),
    )
    return balance.withColumn(
        "mins_added", F.zeroifnull("mins_delay_out") - F.zeroifnull("mins_delay_in")
    )


def year_over_year(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Compare each destination's monthly traffic and arrival delay with the same month exactly one year earlier."""
    monthly = series_totals(
        flights.filter(all_present("Year", "Month")),
        lookups,
        DEST,
        by=["Year", "Month"],
    )
    current = monthly.select(
        "Dest_AirportName", "Year", "Month", "n_flights", arr_delay_per_flight()
    )
    month_window = Window.partitionBy("Dest_AirportName", "Month")
    prior_year_window = month_window.orderBy(F.col("Year").cast("bigint")).rangeBetween(
        -1, -1
    )
    prior_flights = F.max("n_flights").over(prior_year_window)
    return current.withColumns(
        {
            "prior_flights": prior_flights,
            "traffic_ratio": F.col("n_flights") / prior_flights,
            "prior_delay_per_flight": F.max("arr_delay_per_flight").over(
                prior_year_window
            ),
        }
    )


def disruption_days(
    flights: DataFrame,
    lookups: Lookups,
    baseline_days: int = 28,
    min_baseline_flights: int = 10,
    min_delay_per_flight: int = 30,
    baseline_multiplier: int = 3,
) -> DataFrame:
    """Find days when an origin's departure delay per flight is high and exceeds a multiple of its trailing baseline.

    Consecutive disrupted days share a `spell_start`, the first date of their run.
    """
    airport_col = "Origin_AirportName"
    daily = (
        series_totals(flights, lookups, ORIGIN, by=["FlightDate"])
        .filter(all_present(airport_col, "FlightDate"))
        .withColumns(
            {
                "day": F.unix_date("FlightDate"),
                "minutes": F.zeroifnull("total_mins_delay_dep"),
            }
        )
    )
    baseline_window = (
        Window.partitionBy(airport_col).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    daily_with_baseline = daily.withColumns(
        {
            "n_before": F.sum("n_flights").over(baseline_window),
            "minutes_before": F.sum("minutes").over(baseline_window),
        }
    )
    # Cross-multiply as decimals so that rounding error cannot flag a day that is exactly at the threshold.
    exceeds_threshold = _exact_product("minutes", F.col("n_before")) > _exact_product(
        "minutes_before", F.col("n_flights") * baseline_multiplier
    )
    disrupted = daily_with_baseline.filter(
        (F.col("n_before") >= min_baseline_flights)
        & (F.col("minutes") >= F.col("n_flights") * min_delay_per_flight)
        & exceeds_threshold
    )
    return with_run_length(
        disrupted, [airport_col], F.col("day"), "days_running"
    ).select(
        airport_col,
        "FlightDate",
        "n_flights",
        (F.col("minutes") / F.col("n_flights")).alias("delay_per_flight"),
        (F.col("minutes_before") / F.col("n_before")).alias("baseline"),
        F.date_sub("FlightDate", F.col("days_running") - 1).alias("spell_start"),
    )


def delay_correlation(flights: DataFrame, min_days: int = 30) -> DataFrame:
    """Correlate daily mean departure delays for each pair of airports with at least `min_days` days in common."""
    daily = (
        flights.filter(all_present("OriginAirportID", "FlightDate", "DepDelayMinutes"))
        .groupBy(F.col("OriginAirportID").alias("id"), F.col("FlightDate").alias("day"))
        .agg(F.avg("DepDelayMinutes").alias("value"))
    )
    pairs = pairwise_correlation(daily, min_days).withColumnsRenamed(
        {"id_a": "airport_a", "id_b": "airport_b"}
    )
    is_near_zero = F.abs("correlation") < _CORRELATION_EPSILON
    return pairs.withColumn(
        "correlation", F.when(is_near_zero, 0.0).otherwise(F.col("correlation"))
    )


def airline_shares(flights: DataFrame) -> DataFrame:
    """Compute market concentration and the largest airline's shares of flights and delay, per year and origin.

    `concentration` is the Herfindahl index, the sum of all airlines' squared shares of the flights.
    """
    market_key = ["Year", "OriginAirportID"]
    airline_totals = (
        flights.filter(all_present(*market_key, "Reporting_Airline"))
        .groupBy(*market_key, "Reporting_Airline")
        .agg(
            F.count("*").alias("n"),
            F.zeroifnull(F.sum("DepDelayMinutes")).alias("minutes"),
        )
    )
    top_airline = F.min(
        F.struct((-F.col("n")).alias("largest_first"), "Reporting_Airline", "minutes")
    )
    return airline_totals.groupBy(market_key).agg(
        F.sum("n").alias("n_flights"),
        F.count("*").alias("n_airlines"),
        top_airline["Reporting_Airline"].alias("top_airline"),
        (F.max("n") / F.sum("n")).alias("top_flight_share"),
        F.try_divide(top_airline["minutes"], F.sum("minutes")).alias("top_delay_share"),
        (F.sum(F.pow("n", 2)) / F.pow(F.sum("n"), 2)).alias("concentration"),
    )


def weekday_and_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delay by origin, weekday (Monday is 1) and scheduled hour."""
    delay = F.col("DepDelayMinutes")
    return (
        flights.filter(
            all_present("OriginAirportID", "FlightDate") & has_valid_departure_time()
        )
        .groupBy(
            "OriginAirportID",
            (F.weekday("FlightDate") + 1).alias("weekday"),
            departure_hour().alias("dep_hour"),
        )
        .agg(
            F.count("*").alias("n_flights"),
            F.count(delay).alias("n_measured"),
            F.avg(delay).alias("mean_dep_delay"),
            F.avg((delay >= LATE_MINUTES).cast("double")).alias("late_share"),
        )
    )


def peak_hours(flights: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per origin and month. Ties go to the earliest."""
    window_minutes = 60
    delay = F.col("DepDelayMinutes")
    minute_totals = (
        flights.filter(
            all_present("OriginAirportID", "FlightDate") & has_valid_departure_time()
        )
        .groupBy("OriginAirportID", "FlightDate", "CRSDepTime")
        .agg(
            F.count("*").alias("n"),
            F.count(delay).alias("n_measured"),
            F.sum(delay).alias("delay"),
        )
        .withColumns(
            {
                "minute": departure_epoch_minutes(),
                "own_month": F.trunc("FlightDate", "month"),
            }
        )
    )
    # Replicate each month's first hour into the previous month's partition, so windows can cross the month boundary.
    is_first_hour = (
        F.col("minute") - day_start_epoch_minutes(F.col("own_month")) < window_minutes
    )
    months = F.when(
        is_first_hour, F.array("own_month", F.add_months("own_month", -1))
    ).otherwise(F.array("own_month"))
    month_window = Window.partitionBy("OriginAirportID", "month_start")
    sliding_window = month_window.orderBy("minute").rangeBetween(0, window_minutes - 1)
    window_totals = minute_totals.withColumn(
        "month_start", F.explode(months)
    ).withColumns(
        {
            "n_departures": F.sum("n").over(sliding_window),
            "mean_dep_delay": F.try_divide(
                F.sum("delay").over(sliding_window),
                F.sum("n_measured").over(sliding_window),
            ),
        }
    )
    return (
        window_totals.filter(F.col("month_start") == F.col("own_month"))
        .withColumn(
            "position",
            F.row_number().over(month_window.orderBy(F.desc("n_departures"), "minute")),
        )
        .filter(F.col("position") == 1)
        .withColumnsRenamed({"FlightDate": "peak_date", "CRSDepTime": "peak_time"})
        .select(
            "OriginAirportID",
            "month_start",
            "peak_date",
            "peak_time",
            "n_departures",
            "mean_dep_delay",
        )
    )


def delay_by_load(flights: DataFrame, n_bands: int = 5) -> DataFrame:
    """Aggregate departure delay by origin, calendar year and hourly load band, where band `n_bands` is the busiest.

    A clock hour's load is its departure count divided by that of the airport's busiest hour of the year. Delay that
    increases with load indicates a capacity-constrained airport.
    """
    delay = F.col("DepDelayMinutes")
    airport_year_key = ["OriginAirportID", "flight_year"]
    hourly = (
        flights.filter(
            all_present("OriginAirportID", "FlightDate") & has_valid_departure_time()
        )
        .groupBy("OriginAirportID", "FlightDate", departure_hour())
        .agg(
            F.count("*").alias("n"),
            F.count(delay).alias("n_measured"),
            F.sum(delay).alias("delay"),
        )
        .withColumn("flight_year", F.year("FlightDate"))
    )
    load_band = F.ceil(
        F.col("n") * n_bands / F.max("n").over(Window.partitionBy(airport_year_key))
    ).cast("int")
    return (
        hourly.withColumn("load_band", load_band)
        .groupBy(*airport_year_key, "load_band")
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("n").alias("n_flights"),
            F.try_divide(F.sum("delay"), F.sum("n_measured")).alias("mean_dep_delay"),
        )
    )


def _exact_product(minutes_col: str, count: Column) -> Column:
    return F.col(minutes_col).cast("decimal(21, 2)") * count.cast("decimal(16, 0)")
