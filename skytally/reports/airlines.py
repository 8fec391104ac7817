"""Reports that compare airlines.

Each report first aggregates flights to one row per airline and period, so window functions never run on flight-level
rows. Reports that take `lookups` are consistent with the daily airline series, including for duplicate lookup codes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import LATE_MINUTES, is_cancelled, is_diverted
from skytally.functions.predicates import all_present
from skytally.schema import AIRLINE, CAUSE_COLUMNS, MEASURES, ROUTE_KEY
from skytally.series.totals import arr_delay_per_flight, series_totals, summed_measures
from skytally.sources.lookups import Lookups


def period_rollup(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Roll up totals to the 'month', 'quarter', 'year', 'airline' and 'all' levels.

    The `level` column distinguishes a rolled-up key from a null in the data.
    """
    levels = {
        "airline": "airlane_name",
        "year": "Year",
        "quarter": "Quarter",
        "month": "Month",
    }
    monthly = series_totals(flights, lookups, AIRLINE, by=["Year", "Quarter", "Month"])
    level_labels = (
        F.when(F.grouping(column) == 0, level)
        for level, column in reversed(levels.items())
    )
    # A rollup of empty input has no grand total, so add a zero-flight row. Its other levels are filtered out below.
    zero_row = flights.sparkSession.range(1, numPartitions=1).toDF("n_flights")
    return (
        monthly.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*levels.values())
        .agg(F.coalesce(*level_labels, F.lit("all")).alias("level"), *summed_measures())
        .filter((F.col("n_flights") > 0) | (F.col("level") == "all"))
        .select("level", *levels.values(), *MEASURES, arr_delay_per_flight())
    )


def monthly_ranking(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Rank airlines within each month by ascending arrival delay per flight, and add the previous month's rank."""
    valid_flights = flights.filter(
        F.col("Year").isNotNull() & F.col("Month").between(1, 12)
    )
    monthly = (
        series_totals(valid_flights, lookups, AIRLINE, by=["Year", "Month"])
        .filter(all_present("airlane_name", "total_mins_delay_arr"))
        .select("Year", "Month", "airlane_name", "n_flights", arr_delay_per_flight())
    )
    rank_window = Window.partitionBy("Year", "Month").orderBy("arr_delay_per_flight")
    month_index = F.col("Year").cast("bigint") * 12 + F.col("Month")
    prior_month_window = (
        Window.partitionBy("airlane_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    ranked = monthly.withColumn("delay_rank", F.rank().over(rank_window))
    return ranked.withColumn(
        "previous_rank", F.max("delay_rank").over(prior_month_window)
    )


def rolling_delay(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute 7-day, 28-day and year-to-date arrival delay for every day from an airline's first flight to its last."""
    daily = series_totals(flights, lookups, AIRLINE, by=["FlightDate"]).filter(
        all_present("airlane_name", "FlightDate")
    )
    airline_window = Window.partitionBy("airlane_name").orderBy("FlightDate")
    range_end = F.coalesce(
        F.date_sub(F.lead("FlightDate").over(airline_window), 1), "FlightDate"
    )
    date_ranges = daily.withColumn("last_day", range_end)
    has_flights = F.col("day") == F.col("FlightDate")
    gap_filled = date_ranges.withColumn(
        "day", F.explode(F.sequence("FlightDate", "last_day"))
    ).select(
        "airlane_name",
        F.zeroifnull(F.when(has_flights, F.col("n_flights"))).alias("n_flights"),
        F.zeroifnull(F.when(has_flights, F.col("total_mins_delay_arr"))).alias(
            "minutes"
        ),
        F.col("day").alias("FlightDate"),
    )

    def rolling_delay_per_flight(days: int):
        trailing_window = airline_window.rowsBetween(1 - days, Window.currentRow)
        return F.try_divide(
            F.sum("minutes").over(trailing_window),
            F.sum("n_flights").over(trailing_window),
        )

    ytd_window = Window.partitionBy("airlane_name", F.year("FlightDate")).orderBy(
        "FlightDate"
    )
    return gap_filled.select(
        "airlane_name",
        "FlightDate",
        "n_flights",
        rolling_delay_per_flight(7).alias("delay_per_flight_7d"),
        rolling_delay_per_flight(28).alias("delay_per_flight_28d"),
        F.sum("minutes").over(ytd_window).alias("mins_delay_ytd"),
    )


def scorecard(flights: DataFrame) -> DataFrame:
    """Count flights by outcome per month and airline code.

    Each flight gets the first outcome that matches: cancelled, diverted, unknown, late or on time.
    """
    delay = F.col("ArrDelayMinutes")
    outcome_rules = {
        "cancelled": is_cancelled(),
        "diverted": is_diverted(),
        "unknown": delay.isNull(),
        "late": delay >= LATE_MINUTES,
        "on_time": F.lit(True),
    }
    classified = flights.withColumn(
        "outcome",
        F.coalesce(*(F.when(rule, name) for name, rule in outcome_rules.items())),
    )
    outcome = F.col("outcome")
    return classified.groupBy("Year", "Month", "Reporting_Airline").agg(
        F.count("*").alias("n_flights"),
        *(F.count_if(outcome == name).alias(f"n_{name}") for name in outcome_rules),
        (F.count_if(outcome == "on_time") / F.count("*")).alias("on_time_share"),
        F.avg(F.when(outcome == "late", delay)).alias("mean_mins_when_late"),
    )


def cause_breakdown(flights: DataFrame) -> DataFrame:
    """Sum the arrival delay of late flights by year, airline code and cause, with any remainder as 'unexplained'."""
    keys = ["Year", "Reporting_Airline"]
    minutes_by_cause = {
        cause: F.greatest(column, F.lit(0.0)) for cause, column in CAUSE_COLUMNS.items()
    }
    minutes_by_cause["unexplained"] = F.greatest(
        F.col("ArrDelayMinutes") - sum(minutes_by_cause.values()), F.lit(0.0)
    )
    cause_structs = (
        F.struct(
            F.lit(cause).alias("cause"),
            F.count_if(mins > 0).alias("n_flights"),
            F.sum(mins).alias("total_mins"),
        )
        for cause, mins in minutes_by_cause.items()
    )
    late_flights = flights.filter(F.col("ArrDelayMinutes") >= LATE_MINUTES)
    cause_totals = (
        late_flights.groupBy(keys)
        .agg(F.array(*cause_structs).alias("causes"))
        .select(*keys, F.inline("causes"))
    )
    share = F.col("total_mins") / F.sum("total_mins").over(Window.partitionBy(keys))
    return cause_totals.filter(F.col("total_mins") > 0).withColumn("cause_share", share)


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline code's yearly mean arrival delay with its competitors' on the same routes and months.

    The competitor mean is derived from the market totals minus the airline's own, which avoids a self-join.
    """
    market_key = ["Year", "Month", *ROUTE_KEY]
    airline_totals = (
        flights.filter(all_present(*market_key, "Reporting_Airline", "ArrDelayMinutes"))
        .groupBy(*market_key, "Reporting_Airline")
        .agg(F.count("*").alias("n"), F.sum("ArrDelayMinutes").alias("minutes"))
    )
    rival_totals = {
        name: F.sum(name).over(Window.partitionBy(market_key)) - F.col(name)
        for name in ("minutes", "n")
    }
    benchmarked = airline_totals.withColumn(
        "benchmark", F.try_divide(rival_totals["minutes"], rival_totals["n"])
    )

    def sum_benchmarked(measure: str):
        return F.sum(F.when(F.col("benchmark").isNotNull(), F.col(measure)))

    yearly = benchmarked.groupBy("Year", "Reporting_Airline").agg(
        F.sum("n").alias("n_flights"),
        F.zeroifnull(sum_benchmarked("n")).alias("n_compared"),
        (sum_benchmarked("minutes") / sum_benchmarked("n")).alias("own_mean_delay"),
        (F.sum(F.col("benchmark") * F.col("n")) / sum_benchmarked("n")).alias(
            "rival_mean_delay"
        ),
    )
    return yearly.withColumn(
        "delay_ratio", F.try_divide("own_mean_delay", "rival_mean_delay")
    )


def recovery_en_route(flights: DataFrame, band_miles: int = 500) -> DataFrame:
    """Compute the delay that late departures recover before arrival, per year, airline code and distance band.

    Consistent recovery indicates schedule padding, which understates an airline's arrival delay.
    """
    dep_delay = F.col("DepDelayMinutes")
    arr_delay = F.col("ArrDelayMinutes")
    completed = flights.filter(
        arr_delay.isNotNull()
        & (F.col("Distance") > 0)
        & ~(is_cancelled() | is_diverted())
    )
    from_miles = F.floor(F.col("Distance") / band_miles) * band_miles
    return (
        completed.filter(dep_delay >= LATE_MINUTES)
        .groupBy("Year", "Reporting_Airline", from_miles.alias("from_miles"))
        .agg(
            F.count("*").alias("n_late_departures"),
            F.avg(dep_delay - arr_delay).alias("mean_mins_recovered"),
            F.avg((arr_delay < LATE_MINUTES).cast("double")).alias("on_time_share"),
        )
    )
