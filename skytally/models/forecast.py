"""Forecasts of each airline's daily flights and arrival delay for the coming weeks.

A weekly total is forecast as a weighted sum of the airline's moving averages over the last week, month, quarter and
year. The weights are fitted by least squares on all airlines' history, separately for each measure and horizon;
longer horizons tend to favour longer windows. The total is then allocated to days by historical weekday shares.
"""

import datetime
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.predicates import all_present
from skytally.plans.joins import broadcast_if_small
from skytally.plans.lineage import checkpoint
from skytally.sources.tables import literal_table

MOVING_AVERAGE_WEEKS = (1, 4, 13, 52)

# An airline with no flights in this many days before the cutoff is considered inactive.
ACTIVITY_WINDOW_DAYS = 365

_FORECAST_COLUMN_BY_MEASURE = {
    "n_flights": "forecast_flights",
    "total_mins_delay_arr": "forecast_mins_delay_arr",
}
_MOVING_AVERAGE_COLUMNS = [f"mean_{weeks}w" for weeks in MOVING_AVERAGE_WEEKS]
_WEIGHT_COLUMNS = {"measure": "string", "day": "int"} | {
    f"weight_{average}": "double" for average in _MOVING_AVERAGE_COLUMNS
}


def forecast_airlines(
    flights: DataFrame, cutoff: datetime.date, weeks_ahead: int = 4
) -> DataFrame:
    """Return daily forecasts and actuals per active airline code from `cutoff` on, training only on earlier flights."""
    end_date = cutoff + datetime.timedelta(weeks=weeks_ahead)
    daily = checkpoint(
        flights.filter(
            all_present("Reporting_Airline") & (F.col("FlightDate") < end_date)
        )
        .groupBy(
            "Reporting_Airline", F.datediff("FlightDate", F.lit(cutoff)).alias("day")
        )
        .agg(
            F.count("*").alias("n_flights"),
            F.zeroifnull(F.sum("ArrDelayMinutes")).alias("total_mins_delay_arr"),
        )
    )
    history = daily.filter("day < 0").unpivot(
        ["Reporting_Airline", "day"],
        list(_FORECAST_COLUMN_BY_MEASURE),
        "measure",
        "value",
    )
    weekly_examples = checkpoint(_build_weekly_training_examples(history, weeks_ahead))
    weights = literal_table(
        flights.sparkSession,
        _fit_day_weights(history, weekly_examples, weeks_ahead),
        _WEIGHT_COLUMNS,
    )

    prediction = F.greatest(
        F.lit(0.0),
        sum(
            F.col(average) * F.col(f"weight_{average}")
            for average in _MOVING_AVERAGE_COLUMNS
        ),
    )
    forecasts = (
        weekly_examples.filter(
            (F.col("week") == -1) & (F.col("last_day") >= -ACTIVITY_WINDOW_DAYS)
        )
        .join(broadcast_if_small(weights), "measure")
        .groupBy("Reporting_Airline", "day")
        .agg(
            *(
                F.max(F.when(F.col("measure") == measure, prediction)).alias(name)
                for measure, name in _FORECAST_COLUMN_BY_MEASURE.items()
            )
        )
    )
    return forecasts.join(
        daily.filter("day >= 0"), ["Reporting_Airline", "day"], "left"
    ).select(
        "Reporting_Airline",
        F.date_add(F.lit(cutoff), "day").alias("FlightDate"),
        *_FORECAST_COLUMN_BY_MEASURE.values(),
        *(
            F.zeroifnull(measure).alias(measure)
            for measure in _FORECAST_COLUMN_BY_MEASURE
        ),
    )


def _build_weekly_training_examples(history: DataFrame, weeks_ahead: int) -> DataFrame:
    """Compute moving averages and future weekly totals for every week from an airline's first flight to week -1."""
    series_keys = ["Reporting_Airline", "measure"]
    active_weeks = history.groupBy(
        *series_keys, F.floor(F.col("day") / 7).alias("flown_week")
    ).agg(F.sum("value").alias("total"), F.max("day").alias("last_day"))
    next_active_week = F.lead("flown_week", default=0).over(
        Window.partitionBy(series_keys).orderBy("flown_week")
    )
    gap_filled = (
        active_weeks.withColumn("last_week", next_active_week - 1)
        .withColumn("week", F.explode(F.sequence("flown_week", "last_week")))
        .withColumn(
            "total",
            F.when(F.col("week") == F.col("flown_week"), F.col("total")).otherwise(0.0),
        )
    )
    window = Window.partitionBy(series_keys).orderBy("week")
    moving_averages = (
        F.avg("total").over(window.rowsBetween(1 - weeks, 0))
        for weeks in MOVING_AVERAGE_WEEKS
    )
    future_totals = F.array(
        *(F.lead("total", horizon + 1).over(window) for horizon in range(weeks_ahead))
    )
    return gap_filled.select(
        *series_keys,
        "week",
        "last_day",
        *(
            average.alias(name)
            for name, average in zip(_MOVING_AVERAGE_COLUMNS, moving_averages)
        ),
        future_totals.alias("later_totals"),
    )


def _fit_day_weights(
    history: DataFrame, weekly_examples: DataFrame, weeks_ahead: int
) -> list[tuple]:
    """Fit the moving average weights for each measure and forecast day, aggregating the normal equations in Spark."""
    normal_equations = (
        weekly_examples.select(
            "measure",
            *_MOVING_AVERAGE_COLUMNS,
            F.posexplode("later_totals").alias("ahead", "outcome"),
        )
        .filter(all_present("outcome"))
        .groupBy("measure", "ahead")
        .agg(
            *(
                F.array(*(F.sum(F.col(a) * F.col(b)) for b in _MOVING_AVERAGE_COLUMNS))
                for a in ["outcome", *_MOVING_AVERAGE_COLUMNS]
            )
        )
    )
    weekly_weights = defaultdict(
        lambda: np.full(len(_MOVING_AVERAGE_COLUMNS), 1 / len(_MOVING_AVERAGE_COLUMNS))
    )
    for measure, horizon, rhs, *gram in normal_equations.collect():
        weekly_weights[measure, horizon] = np.linalg.lstsq(
            np.array(gram), np.array(rhs), rcond=1e-9
        )[0]

    # Add-one smoothing gives uniform weekday shares when there is no history.
    weekday_totals = defaultdict(lambda: np.ones(7))
    for measure, weekday, total in (
        history.groupBy("measure", F.pmod("day", F.lit(7))).sum("value").collect()
    ):
        weekday_totals[measure][weekday] += total

    return [
        (
            measure,
            day,
            *(
                weekly_weights[measure, day // 7]
                * weekday_totals[measure][day % 7]
                / weekday_totals[measure].sum()
            ),
        )
        for measure in _FORECAST_COLUMN_BY_MEASURE
        for day in range(7 * weeks_ahead)
    ]
