"""Change point detection that separates lasting shifts in on-time performance from daily noise."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import LATE_MINUTES, is_cancelled
from skytally.functions.predicates import all_present

_PERIOD_SCHEMA = "OriginAirportID bigint, first_date date, last_date date, n_flights bigint, troubled_share double"


def detect_stable_periods(flights: DataFrame, min_days: int = 28) -> DataFrame:
    """Segment each origin's history by disruption rate into periods of at least `min_days` days with flights.

    A flight is disrupted if it is cancelled or departs late. Flights are pre-aggregated by day, so the work per
    airport is bounded by the number of days, regardless of traffic volume.
    """

    def segment_airport(daily_counts: pa.Table) -> pa.Table:
        daily_counts = daily_counts.sort_by("FlightDate")
        n_flights = daily_counts["n_flights"].to_numpy()
        n_disrupted = daily_counts["n_troubled"].to_numpy()
        starts = find_optimal_segmentation(n_flights, n_disrupted, min_days)
        totals = np.add.reduceat(n_flights, starts)
        periods = {
            "OriginAirportID": daily_counts["OriginAirportID"].take(starts),
            "first_date": daily_counts["FlightDate"].take(starts),
            "last_date": daily_counts["FlightDate"].take(
                np.append(starts[1:], len(daily_counts)) - 1
            ),
            "n_flights": totals,
            "troubled_share": np.add.reduceat(n_disrupted, starts) / totals,
        }
        return pa.table(periods)

    is_disrupted = is_cancelled() | (F.col("DepDelayMinutes") >= LATE_MINUTES)
    by_day = flights.filter(all_present("OriginAirportID", "FlightDate")).groupBy(
        "OriginAirportID", "FlightDate"
    )
    daily = by_day.agg(
        F.count("*").alias("n_flights"), F.count_if(is_disrupted).alias("n_troubled")
    )
    # Set the partition count explicitly, because the daily counts are small but expensive to segment.
    repartitioned = daily.repartition(
        flights.sparkSession.sparkContext.defaultParallelism, "OriginAirportID"
    )
    return repartitioned.groupBy("OriginAirportID").applyInArrow(
        segment_airport, _PERIOD_SCHEMA
    )


def find_optimal_segmentation(
    n_flights: np.ndarray, n_disrupted: np.ndarray, min_days: int
) -> np.ndarray:
    """Return the segment start indices of the minimum-cost segmentation, found exactly by dynamic programming.

    A segment's cost is its flights' sum of squared deviations from its disruption rate, plus log(total flights).
    """
    cum_flights, cum_disrupted = (
        np.append(0.0, np.cumsum(counts)) for counts in (n_flights, n_disrupted)
    )
    min_cost = np.full(len(cum_flights), np.inf)
    last_start = np.zeros(len(cum_flights), int)
    min_cost[0], penalty = 0, np.log(cum_flights[-1])
    for end in range(min_days, len(cum_flights)):
        starts = slice(end - min_days + 1)
        n = cum_flights[end] - cum_flights[starts]
        disrupted = cum_disrupted[end] - cum_disrupted[starts]
        costs = min_cost[starts] + disrupted - disrupted * disrupted / n
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]] + penalty

    boundaries = [last_start[-1]]
    while boundaries[-1]:
        boundaries.append(last_start[boundaries[-1]])
    return np.array(boundaries[::-1])
