"""Count scheduled and missed connections without a self-join on flights.

At a hub, the number of arrival-departure pairs is quadratic in traffic. Instead, each flight becomes two events,
identical events are combined map-side, and a single shuffle partitions them by airline, airport and time bucket
(`shift`). Once sorted by time, the departures that an arrival connects to form a contiguous slice, which a task
counts in one streaming pass. It holds one batch in memory, plus the departures of the last few hours.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    departure_epoch_minutes,
    has_valid_departure_time,
    is_cancelled,
    is_diverted,
    month_start,
)
from skytally.functions.predicates import all_present
from skytally.operators.combining import count_within_partitions
from skytally.operators.slice_sums import slice_sums, slice_sums_at_least
from skytally.schema import ROUTE_KEY, to_ddl

# Smaller buckets spread a busy day over more tasks, but replicate more arrivals across bucket boundaries.
_TIME_BUCKET_MINUTES = 8 * 60

_STATION_BUCKET_KEY = ("Reporting_Airline", "airport_id", "shift")
_KEY_COLUMNS = {
    "Reporting_Airline": "string",
    "airport_id": "bigint",
    "month_start": "date",
}
_COUNT_COLUMNS = {"n_connections": "bigint", "n_missed": "bigint"}


def count_connections(
    flights: DataFrame, min_minutes: int = 30, max_minutes: int = 180
) -> DataFrame:
    """Count scheduled and missed connections per airline, airport and month of the inbound flight.

    A connection is an arrival and a departure of the same airline, scheduled `min_minutes` to `max_minutes` apart,
    that does not return to the inbound flight's origin. It is missed if either flight is cancelled, the arrival is
    diverted, or delays reduce the layover to less than `min_minutes`.
    """
    reach = max_minutes - min_minutes
    # Pack bucket, minute and event type (departures first) into one number so that Spark can use radix sort.
    sort_key = (
        F.col("shift") * (_TIME_BUCKET_MINUTES + reach) + F.col("minute")
    ) * 2 + F.col("is_arrival").cast("int")
    events = (
        _build_events(flights, min_minutes, max_minutes)
        .repartition(*_STATION_BUCKET_KEY)
        .sortWithinPartitions(sort_key)
    )
    partial_counts = events.mapInArrow(
        partial(_sweep_event_batches, reach=reach),
        to_ddl(_KEY_COLUMNS | _COUNT_COLUMNS),
    )
    return partial_counts.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _build_events(flights: DataFrame, min_minutes: int, max_minutes: int) -> DataFrame:
    """Build departure and arrival events with a flight count `n`. Times are minute offsets into the bucket `shift`.

    For a departure, `minute` is the scheduled time and `actual` the actual time. For an arrival, `minute` is the
    end of its connection window and `actual` is the actual arrival time plus the minimum layover. An arrival whose
    connection window spans two buckets is replicated into both.
    """
    scheduled_arr = departure_epoch_minutes() + F.col("CRSElapsedTime").cast("bigint")
    actual_dep = departure_epoch_minutes() + F.zeroifnull("DepDelayMinutes")
    ready_time = scheduled_arr + F.zeroifnull("ArrDelayMinutes") + min_minutes
    event_fields = {
        "is_arrival": (F.lit(False), F.lit(True)),
        "airport_id": (F.col("OriginAirportID"), F.col("DestAirportID")),
        "other_airport_id": (F.col("DestAirportID"), F.col("OriginAirportID")),
        "first_minute": (departure_epoch_minutes(), scheduled_arr + min_minutes),
        "minute": (departure_epoch_minutes(), scheduled_arr + max_minutes),
        "actual": (
            F.when(is_cancelled(), -np.inf).otherwise(actual_dep),
            F.when(is_cancelled() | is_diverted(), np.inf).otherwise(ready_time),
        ),
    }
    event_structs = (
        F.struct(*(pair[i].alias(name) for name, pair in event_fields.items()))
        for i in (0, 1)
    )
    has_valid_schedule = (
        all_present("Reporting_Airline", "FlightDate", *ROUTE_KEY)
        & has_valid_departure_time()
    )
    buckets = F.sequence(
        *(
            F.floor(F.col(column) / _TIME_BUCKET_MINUTES)
            for column in ("first_minute", "minute")
        )
    )
    events = (
        flights.filter(has_valid_schedule & (F.col("CRSElapsedTime") > 0))
        .select("Reporting_Airline", month_start(), F.inline(F.array(*event_structs)))
        .withColumn("shift", F.explode(buckets))
        .withColumns(
            {
                column: F.col(column) - F.col("shift") * _TIME_BUCKET_MINUTES
                for column in ("minute", "actual")
            }
        )
        .select(
            *_STATION_BUCKET_KEY,
            "minute",
            "is_arrival",
            "other_airport_id",
            "actual",
            "month_start"
        )
    )
    return count_within_partitions(events, "n")


def _sweep_event_batches(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield connection counts batch by batch, carrying over departures that later arrivals can still connect to.

    `reach` is the width of the connection window in minutes.
    """
    pending, n_carried = [], 0
    for batch in batches:
        pending.append(batch)
        # Buffer at least as many new rows as carried rows, so the work stays linear when the carry-over is large.
        if sum(map(len, pending)) >= 2 * n_carried:
            counts, carryover = _count_batch_connections(
                pa.concat_batches(pending), reach
            )
            pending, n_carried = [carryover], len(carryover)
            yield counts
    if len(pending) > 1:
        yield _count_batch_connections(pa.concat_batches(pending), reach)[0]


def _count_batch_connections(
    events: pa.RecordBatch, reach: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return connection counts for a sorted batch's arrivals, and the departures within `reach` minutes of its end."""
    is_arrival = events["is_arrival"].to_numpy(zero_copy_only=False)
    bucket, minute, actual, n = (
        events[name].to_numpy() for name in ("shift", "minute", "actual", "n")
    )

    def count_scheduled_and_made(group: np.ndarray) -> np.ndarray:
        sort_key = group * (_TIME_BUCKET_MINUTES + 2 * reach) + minute
        dep_indices = np.flatnonzero(~is_arrival)
        dep_indices = dep_indices[np.argsort(sort_key[dep_indices])]
        start = np.searchsorted(
            sort_key[dep_indices], sort_key[is_arrival] - reach, "left"
        )
        stop = np.searchsorted(sort_key[dep_indices], sort_key[is_arrival], "right")
        n_made = slice_sums_at_least(
            n[dep_indices], start, stop, actual[dep_indices], actual[is_arrival]
        )
        return np.stack([slice_sums(n[dep_indices], start, stop), n_made])

    station_bucket_ids = reduce(
        _refine_group_ids,
        (events[key] for key in _STATION_BUCKET_KEY),
        np.zeros(len(events), np.int64),
    )
    round_trip_counts = count_scheduled_and_made(
        _refine_group_ids(station_bucket_ids, events["other_airport_id"])
    )
    n_scheduled, n_made = (
        count_scheduled_and_made(station_bucket_ids) - round_trip_counts
    ) * n[is_arrival]

    arrivals = events.filter(is_arrival)
    counts = pa.record_batch(
        {key: arrivals[key] for key in _KEY_COLUMNS}
        | dict(zip(_COUNT_COLUMNS, (n_scheduled, n_scheduled - n_made)))
    )
    carryover_mask = (
        ~is_arrival & (bucket == bucket[-1]) & (minute >= minute[-1] - reach)
    )
    return counts.filter(n_scheduled > 0), events.filter(carryover_mask)


def _refine_group_ids(group: np.ndarray, column: pa.Array) -> np.ndarray:
    """Assign a dense, zero-based ID to each distinct combination of `group` ID and `column` value."""
    encoded = column.dictionary_encode()
    combined = pa.array(group * len(encoded.dictionary) + encoded.indices.to_numpy())
    return combined.dictionary_encode().indices.to_numpy().astype(np.int64)
