"""Streaming jobs that maintain tables from typed flight reports. Each job returns the queries it started.

Reports can arrive months late and must still be counted, so no job uses a watermark. State still stays small: it
has one entry per day and airline or airport, or per aircraft, and never one per flight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.flights import (
    LATE_MINUTES,
    file_month_start,
    is_cancelled,
    storage_period,
)
from skytally.functions.predicates import all_present
from skytally.operators.changes import find_new_rows
from skytally.schema import (
    AIRLINE,
    CORE_COLUMNS,
    DAY_COLUMNS,
    FLIGHT_COLUMNS,
    MEASURES,
    to_ddl,
)
from skytally.series.enrich import ENRICHED_COLUMNS, enrich_flights
from skytally.series.totals import flight_measures
from skytally.sinks.datasets import Table
from skytally.sinks.series_tables import series_columns
from skytally.sources.lookups import Lookups
from skytally.streaming.target import FILE_STREAM_OPTIONS, StreamTarget

ENRICHED_FLIGHTS = Table("enriched_flights", {"record_id": "bigint"} | ENRICHED_COLUMNS)
RUNNING_AIRLINE_SERIES = Table(
    AIRLINE.table_name, series_columns(AIRLINE) | {"period": "int"}, ("period",)
)
DISTINCT_REPORTS = Table(
    "distinct_reports", CORE_COLUMNS | {"period": "int"}, ("period",), rebalance=False
)
QUARANTINED_FLIGHTS = Table("set_aside_flights", FLIGHT_COLUMNS | {"reason": "string"})
ORIGIN_TOTALS = Table(
    "origin_totals",
    {
        "FlightDate": "date",
        "OriginAirportID": "bigint",
        **MEASURES,
        "n_too_late": "bigint",
        "period": "int",
    },
    ("period",),
)
DELAY_ALERTS = Table(
    "delay_alerts",
    {
        "OriginAirportID": "bigint",
        "first_day": "date",
        "last_day": "date",
        "n_flights": "bigint",
        "n_troubled": "bigint",
        "period": "int",
    },
    ("period",),
)
AIRCRAFT_STATE = Table(
    "aircraft_state",
    {
        "Tail_Number": "string",
        "n_flights": "bigint",
        "total_miles": "double",
        "total_mins_delay_arr": "double",
        "last_record_id": "bigint",
        "last_date": "date",
        "last_airport_id": "bigint",
        "bucket": "int",
    },
    ("bucket",),
)

# Determines the table's partition layout: changing it requires rebuilding `aircraft_state`.
_AIRCRAFT_BUCKETS = 8


def read_flight_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet flight reports as a stream with the declared schema."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    return (
        spark.readStream.schema(to_ddl(FLIGHT_COLUMNS))
        .options(**FILE_STREAM_OPTIONS, **rate_limit)
        .parquet(input_dir)
    )


def follow_enriched(
    flights: DataFrame, target: StreamTarget, lookups: Lookups
) -> list[StreamingQuery]:
    """Enrich each report with airline and airport names and append it to `enriched_flights`."""
    return [
        target.append(
            ENRICHED_FLIGHTS, enrich_flights(flights, lookups, keep=["record_id"])
        )
    ]


def follow_airline_series(
    flights: DataFrame, target: StreamTarget, lookups: Lookups
) -> list[StreamingQuery]:
    """Upsert daily totals per airline. A late-arriving report updates the row for its flight date, however old."""
    keys = [*DAY_COLUMNS, AIRLINE.name_column]
    totals = enrich_flights(flights, lookups).groupBy(keys).agg(*flight_measures())
    return [
        target.upsert(
            RUNNING_AIRLINE_SERIES,
            totals.withColumn("period", storage_period("month")),
            keys,
        )
    ]


def follow_origin_totals(
    flights: DataFrame, target: StreamTarget, grace_days: int = 31
) -> list[StreamingQuery]:
    """Upsert daily totals per origin, with a cutoff for late-arriving data.

    Too-late and undated reports are quarantined in `set_aside_flights`. A report is too late if it is dated more
    than `grace_days` before its file's month. Unlike a watermark, this cutoff depends only on the report, so the
    result is independent of arrival order and batch boundaries.
    """
    is_too_late = F.datediff(file_month_start(), "FlightDate") > grace_days
    reason = F.when(F.col("FlightDate").isNull(), "undated").when(
        is_too_late, "too_late"
    )
    keys = ["FlightDate", "OriginAirportID"]
    totals = (
        flights.filter(all_present("FlightDate"))
        .groupBy(keys)
        .agg(
            *flight_measures(weight=F.when(~is_too_late, 1)),
            F.count_if(is_too_late).alias("n_too_late")
        )
        .withColumns(
            {"n_flights": F.zeroifnull("n_flights"), "period": storage_period("month")}
        )
    )
    return [
        target.upsert(ORIGIN_TOTALS, totals, keys),
        target.append(
            QUARANTINED_FLIGHTS,
            flights.withColumn("reason", reason).filter(all_present("reason")),
        ),
    ]


def follow_distinct_reports(
    flights: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Append deduplicated reports to `distinct_reports`, dropping duplicates no matter how late they arrive.

    Deduplication runs against the table itself, because a state store would need a second copy of every report.
    Each batch is compared only with stored reports that have a matching hash, which also covers replayed batches.
    """
    dataset = target.dataset

    def append_new_reports(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = dataset.read_matching(DISTINCT_REPORTS, batch_df, CORE_COLUMNS)
        dataset.append(
            DISTINCT_REPORTS,
            find_new_rows(batch_df, existing_df, DISTINCT_REPORTS.partition_by),
        )

    stream_df = flights.select(*CORE_COLUMNS, storage_period("month").alias("period"))
    return [target.each_batch(DISTINCT_REPORTS.name, stream_df, append_new_reports)]


def follow_delay_alerts(
    flights: DataFrame, target: StreamTarget, window_days: int = 3, min_flights: int = 5
) -> list[StreamingQuery]:
    """Maintain `delay_alerts`: sliding windows where at least half of an airport's departures are late or cancelled.

    Late-arriving reports can raise or retract alerts for past windows.
    """
    keys = ["OriginAirportID", "first_day"]
    window_starts = F.array(
        *(F.date_sub("FlightDate", offset) for offset in range(window_days))
    )
    is_disrupted = is_cancelled() | (F.col("DepDelayMinutes") >= LATE_MINUTES)
    window_counts = (
        flights.filter(all_present("OriginAirportID", "FlightDate"))
        .withColumn("first_day", F.explode(window_starts))
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_disrupted).alias("n_troubled"),
        )
        .withColumn("last_day", F.date_add("first_day", window_days - 1))
        .withColumn("period", storage_period("month", "first_day"))
    )
    is_alert = (F.col("n_flights") >= min_flights) & (
        F.col("n_troubled") * 2 >= F.col("n_flights")
    )
    return [target.upsert(DELAY_ALERTS, window_counts, keys, keep=is_alert)]


def follow_aircraft(flights: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Upsert each tail number's running totals and latest flight (by schedule, not arrival) into `aircraft_state`."""
    latest_flight = F.max(
        F.struct("FlightDate", "CRSDepTime", "record_id", "DestAirportID")
    )
    state_df = (
        flights.filter(all_present("Tail_Number", "FlightDate") & ~is_cancelled())
        .groupBy("Tail_Number")
        .agg(
            F.count("*").alias("n_flights"),
            F.sum("Distance").alias("total_miles"),
            F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
            latest_flight["record_id"].alias("last_record_id"),
            latest_flight["FlightDate"].alias("last_date"),
            latest_flight["DestAirportID"].alias("last_airport_id"),
        )
        .withColumn(
            "bucket",
            F.pmod(F.xxhash64("Tail_Number"), F.lit(_AIRCRAFT_BUCKETS)).cast("int"),
        )
    )
    return [target.upsert(AIRCRAFT_STATE, state_df, ["Tail_Number"])]
