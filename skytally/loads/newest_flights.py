"""Maintain a table of the latest record for each flight by upserting deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import storage_period
from skytally.functions.predicates import all_present, is_one_of
from skytally.months import FileMonth
from skytally.operators.changes import newest_per_key
from skytally.operators.combining import keep_latest_within_partitions
from skytally.plans.concurrency import run_concurrently
from skytally.plans.joins import BROADCAST_LIMIT_ROWS
from skytally.plans.lineage import staged
from skytally.plans.partitions import (
    filter_partitions,
    count_rows_per_partition,
    collect_partition_values,
    repartition_for_write,
)
from skytally.schema import FILE_COLUMNS, FLIGHT_KEY, REVISABLE_COLUMNS, flight_columns
from skytally.sinks.datasets import FolderDataset, Table
from skytally.sources.raw_zone import RawZone

_REPORT = flight_columns(
    [*FLIGHT_KEY, *REVISABLE_COLUMNS, *FILE_COLUMNS, "record_id"]
) | {"reissued": "boolean"}

# Partitioned by the week of FlightDate, which is part of the key, so all records for a flight share a partition.
NEWEST_FLIGHTS = Table(
    "newest_flights", _REPORT | {"period": "int"}, ("period",), rebalance=False
)
UNKEYED_FLIGHTS = Table(
    "unkeyed_flights", _REPORT | {"delivery": "string"}, ("delivery",)
)

# Deduplication precedence: latest file month, then reissue over original, then last line in the file.
_PRECEDENCE = (*FILE_COLUMNS, "reissued", "record_id")


def upsert_flights(
    dataset: FolderDataset, flights: DataFrame, delivery: str, reissued: bool = False
) -> None:
    """Upsert a delivery into `newest_flights`, appending new flights and rewriting week partitions with updates.

    Precedence depends only on the records themselves, so the upsert is idempotent and independent of load order.
    Records with a null in the flight key are quarantined in `unkeyed_flights`, partitioned by delivery name.
    """
    records = flights.withColumn("reissued", F.lit(reissued)).select(*_REPORT)
    has_key = all_present(*FLIGHT_KEY)

    def quarantine() -> None:
        dataset.replace_partitions(
            UNKEYED_FLIGHTS,
            records.filter(~has_key).withColumn("delivery", F.lit(delivery)),
        )

    def upsert() -> None:
        _upsert_keyed_reports(
            dataset,
            records.filter(has_key).withColumn("period", storage_period("week")),
        )

    run_concurrently(dataset.spark, [upsert, quarantine])


def upsert_monthly_flights(
    dataset: FolderDataset, zone: RawZone, year: int, month: int, reissued: bool = False
) -> None:
    """Upsert a month from the raw zone, staging it so the upsert's repeated reads parse the CSV only once."""
    file_month = FileMonth.of(year, month)
    with staged(zone.read_months([file_month], numbered=True)) as flights:
        upsert_flights(
            dataset,
            flights,
            f"{file_month}-reissue" if reissued else str(file_month),
            reissued,
        )


def _upsert_keyed_reports(dataset: FolderDataset, incoming: DataFrame) -> None:
    dataset.finish_rewrites(NEWEST_FLIGHTS)
    if not dataset.partitions(NEWEST_FLIGHTS):
        dataset.append(NEWEST_FLIGHTS, _deduplicate_by_week(incoming, _PRECEDENCE))
        return
    with staged(
        dataset.read_matching(NEWEST_FLIGHTS, incoming, FLIGHT_KEY)
    ) as existing:
        combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
            incoming.withColumn("is_stored", F.lit(False))
        )
        latest = _deduplicate_by_week(combined, [*_PRECEDENCE, "is_stored"])
        with staged(latest.filter("NOT is_stored").drop("is_stored")) as upserts:
            updated_weeks = collect_partition_values(
                existing.join(upserts, list(FLIGHT_KEY), "left_semi"), ["period"]
            )
            in_updated_week = is_one_of(["period"], updated_weeks)
            if updated_weeks:
                _rewrite_week_partitions(dataset, upserts.filter(in_updated_week))
            dataset.append(NEWEST_FLIGHTS, upserts.filter(~in_updated_week))


def _deduplicate_by_week(records: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Keep the latest record per flight. Each task gets only a few weeks, so ranking and writing share one shuffle."""
    candidates = keep_latest_within_partitions(records, FLIGHT_KEY, precedence)
    repartitioned = repartition_for_write(
        candidates,
        FLIGHT_KEY,
        ["period"],
        count_rows_per_partition(records, ["period"]),
    )
    latest = newest_per_key(repartitioned, ["task", *FLIGHT_KEY], precedence)
    return latest.drop("task").sortWithinPartitions("period", *FLIGHT_KEY)


def _rewrite_week_partitions(dataset: FolderDataset, upserts: DataFrame) -> None:
    """Rewrite the affected week partitions. In weeks with few upserts, existing rows are copied without a shuffle."""
    existing = dataset.read(NEWEST_FLIGHTS)
    unchanged = filter_partitions(
        existing, upserts, ["period"], FLIGHT_KEY, "left_anti", BROADCAST_LIMIT_ROWS
    )
    dataset.rewrite_partitions(NEWEST_FLIGHTS, unchanged.unionByName(upserts))
