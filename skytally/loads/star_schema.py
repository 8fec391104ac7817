"""A star schema of flight facts with SCD Type 2 airline and airport dimensions, which preserve historical names.

Each version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); a null bound is open-ended.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans.concurrency import run_concurrently
from skytally.plans.joins import broadcast_if_small
from skytally.plans.lineage import staged
from skytally.schema import AIRLINE, ALL_SERIES, DEST, ORIGIN, flight_columns
from skytally.sinks.datasets import FolderDataset, Table
from skytally.sources.lookups import Lookups
from skytally.sources.tables import literal_table

# Surrogate key of each dimension's unknown member, used for flights with no date or no matching version.
UNKNOWN_VERSION_ID = 0

_VERSION_COLUMNS = {
    "valid_from": "date",
    "valid_to": "date",
    "name": "string",
    "version_id": "bigint",
}
AIRLINE_VERSIONS = Table("airline_versions", {"code": "string"} | _VERSION_COLUMNS)
AIRPORT_VERSIONS = Table("airport_versions", {"code": "bigint"} | _VERSION_COLUMNS)

_DIMENSION_TABLES = {
    AIRLINE: AIRLINE_VERSIONS,
    ORIGIN: AIRPORT_VERSIONS,
    DEST: AIRPORT_VERSIONS,
}
_FOREIGN_KEYS = {role: f"{role.label}_version_id" for role in ALL_SERIES}
_FACT_COLUMNS = flight_columns(
    ["record_id", "FlightDate", "DepDelayMinutes", "ArrDelayMinutes"]
)
FLIGHT_FACTS = Table(
    "flight_facts", _FACT_COLUMNS | dict.fromkeys(_FOREIGN_KEYS.values(), "bigint")
)


def update_dimensions(
    dataset: FolderDataset, lookups: Lookups, effective: datetime.date | None
) -> None:
    """Merge a lookup snapshot into the dimensions as of `effective` (None for no start date). Apply oldest first.

    Duplicate codes resolve to the smallest name. Unchanged versions keep their ID, so the merge is idempotent.
    Other current versions are closed on the effective date, and new or renamed codes get a new version.
    """
    deduplicated = lookups.unique()
    snapshots = (
        (AIRLINE_VERSIONS, deduplicated.airlines),
        (AIRPORT_VERSIONS, deduplicated.airports),
    )
    run_concurrently(
        dataset.spark,
        (
            partial(_merge_scd2_snapshot, dataset, *snapshot, effective)
            for snapshot in snapshots
        ),
    )


def load_facts(dataset: FolderDataset, flights: DataFrame) -> None:
    """Overwrite the fact table with one row per flight, referencing the dimension versions valid on its date."""
    flight_date = F.col("FlightDate")
    is_valid_on_date = (
        flight_date >= F.coalesce("valid_from", flight_date)
    ) & F.coalesce(flight_date < F.col("valid_to"), F.lit(True))
    for role, foreign_key in _FOREIGN_KEYS.items():
        versions = broadcast_if_small(
            dataset.read(_DIMENSION_TABLES[role]).drop("name")
        )
        joined = flights.join(
            versions,
            (F.col(role.code_column) == F.col("code")) & is_valid_on_date,
            "left",
        )
        flights = joined.select(
            *flights.columns,
            F.coalesce("version_id", F.lit(UNKNOWN_VERSION_ID)).alias(foreign_key),
        )
    dataset.replace(FLIGHT_FACTS, flights)


def count_fact_references(dataset: FolderDataset) -> DataFrame:
    """Return every version in both dimensions with its number of foreign key references from the fact table."""
    airlines, airports = (
        dataset.read(table).select(
            F.lit(dimension).alias("dimension"),
            F.col("code").cast("string"),
            *_VERSION_COLUMNS,
        )
        for dimension, table in (
            ("airline", AIRLINE_VERSIONS),
            ("airport", AIRPORT_VERSIONS),
        )
    )
    references = dataset.read(FLIGHT_FACTS).unpivot(
        [], list(_FOREIGN_KEYS.values()), "link", "version_id"
    )
    dimension = (
        F.when(F.col("link") == _FOREIGN_KEYS[AIRLINE], "airline")
        .otherwise("airport")
        .alias("dimension")
    )
    counts = references.groupBy(dimension, "version_id").count()
    versions_with_counts = airlines.union(airports).join(
        counts, ["dimension", "version_id"], "left"
    )
    return versions_with_counts.select(
        *airlines.columns, F.zeroifnull("count").alias("n_links")
    )


def _merge_scd2_snapshot(
    dataset: FolderDataset,
    table: Table,
    edition: DataFrame,
    effective: datetime.date | None,
) -> None:
    dataset.finish_rewrites(table)
    target = dataset.read(table)
    effective_date = F.lit(effective).cast("date")
    n_target_rows, last_change_date = target.agg(
        F.count("*"), F.max(F.greatest("valid_from", "valid_to"))
    ).first()
    if last_change_date and (effective is None or effective < last_change_date):
        raise ValueError(f"{table.name} already holds an edition of {last_change_date}")

    is_current = F.col("code").isNotNull() & F.col("valid_to").isNull()
    source = edition.filter("code IS NOT NULL").select(
        "code", F.struct("name").alias("listed")
    )
    is_unchanged = F.col("version_id").isNotNull() & F.col("listed").eqNullSafe(
        F.struct("name")
    )
    with staged(target.filter(is_current).join(source, "code", "full")) as joined:
        if n_target_rows and joined.filter(~is_unchanged).isEmpty():
            return
        # Drop versions that would close on their start date, since their validity interval is empty.
        existing_versions = joined.filter(
            F.col("version_id").isNotNull()
            & (is_unchanged | ~effective_date.eqNullSafe(F.col("valid_from")))
        )
        existing_versions = existing_versions.withColumn(
            "valid_to", F.when(~is_unchanged, effective_date)
        ).drop("listed")
        new_versions = joined.filter(F.col("listed").isNotNull() & ~is_unchanged)
        new_versions = new_versions.select(
            "code",
            effective_date,
            F.lit(None),
            "listed.name",
            F.xxhash64("code", effective_date),
        )
        unknown_member = literal_table(
            dataset.spark, [(None, None, None, None, UNKNOWN_VERSION_ID)], table.columns
        )
        expired_versions = target.filter(F.col("valid_to").isNotNull())
        dataset.rewrite_partitions(
            table,
            unknown_member.union(expired_versions)
            .union(existing_versions)
            .union(new_versions),
        )
