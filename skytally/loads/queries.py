"""Load jobs over a data directory. Each writes to a new path in the shared directory and reads the result back."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.flights import is_history
from skytally.loads import star_schema
from skytally.loads.newest_flights import NEWEST_FLIGHTS, upsert_flights
from skytally.loads.publish import publish_series
from skytally.months import (
    FIRST_DAY_AFTER_HISTORY,
    FIRST_MONTHLY_LOAD,
    MONTHLY_LOADS,
    FileMonth,
)
from skytally.plans.lineage import new_work_folder
from skytally.schema import (
    ALL_SERIES,
    FILE_COLUMNS,
    FLIGHT_KEY,
    MEASURES,
    REVISABLE_COLUMNS,
)
from skytally.series.totals import summed_measures
from skytally.sinks.datasets import CatalogDataset, open_dataset, create_scratch_dataset
from skytally.sources.lookup_files import parse_lookups
from skytally.sources.lookups import read_lookups
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import literal_table, read_flights, read_table


def publish_series_tables(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    output_format: str = "parquet",
    staging: str | None = None,
) -> DataFrame:
    """Publish the series as named tables in a dataset (a new catalog database by default) and return a summary."""
    if dataset:
        target = open_dataset(spark, dataset, output_format, staging)
    else:
        target = CatalogDataset(
            spark, f"skytally_{uuid.uuid4().hex}", output_format, new_work_folder(spark)
        )
    return publish_series(
        read_flights(spark, data_dir), read_lookups(spark, data_dir), target, staging
    )


def upsert_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical, monthly and reissued data, and return the latest record for each flight."""
    flights = read_flights(spark, data_dir)
    dataset = create_scratch_dataset(spark)
    upsert_flights(dataset, flights.filter(is_history()), "history")
    upsert_flights(dataset, flights.filter(~is_history()), "monthly")
    upsert_flights(
        dataset,
        read_table(spark, data_dir, "reissued_flights"),
        "reissues",
        reissued=True,
    )
    return dataset.read(NEWEST_FLIGHTS).select(
        *FLIGHT_KEY, *REVISABLE_COLUMNS, *FILE_COLUMNS, "reissued"
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 airline and airport dimensions from both lookup versions and count fact references to each."""
    dataset = create_scratch_dataset(spark)
    updated_lookups = parse_lookups(read_table(spark, data_dir, "lookup_files"))
    star_schema.update_dimensions(
        dataset, read_lookups(spark, data_dir), effective=None
    )
    star_schema.update_dimensions(dataset, updated_lookups, FIRST_DAY_AFTER_HISTORY)
    star_schema.load_facts(dataset, read_flights(spark, data_dir))
    return star_schema.count_fact_references(dataset)
