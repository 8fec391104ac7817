"""Publish the daily series as named tables and summarize the published data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.loads.loaders import AppendingLoader
from skytally.series.totals import summed_measures
from skytally.sinks.datasets import Dataset, Table
from skytally.sources.lookups import Lookups


def publish_series(
    flights: DataFrame, lookups: Lookups, dataset: Dataset, staging: str | None = None
) -> DataFrame:
    """Overwrite and read back the three tables, returning one row each with its columns, row count and totals."""
    loader = AppendingLoader(dataset, staging)
    loader.rebuild(flights, lookups)
    return reduce(
        DataFrame.union,
        (_summarize_table(dataset, table) for table in loader.tables.tables.values()),
    )


def _summarize_table(dataset: Dataset, table: Table) -> DataFrame:
    df = dataset.read(table)
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("n_rows"),
        *summed_measures(),
    ).fillna({"n_flights": 0})
