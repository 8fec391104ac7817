"""Airline and airport dimensions that map the codes in flight records to names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.partitions import coalesce_if_small
from skytally.schema import AIRLINE, Series
from skytally.sources.tables import read_table


def airport_name(description: Column) -> Column:
    """Extract the trimmed name from 'place, region: name', up to the next colon; null if there is no colon."""
    return F.trim(F.get(F.split(description, ":", 3), 1))


def airport_region(description: Column) -> Column:
    """Extract the trimmed region from 'place, region: name'; null if it is missing."""
    return F.nullif(
        F.trim(F.regexp_extract(description, "^[^:]*,([^,:]*):", 1)), F.lit("")
    )


def to_airline_dimension(airlines_df: DataFrame) -> DataFrame:
    """Rows of (Code, Description) as (airlane_id, airlane_name). Codes stay text: '07' and '7' differ."""
    return airlines_df.select(
        F.col("Code").alias("airlane_id"), F.col("Description").alias("airlane_name")
    )


def to_airport_dimension(airports_df: DataFrame) -> DataFrame:
    """Rows of (Code, Description) as (airport_id, Description, Airport_name)."""
    name = airport_name(F.col("Description"))
    return airports_df.select(
        F.col("Code").alias("airport_id"), "Description", name.alias("Airport_name")
    )


@dataclass(frozen=True)
class Lookups:
    """Airline and airport dimensions as (code, name). The source data may contain duplicate codes and names."""

    airlines: DataFrame
    airports: DataFrame

    @classmethod
    def of(cls, airlines_df: DataFrame, airports_df: DataFrame) -> Lookups:
        """Build the dimensions from the source lookup tables, each with Code and Description columns."""
        return cls(
            to_airline_dimension(coalesce_if_small(airlines_df)).toDF("code", "name"),
            to_airport_dimension(coalesce_if_small(airports_df))
            .drop("Description")
            .toDF("code", "name"),
        )

    def unique(self) -> Lookups:
        """Deduplicate by code, keeping the minimum name, to prevent fan-out when joining to flights."""
        min_name = F.min("name").alias("name")
        return Lookups(
            self.airlines.groupBy("code").agg(min_name),
            self.airports.groupBy("code").agg(min_name),
        )

    def of_series(self, series: Series) -> DataFrame:
        """Return the lookup table for a series. Origins and destinations both use the airport lookup."""
        return self.airlines if series == AIRLINE else self.airports


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the airline and airport lookups from a data directory."""
    return Lookups.of(
        read_table(spark, data_dir, "airlines"), read_table(spark, data_dir, "airports")
    )
