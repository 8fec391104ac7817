"""Enrich the flight fact table with airline, origin and destination names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skytally.plans.joins import broadcast_if_small
from skytally.schema import ALL_SERIES, Series
from skytally.sources.lookups import Lookups

# Schema of the enriched fact table, in published column order.
ENRICHED_COLUMNS = {
    "Year": "int",
    "Quarter": "int",
    "Month": "int",
    "FlightDate": "date",
    "Flight_Number_Reporting_Airline": "bigint",
    "Tail_Number": "string",
    "airlane_name": "string",
    "Origin_AirportName": "string",
    "Dest_AirportName": "string",
    "DepDelayMinutes": "double",
    "ArrDelayMinutes": "double",
}


def with_names(
    df: DataFrame, lookups: Lookups, dimensions: Iterable[Series] = ALL_SERIES
) -> DataFrame:
    """Add each dimension's name column to a batch or streaming DataFrame by left-joining on its code column.

    Unmatched rows are kept with a null name. Duplicate lookup codes produce one output row per match.
    """
    for dim in dimensions:
        lookup = lookups.of_series(dim).toDF(dim.code_column, dim.name_column)
        df = df.join(broadcast_if_small(lookup), dim.code_column, "left")
    return df


def enrich_flights(
    flights: DataFrame, lookups: Lookups, keep: Iterable[str] = ()
) -> DataFrame:
    """Return the eleven enriched fact columns, preceded by any extra flight columns in `keep`."""
    return with_names(flights, lookups).select(*keep, *ENRICHED_COLUMNS)
