"""Column names, types and keys shared by every job."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# The eleven source columns used to build the daily series and the enriched fact table.
CORE_COLUMNS = {
    "Year": "int",
    "Quarter": "int",
    "Month": "int",
    "FlightDate": "date",
    "Reporting_Airline": "string",
    "Tail_Number": "string",
    "Flight_Number_Reporting_Airline": "bigint",
    "OriginAirportID": "bigint",
    "DestAirportID": "bigint",
    "DepDelayMinutes": "double",
    "ArrDelayMinutes": "double",
}

REPORTED_COLUMNS = CORE_COLUMNS | {
    "CRSDepTime": "int",
    "Cancelled": "double",
    "Diverted": "double",
    "CRSElapsedTime": "double",
    "Distance": "double",
    "CarrierDelay": "double",
    "WeatherDelay": "double",
    "NASDelay": "double",
    "SecurityDelay": "double",
    "LateAircraftDelay": "double",
}

# Identifies a row's monthly source file. Late-arriving reports appear in a later month's file.
FILE_COLUMNS = {"file_year": "int", "file_month": "int"}

FLIGHT_COLUMNS = {"record_id": "bigint"} | FILE_COLUMNS | REPORTED_COLUMNS

# Natural key of a flight. Not unique in the source data, which contains duplicates and revisions.
FLIGHT_KEY = (
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "OriginAirportID",
)

# Columns that a later report of the same flight may correct.
REVISABLE_COLUMNS = (
    "DestAirportID",
    "Tail_Number",
    "DepDelayMinutes",
    "ArrDelayMinutes",
)

ROUTE_KEY = ("OriginAirportID", "DestAirportID")

# Maps each arrival delay cause to the column holding its delay minutes.
CAUSE_COLUMNS = {
    "carrier": "CarrierDelay",
    "weather": "WeatherDelay",
    "nas": "NASDelay",
    "security": "SecurityDelay",
    "late_aircraft": "LateAircraftDelay",
}

AIRLINE_LOOKUP_COLUMNS = {"Code": "string", "Description": "string"}
AIRPORT_LOOKUP_COLUMNS = {"Code": "bigint", "Description": "string"}

# Year, Month and Quarter come from the source. They are never derived from FlightDate and may disagree with it.
DAY_COLUMNS = {"FlightDate": "date", "Year": "int", "Month": "int", "Quarter": "int"}

MEASURES = {
    "n_flights": "bigint",
    "total_mins_delay_arr": "double",
    "total_mins_delay_dep": "double",
}


@dataclass(frozen=True)
class Series:
    """Definition of a daily series: its label, lookup join key, name column and output table."""

    label: str
    code_column: str
    name_column: str
    table_name: str


# Dashboards depend on these table and column names, including the "airlane" misspelling.
AIRLINE = Series(
    "airline", "Reporting_Airline", "airlane_name", "timeseries_agg_airlane"
)
ORIGIN = Series(
    "origin", "OriginAirportID", "Origin_AirportName", "timeseries_agg_orig_airport"
)
DEST = Series(
    "dest", "DestAirportID", "Dest_AirportName", "timeseries_agg_dest_airport"
)
ALL_SERIES = (AIRLINE, ORIGIN, DEST)


def flight_columns(names: Iterable[str]) -> dict[str, str]:
    """Map the given flight column names to their types, preserving order."""
    return {name: FLIGHT_COLUMNS[name] for name in names}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
