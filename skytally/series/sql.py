"""Reference DuckDB SQL for the dimensions, enriched fact table and series. Joins all lookups before aggregating."""

from skytally.series.enrich import ENRICHED_COLUMNS
from skytally.sources.sql import PARSED_LOOKUPS

DAY = 'FlightDate, "Year", "Month", "Quarter"'

TOTALS = """count(*) AS n_flights,
    sum(ArrDelayMinutes) AS total_mins_delay_arr, sum(DepDelayMinutes) AS total_mins_delay_dep"""

AIRPORT_NAME = "trim(string_split(Description, ':')[2], ' ')"


def enriched(
    flights: str = "flights", airlines: str = "airlines", airports: str = "airports"
) -> str:
    """Build a subquery that selects all flight columns plus the airline, origin and destination names."""
    return f"""(
    SELECT f.*, a.Description AS airlane_name, o.name AS Origin_AirportName, d.name AS Dest_AirportName
    FROM {flights} f
    LEFT JOIN {airlines} a ON f.Reporting_Airline = a.Code
    LEFT JOIN (SELECT Code, {AIRPORT_NAME} AS name FROM {airports}) o ON f.OriginAirportID = o.Code
    LEFT JOIN (SELECT Code, {AIRPORT_NAME} AS name FROM {airports}) d ON f.DestAirportID = d.Code)"""


def stacked_series_sql(
    enriched_flights: str, leading_keys: str = "", measures: str = TOTALS
) -> str:
    """Build a subquery that unions the three series. If non-empty, `leading_keys` must end with a comma."""
    name_columns = {
        "airline": "airlane_name",
        "origin": "Origin_AirportName",
        "dest": "Dest_AirportName",
    }
    selects = (
        f"SELECT {leading_keys} '{series}' AS series, {DAY}, {column} AS name, {measures} FROM {enriched_flights} "
        f"GROUP BY {leading_keys} {DAY}, {column}"
        for series, column in name_columns.items()
    )
    return f"({' UNION ALL '.join(selects)})"


AIRLINE_DIMENSION = f"WITH {PARSED_LOOKUPS} SELECT Code AS airlane_id, Description AS airlane_name FROM parsed_airlines"

AIRPORT_DIMENSION = f"""
WITH {PARSED_LOOKUPS}
SELECT Code AS airport_id, Description, {AIRPORT_NAME} AS Airport_name FROM parsed_airports"""

ENRICHED_FLIGHTS = f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM {enriched()}"

SERIES_AIRLINE = f"SELECT {DAY}, airlane_name, {TOTALS} FROM {enriched()} GROUP BY ALL"

SERIES_ORIGIN = (
    f"SELECT {DAY}, Origin_AirportName, {TOTALS} FROM {enriched()} GROUP BY ALL"
)

SERIES_DEST = f"SELECT {DAY}, Dest_AirportName, {TOTALS} FROM {enriched()} GROUP BY ALL"

_ONE_NAME_PER_CODE = f"""
    (SELECT min(Description) FROM airlines WHERE Code = Reporting_Airline) AS airlane_name,
    (SELECT min({AIRPORT_NAME}) FROM airports WHERE Code = OriginAirportID) AS Origin_AirportName,
    (SELECT min({AIRPORT_NAME}) FROM airports WHERE Code = DestAirportID) AS Dest_AirportName"""

SERIES_UNIQUE_LOOKUPS = f"WITH named AS (SELECT *, {_ONE_NAME_PER_CODE} FROM flights) FROM {stacked_series_sql('named')}"

SERIES_NEWEST_REPORTS = f"""
WITH editions AS (
    SELECT * FROM flights ANTI JOIN reissued_flights USING (file_year, file_month)
    UNION ALL BY NAME SELECT * FROM reissued_flights),
named AS (
    SELECT *, {_ONE_NAME_PER_CODE} FROM editions f
    WHERE NOT EXISTS (
        FROM editions later
        WHERE later.FlightDate = f.FlightDate AND later.Reporting_Airline = f.Reporting_Airline
            AND later.Flight_Number_Reporting_Airline = f.Flight_Number_Reporting_Airline
            AND later.OriginAirportID = f.OriginAirportID
            AND (later.file_year, later.file_month, later.record_id) > (f.file_year, f.file_month, f.record_id)))
FROM {stacked_series_sql("named")}"""

SERIES_REVISIONS = f"""
SELECT series, {DAY}, name, count(*) OVER same_row AS n_files, file AS first_file, max(file) OVER same_row AS last_file,
    n_flights AS first_n_flights, total_mins_delay_arr AS first_total_mins_delay_arr,
    total_mins_delay_dep AS first_total_mins_delay_dep, (sum(n_flights) OVER same_row)::BIGINT AS n_flights,
    sum(total_mins_delay_arr) OVER same_row AS total_mins_delay_arr,
    sum(total_mins_delay_dep) OVER same_row AS total_mins_delay_dep
FROM {stacked_series_sql(enriched("(SELECT *, 100 * file_year + file_month AS file FROM flights)"), "file,")}
WINDOW same_row AS (PARTITION BY series, {DAY}, name)
QUALIFY n_files > 1 AND file = min(file) OVER same_row"""

PREVIEW_SERIES = f"""
SELECT *, row_number() OVER (
    PARTITION BY series
    ORDER BY FlightDate DESC NULLS LAST, "Year" NULLS LAST, "Month" NULLS LAST, "Quarter" NULLS LAST, name NULLS LAST
)::INT AS "position"
FROM {stacked_series_sql(enriched())} QUALIFY "position" <= 20"""
