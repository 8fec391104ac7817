"""DuckDB reference SQL for the expected tables after each load, computed in full rather than incrementally."""

from skytally.series.sql import AIRPORT_NAME, DAY, TOTALS, enriched, stacked_series_sql
from skytally.sources.sql import PARSED_LOOKUPS

PUBLISH_SERIES_TABLES = f"""
SELECT table_name,
    'FlightDate,Year,Month,Quarter,' || name_column || ',n_flights,total_mins_delay_arr,total_mins_delay_dep'
        AS column_names,
    count(n_flights) AS n_rows, coalesce(sum(n_flights), 0)::BIGINT AS n_flights,
    sum(total_mins_delay_arr) AS total_mins_delay_arr, sum(total_mins_delay_dep) AS total_mins_delay_dep
FROM (VALUES ('airline', 'timeseries_agg_airlane', 'airlane_name'),
             ('origin', 'timeseries_agg_orig_airport', 'Origin_AirportName'),
             ('dest', 'timeseries_agg_dest_airport', 'Dest_AirportName')) published(series, table_name, name_column)
LEFT JOIN {stacked_series_sql(enriched())} USING (series)
GROUP BY ALL"""

_WITH_LAST_FILE = f"{TOTALS}, max(100 * file_year + file_month) AS last_file"

MERGE_MONTHS_INTO_SERIES = (
    f"SELECT * FROM {stacked_series_sql(enriched(), measures=_WITH_LAST_FILE)}"
)

RELOAD_REISSUED_MONTHS = f"""
WITH newest_editions AS (
    SELECT * FROM flights ANTI JOIN reissued_flights USING (file_year, file_month)
    UNION ALL BY NAME SELECT * FROM reissued_flights)
SELECT * FROM {stacked_series_sql(enriched("newest_editions"))}"""

WITHDRAW_MONTHLY_FILE = f"""
WITH remaining AS (FROM flights WHERE 100 * file_year + file_month <> 202401)
SELECT * FROM {stacked_series_sql(enriched("remaining"), measures=_WITH_LAST_FILE)}"""

RESTATE_SERIES_AFTER_LOOKUP_REFRESH = f"""
WITH {PARSED_LOOKUPS},
earlier AS {stacked_series_sql(enriched())},
later AS {stacked_series_sql(enriched("flights", "parsed_airlines", "parsed_airports"))}
SELECT changed.*, CASE WHEN e.series IS NULL THEN 'insert' ELSE 'update' END AS change
FROM (FROM later EXCEPT FROM earlier) changed
LEFT JOIN earlier e ON e.series = changed.series AND e.name IS NOT DISTINCT FROM changed.name
    AND e.FlightDate IS NOT DISTINCT FROM changed.FlightDate AND e."Year" IS NOT DISTINCT FROM changed."Year"
    AND e."Month" IS NOT DISTINCT FROM changed."Month" AND e."Quarter" IS NOT DISTINCT FROM changed."Quarter"
UNION ALL BY NAME
SELECT *, 'delete' AS change
FROM (SELECT series, {DAY}, name FROM earlier EXCEPT SELECT series, {DAY}, name FROM later)"""

UPSERT_FLIGHT_TABLE = """
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID, Tail_Number,
    DepDelayMinutes, ArrDelayMinutes, file_year, file_month, reissued
FROM (SELECT *, false AS reissued FROM flights UNION ALL SELECT *, true FROM reissued_flights)
WHERE COLUMNS(['FlightDate', 'Reporting_Airline', 'Flight_Number_Reporting_Airline', 'OriginAirportID']) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID
    ORDER BY file_year DESC, file_month DESC, reissued DESC, record_id DESC)"""

# Surrogate keys for dimension versions are assigned by the loader, so they are excluded here.
DIMENSION_VERSIONS_WITH_LINKS = f"""
WITH {PARSED_LOOKUPS},
editions AS (
    SELECT dimension, code, is_later, min(name) AS name FROM (
        SELECT 'airline' AS dimension, Code AS code, Description AS name, false AS is_later FROM airlines
        UNION ALL SELECT 'airline', Code, Description, true FROM parsed_airlines
        UNION ALL SELECT 'airport', Code::VARCHAR, {AIRPORT_NAME}, false FROM airports
        UNION ALL SELECT 'airport', Code::VARCHAR, {AIRPORT_NAME}, true FROM parsed_airports)
    WHERE code IS NOT NULL GROUP BY ALL),
versions AS (
    SELECT dimension, code, CASE WHEN bool_and(is_later) THEN DATE '2024-01-01' END AS valid_from,
        CASE WHEN NOT bool_or(is_later) THEN DATE '2024-01-01' END AS valid_to, name
    FROM editions GROUP BY dimension, code, name),
links AS (
    SELECT 'airline' AS dimension, Reporting_Airline AS code, FlightDate FROM flights
    UNION ALL SELECT 'airport', unnest([OriginAirportID, DestAirportID])::VARCHAR, FlightDate FROM flights),
known AS (
    SELECT v.*, count(FlightDate) FILTER (FlightDate >= coalesce(valid_from, '-infinity')
        AND FlightDate < coalesce(valid_to, 'infinity')) AS n_links
    FROM versions v LEFT JOIN links USING (dimension, code) GROUP BY ALL)
FROM known UNION ALL BY NAME
SELECT d AS dimension, (SELECT count(*) FROM links WHERE dimension = d)
    - (SELECT coalesce(sum(n_links), 0)::BIGINT FROM known WHERE dimension = d) AS n_links
FROM (VALUES ('airline'), ('airport')) dimensions(d)"""
