"""DuckDB reference SQL for the audits. Tests compare each query with the constant of the same name."""

from skytally.schema import CORE_COLUMNS, FLIGHT_KEY
from skytally.series.sql import AIRPORT_NAME, enriched
from skytally.sources.sql import (
    PARSED_LOOKUPS,
    SPLIT_LINES,
    field_by_name_sql,
    cast_field_sql,
)

_KEY = ", ".join(FLIGHT_KEY)
_HAS_KEY = f"COLUMNS({list(FLIGHT_KEY)}) IS NOT NULL"
_VERSION = "(DestAirportID, Tail_Number, DepDelayMinutes, ArrDelayMinutes)"

VALIDATE_FILE_HEADERS = f"""
WITH {SPLIT_LINES},
compared AS (
    SELECT path, names,
        list_filter({list(CORE_COLUMNS)}, lambda c: NOT list_contains(names, c)) AS missing,
        list_filter({list(CORE_COLUMNS)}, lambda c: list_position(names, c) <> list_position(baseline, c)) AS moved
    FROM (SELECT *, first_value(names) OVER (ORDER BY path) AS baseline FROM headers))
SELECT path, CASE WHEN len(missing) > 0 THEN 'missing' WHEN len(moved) > 0 THEN 'moved' ELSE 'ok' END AS status,
    len(list_filter(names, lambda n: n <> ''))::INT AS n_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(moved, ','), '') AS moved_columns,
    (SELECT count(*) FROM split_lines s WHERE s.path = compared.path) AS n_lines
FROM compared"""

_FIRST_TYPE_THAT_FITS = " ".join(
    f"WHEN count({cast_field_sql('value', dtype)}) = count(*) THEN '{dtype}'"
    for dtype in ("int", "bigint", "double", "date")
)

INFER_FILE_SCHEMAS = f"""
WITH {SPLIT_LINES},
named AS (SELECT path, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS "position" FROM headers),
cells AS (
    SELECT path, column_name, fields["position"] AS value FROM split_lines JOIN named USING (path) WHERE value <> ''),
by_file AS (SELECT path, column_name, count(*) AS n, CASE {_FIRST_TYPE_THAT_FITS} END AS kind FROM cells GROUP BY ALL),
by_name AS (SELECT column_name, CASE {_FIRST_TYPE_THAT_FITS} END AS kind FROM cells GROUP BY ALL)
SELECT named.*, coalesce(n, 0) AS n_values,
    coalesce(by_file.kind, 'string') AS file_type, coalesce(by_name.kind, 'string') AS history_type
FROM named LEFT JOIN by_file USING (path, column_name) LEFT JOIN by_name USING (column_name)
WHERE column_name <> ''"""

_BAD_COLUMNS = ", ".join(
    f"CASE WHEN {field_by_name_sql(name)} <> '' AND {cast_field_sql(field_by_name_sql(name), dtype)} IS NULL THEN '{name}' END"
    for name, dtype in CORE_COLUMNS.items()
)

QUARANTINE_BAD_LINES = f"""
WITH {SPLIT_LINES}
SELECT line_id, path,
    CASE WHEN len(fields) < len(names) THEN 'too_few_fields' WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN bad_columns <> '' THEN 'bad_value' END AS reason,
    bad_columns, line
FROM (SELECT *, concat_ws(',', {_BAD_COLUMNS}) AS bad_columns FROM split_lines)
WHERE reason IS NOT NULL"""

LOOKUP_KEY_AUDIT = f"""
WITH used AS (
    SELECT 'airline' AS role, Reporting_Airline AS code, count(*) AS n_flights FROM flights GROUP BY 2
    UNION ALL SELECT 'origin', OriginAirportID::VARCHAR, count(*) FROM flights GROUP BY 2
    UNION ALL SELECT 'dest', DestAirportID::VARCHAR, count(*) FROM flights GROUP BY 2),
listed AS (
    SELECT 'airline' AS role, Code AS code, Description AS name FROM airlines
    UNION ALL SELECT unnest(['origin', 'dest']), Code::VARCHAR, {AIRPORT_NAME} FROM airports),
matched AS (
    SELECT used.*, count(listed.code) AS n_lookup_rows, min(name) AS name
    FROM used LEFT JOIN listed USING (role, code) GROUP BY ALL)
SELECT role, code, n_flights, n_lookup_rows,
    CASE WHEN code IS NULL THEN 'null_code' WHEN n_lookup_rows = 0 THEN 'unmatched'
        WHEN n_lookup_rows > 1 THEN 'repeated' WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN EXISTS (FROM listed l WHERE l.role = m.role AND l.name = m.name AND l.code <> m.code) THEN 'shared_name'
        ELSE 'ok' END AS status
FROM matched m"""

_PERIOD_TOTALS = """"Year", "Month", count(*) AS n,
    coalesce(sum(ArrDelayMinutes), 0) AS arr, coalesce(sum(DepDelayMinutes), 0) AS dep"""

RECONCILE_SERIES_TOTALS = f"""
SELECT unnest(['airline', 'origin', 'dest']) AS series, r."Year", r."Month", r.n AS raw_flights, s.n AS series_flights,
    s.arr - r.arr AS extra_mins_arr, s.dep - r.dep AS extra_mins_dep,
    s.n = r.n AND s.arr = r.arr AND s.dep = r.dep AS balanced
FROM (SELECT {_PERIOD_TOTALS} FROM flights GROUP BY ALL) r
JOIN (SELECT {_PERIOD_TOTALS} FROM {enriched()} GROUP BY ALL) s
    ON r."Year" IS NOT DISTINCT FROM s."Year" AND r."Month" IS NOT DISTINCT FROM s."Month"
"""

DUPLICATE_FLIGHTS = f"""
SELECT {_KEY}, count(*) AS n_rows, count(DISTINCT (file_year, file_month)) AS n_files,
    count(DISTINCT {_VERSION}) AS n_versions, max(record_id) AS newest_record_id,
    coalesce(sum(ArrDelayMinutes) FILTER (record_id < newest), 0) AS surplus_mins_delay_arr
FROM (SELECT *, max(record_id) OVER (PARTITION BY {_KEY}) AS newest FROM flights WHERE {_HAS_KEY})
GROUP BY ALL HAVING count(*) > 1"""

CALENDAR_CONSISTENCY = """
SELECT file_year, file_month, count(*) AS n_rows, count(*) FILTER (FlightDate IS NULL) AS n_undated,
    count(*) FILTER (FlightDate < opens) AS n_late, count(*) FILTER (FlightDate > last_day(opens)) AS n_early,
    count(FlightDate) FILTER ("Year" IS DISTINCT FROM year(FlightDate) OR "Month" IS DISTINCT FROM month(FlightDate)
        OR "Quarter" IS DISTINCT FROM quarter(FlightDate)) AS n_contradicting,
    count(DISTINCT last_day(FlightDate)) FILTER (last_day(FlightDate) <> last_day(opens)) AS n_other_months,
    (max(opens - FlightDate) FILTER (FlightDate < opens))::INT AS max_days_late
FROM (SELECT *, make_date(file_year, file_month, 1) AS opens FROM flights) GROUP BY ALL"""

REPORTING_GAPS = """
WITH served AS (SELECT Reporting_Airline, OriginAirportID, FlightDate, count(*) AS n FROM flights GROUP BY ALL)
SELECT a.Reporting_Airline, a.OriginAirportID, a.FlightDate + 1 AS gap_start, b.FlightDate - 1 AS gap_end,
    (b.FlightDate - a.FlightDate - 1)::INT AS n_days, a.n AS n_flights_before
FROM served a ASOF JOIN served b
    ON a.Reporting_Airline = b.Reporting_Airline AND a.OriginAirportID = b.OriginAirportID
    AND a.FlightDate < b.FlightDate
WHERE n_days >= 7"""

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT file_year, file_month, '{name}' AS column_name, count(*) AS n_rows, count(*) - count("{name}") AS n_null,
        count(DISTINCT "{name}") AS n_distinct FROM flights GROUP BY 1, 2"""
    for name in CORE_COLUMNS
)

PROFILE_FLIGHT_COLUMNS = f"""
SELECT *, n_null / n_rows AS null_share,
    lag(n_null / n_rows) OVER (PARTITION BY column_name ORDER BY file_year, file_month) AS previous_null_share
FROM ({_COLUMN_PROFILES})"""

_NEWEST_IN_FILE = f"""WHERE {_HAS_KEY}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY file_year, file_month, {_KEY})"""

REISSUE_CHANGES = f"""
WITH o AS (
    SELECT *, {_VERSION} AS version FROM flights SEMI JOIN reissued_flights USING (file_year, file_month)
    {_NEWEST_IN_FILE}),
n AS (SELECT *, {_VERSION} AS version FROM reissued_flights {_NEWEST_IN_FILE})
SELECT file_year, file_month, {_KEY},
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'corrected' END AS change,
    o.record_id AS old_record_id, n.record_id AS new_record_id,
    o.ArrDelayMinutes AS old_arr_delay, n.ArrDelayMinutes AS new_arr_delay
FROM o FULL JOIN n USING (file_year, file_month, {_KEY})
WHERE o.version IS DISTINCT FROM n.version"""

AIRLINE_CODE_REPAIRS = """
WITH unmatched AS (
    SELECT Reporting_Airline, count(*) AS n_flights FROM flights ANTI JOIN airlines ON Code = Reporting_Airline
    WHERE Reporting_Airline IS NOT NULL GROUP BY ALL)
SELECT Reporting_Airline, n_flights,
    CASE WHEN count(DISTINCT Code) = 1 THEN min(Code) END AS suggested_code,
    CASE WHEN count(DISTINCT Code) = 1 THEN min(Description) END AS suggested_name
FROM unmatched LEFT JOIN airlines ON upper(trim(Code, ' ')) = upper(trim(Reporting_Airline, ' '))
GROUP BY Reporting_Airline, n_flights"""

LOOKUP_CHANGES = f"""
WITH {PARSED_LOOKUPS},
used AS (
    SELECT role, code, count(*) AS n_flights
    FROM (SELECT unnest(['airline', 'origin', 'dest']) AS role,
            unnest([Reporting_Airline, OriginAirportID::VARCHAR, DestAirportID::VARCHAR]) AS code FROM flights)
    GROUP BY ALL),
listed(is_new, is_airline, code, name) AS (
    SELECT false, true, Code, Description FROM airlines
    UNION ALL SELECT true, true, Code, Description FROM parsed_airlines
    UNION ALL SELECT false, false, Code::VARCHAR, {AIRPORT_NAME} FROM airports
    UNION ALL SELECT true, false, Code::VARCHAR, {AIRPORT_NAME} FROM parsed_airports),
sides AS (
    SELECT role, used.code, n_flights,
        list([name] ORDER BY name) FILTER (NOT is_new) AS old_rows, min(name) FILTER (NOT is_new) AS old_name,
        list([name] ORDER BY name) FILTER (is_new) AS new_rows, min(name) FILTER (is_new) AS new_name
    FROM used JOIN listed ON listed.code = used.code AND is_airline = (role = 'airline') GROUP BY ALL)
SELECT role, code,
    CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'dropped'
        WHEN list_has_all(old_rows, new_rows) AND list_has_all(new_rows, old_rows) THEN 'recounted'
        ELSE 'renamed' END AS change,
    old_name, new_name, n_flights
FROM sides WHERE old_rows IS DISTINCT FROM new_rows"""

REPORTING_LAG = """
WITH counted AS (
    SELECT date_trunc('month', FlightDate)::DATE AS month_start,
        greatest(12 * (file_year - year(FlightDate)) + file_month - month(FlightDate), 0)::INT AS months_late,
        count(*) AS n_flights
    FROM flights WHERE FlightDate IS NOT NULL GROUP BY ALL)
SELECT own.*, sum(other.n_flights) FILTER (other.months_late <= own.months_late) / sum(other.n_flights)
    AS share_reported
FROM counted own JOIN counted other USING (month_start) GROUP BY ALL"""

THIN_REPORTING_DAYS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(FlightDate),
        max(greatest(FlightDate, last_day(make_date(file_year, file_month, 1)))), INTERVAL 1 DAY))::DATE AS FlightDate
    FROM flights),
daily AS (
    SELECT FlightDate, count(record_id) AS n_flights FROM calendar LEFT JOIN flights USING (FlightDate) GROUP BY ALL)
SELECT own.*, avg(other.n_flights) AS usual_flights
FROM daily own JOIN daily other ON abs(other.FlightDate - own.FlightDate) IN (7, 14, 21, 28)
GROUP BY ALL HAVING own.n_flights < 0.75 * usual_flights AND usual_flights - own.n_flights > 3 * sqrt(usual_flights)"""

IMPLAUSIBLE_FLIGHT_VALUES = """
WITH checked AS (
    SELECT file_year, file_month, record_id, count(*) OVER (PARTITION BY file_year, file_month) AS n_rows,
        CRSDepTime < 0 OR CRSDepTime > 2359 OR CRSDepTime % 100 > 59 AS impossible_time,
        OriginAirportID = DestAirportID AS same_airport,
        CRSElapsedTime <= 0 AS no_duration,
        Distance <= 0 AS no_distance,
        DepDelayMinutes > 1440 OR ArrDelayMinutes > 1440 AS delay_over_a_day,
        Cancelled = 1 AND ArrDelayMinutes IS NOT NULL AS cancelled_but_arrived,
        list_sum([CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay]) <> ArrDelayMinutes
            AS causes_do_not_add_up
    FROM flights)
SELECT file_year, file_month, fault, count(*) AS n_faulty, min(record_id) AS first_record_id,
    count(*) / min(n_rows) AS faulty_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (file_year, file_month, record_id, n_rows)) INTO NAME fault VALUE applies)
WHERE applies GROUP BY ALL"""

MONTHLY_FILE_GATE = f"""
WITH checked AS (
    SELECT *, coalesce(year(FlightDate) = file_year AND month(FlightDate) = file_month, false) AS is_in_month,
        day(last_day(make_date(file_year, file_month, 1))) AS n_days,
        EXISTS (FROM airlines WHERE Code = Reporting_Airline) AND EXISTS (FROM airports WHERE Code = OriginAirportID)
            AND EXISTS (FROM airports WHERE Code = DestAirportID) AS is_listed
    FROM flights),
measured AS (
    SELECT file_year, file_month, count(*) AS n_rows,
        (min(n_days) - count(DISTINCT FlightDate) FILTER (is_in_month)) / min(n_days) AS empty_days_share,
        count(*) FILTER (NOT is_in_month) / count(*) AS outside_month_share,
        count(*) FILTER (DepDelayMinutes + ArrDelayMinutes IS NULL) / count(*) AS without_delay_share,
        count(*) FILTER (NOT is_listed) / count(*) AS unlisted_code_share,
        (count(*) - least({", ".join(f'count("{name}")' for name in CORE_COLUMNS)})) / count(*) AS lost_column_share,
        greatest(0, 1 - count(*) / min(n_days) / avg(count(*) / min(n_days)) OVER (
            ORDER BY file_year, file_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS lost_rows_share
    FROM checked GROUP BY file_year, file_month)
SELECT *, concat_ws(',',
        if(empty_days_share > 0.1, 'empty_days', NULL), if(outside_month_share > 0.1, 'outside_month', NULL),
        if(without_delay_share > 0.5, 'without_delay', NULL), if(unlisted_code_share > 0.5, 'unlisted_code', NULL),
        if(lost_column_share > 0.5, 'lost_column', NULL), if(lost_rows_share > 0.3, 'lost_rows', NULL)
    ) AS failed_checks, if(failed_checks = '', 'load', 'hold') AS verdict
FROM measured"""

_UNREADABLE = " UNION ALL ".join(
    f"SELECT path, '{name}' AS column_name, {field_by_name_sql(name)} AS text FROM split_lines "
    f"WHERE text <> '' AND ({cast_field_sql('text', dtype)}) IS NULL"
    for name, dtype in CORE_COLUMNS.items()
)

UNREADABLE_RAW_VALUES = f"""
WITH {SPLIT_LINES}
SELECT column_name, text, count(*) AS n_values, count(DISTINCT path) AS n_files, min(path) AS first_path
FROM ({_UNREADABLE}) GROUP BY ALL"""
