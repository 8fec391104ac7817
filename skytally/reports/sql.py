"""The reports stated plainly in DuckDB's dialect. Tests compare each query with the constant of the same name."""

from skytally.series.sql import AIRPORT_NAME, TOTALS, enriched

VALID_TIME = "CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60"
MINUTE_OF_DAY = "(CRSDepTime // 100 * 60 + CRSDepTime % 100)"
_DUE_OUT = f"((FlightDate - DATE '1970-01-01') * 1440 + {MINUTE_OF_DAY})"

_ROLLUP_TOTALS = f"{TOTALS}, sum(ArrDelayMinutes) / count(*) AS arr_delay_per_flight"

AIRLINE_PERIOD_ROLLUP = f"""
WITH e AS {enriched()}
SELECT 'month' AS level, airlane_name, "Year", "Quarter", "Month", {_ROLLUP_TOTALS} FROM e GROUP BY ALL
UNION ALL BY NAME SELECT 'quarter' AS level, airlane_name, "Year", "Quarter", {_ROLLUP_TOTALS} FROM e GROUP BY ALL
UNION ALL BY NAME SELECT 'year' AS level, airlane_name, "Year", {_ROLLUP_TOTALS} FROM e GROUP BY ALL
UNION ALL BY NAME SELECT 'airline' AS level, airlane_name, {_ROLLUP_TOTALS} FROM e GROUP BY ALL
UNION ALL BY NAME SELECT 'all' AS level, {_ROLLUP_TOTALS} FROM e"""

AIRLINE_MONTHLY_RANKING = f"""
WITH monthly AS (
    SELECT "Year", "Month", airlane_name, count(*) AS n_flights, sum(ArrDelayMinutes) / count(*) AS arr_delay_per_flight
    FROM {enriched()} WHERE airlane_name IS NOT NULL AND "Year" IS NOT NULL AND "Month" BETWEEN 1 AND 12
    GROUP BY ALL HAVING count(ArrDelayMinutes) > 0),
ranked AS (
    SELECT *, 1 + (SELECT count(*)::INT FROM monthly o WHERE o."Year" = m."Year" AND o."Month" = m."Month"
        AND o.arr_delay_per_flight < m.arr_delay_per_flight) AS delay_rank
    FROM monthly m)
SELECT r.*, p.delay_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
    ON p.airlane_name = r.airlane_name AND p."Year" * 12 + p."Month" + 1 = r."Year" * 12 + r."Month"
"""

AIRLINE_ROLLING_DELAY = f"""
WITH daily AS (
    SELECT airlane_name, FlightDate, count(*) AS n, coalesce(sum(ArrDelayMinutes), 0) AS mins FROM {enriched()}
    WHERE airlane_name IS NOT NULL AND FlightDate IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT airlane_name, unnest(generate_series(min(FlightDate), max(FlightDate), INTERVAL 1 DAY))::DATE AS FlightDate
    FROM daily GROUP BY 1)
SELECT airlane_name, FlightDate, coalesce(n, 0) AS n_flights,
    sum(mins) OVER w7 / sum(n) OVER w7 AS delay_per_flight_7d,
    sum(mins) OVER w28 / sum(n) OVER w28 AS delay_per_flight_28d,
    coalesce(sum(mins) OVER (PARTITION BY airlane_name, year(FlightDate) ORDER BY FlightDate), 0) AS mins_delay_ytd
FROM calendar LEFT JOIN daily USING (airlane_name, FlightDate)
WINDOW w7 AS (PARTITION BY airlane_name ORDER BY FlightDate RANGE INTERVAL 6 DAY PRECEDING),
    w28 AS (PARTITION BY airlane_name ORDER BY FlightDate RANGE INTERVAL 27 DAY PRECEDING)"""

ON_TIME_SCORECARD = """
SELECT "Year", "Month", Reporting_Airline, count(*) AS n_flights,
    count(*) FILTER (class = 'cancelled') AS n_cancelled, count(*) FILTER (class = 'diverted') AS n_diverted,
    count(*) FILTER (class = 'unknown') AS n_unknown, count(*) FILTER (class = 'late') AS n_late,
    count(*) FILTER (class = 'on time') AS n_on_time, n_on_time / n_flights AS on_time_share,
    avg(ArrDelayMinutes) FILTER (class = 'late') AS mean_mins_when_late
FROM (
    SELECT *, CASE WHEN Cancelled = 1 THEN 'cancelled' WHEN Diverted = 1 THEN 'diverted'
        WHEN ArrDelayMinutes IS NULL THEN 'unknown' WHEN ArrDelayMinutes >= 15 THEN 'late' ELSE 'on time' END AS class
    FROM flights)
GROUP BY 1, 2, 3"""

DELAY_CAUSE_BREAKDOWN = """
WITH late AS (
    SELECT *, list_transform([CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay],
        lambda m: CASE WHEN m > 0 THEN m ELSE 0 END) AS reported
    FROM flights WHERE ArrDelayMinutes >= 15),
parts AS (
    SELECT "Year", Reporting_Airline,
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft', 'unexplained']) AS cause,
        unnest(list_append(reported, ArrDelayMinutes - list_sum(reported))) AS mins
    FROM late)
SELECT "Year", Reporting_Airline, cause, count(*) AS n_flights, sum(mins) AS total_mins,
    sum(mins) / sum(sum(mins)) OVER (PARTITION BY "Year", Reporting_Airline) AS cause_share
FROM parts WHERE mins > 0 GROUP BY 1, 2, 3"""

ROUTE_ADJUSTED_AIRLINE_DELAY = """
WITH used AS (
    FROM flights WHERE COLUMNS(['Year', 'Month', 'Reporting_Airline', 'OriginAirportID', 'DestAirportID',
        'ArrDelayMinutes']) IS NOT NULL),
benchmarked AS (
    SELECT f.record_id, f."Year", f.Reporting_Airline, f.ArrDelayMinutes, avg(r.ArrDelayMinutes) AS benchmark
    FROM used f LEFT JOIN used r ON r."Year" = f."Year" AND r."Month" = f."Month"
        AND r.OriginAirportID = f.OriginAirportID AND r.DestAirportID = f.DestAirportID
        AND r.Reporting_Airline <> f.Reporting_Airline
    GROUP BY ALL)
SELECT "Year", Reporting_Airline, count(*) AS n_flights, count(benchmark) AS n_compared,
    avg(ArrDelayMinutes) FILTER (benchmark IS NOT NULL) AS own_mean_delay, avg(benchmark) AS rival_mean_delay,
    own_mean_delay / nullif(rival_mean_delay, 0) AS delay_ratio
FROM benchmarked GROUP BY 1, 2"""

WORST_ORIGIN_AIRPORTS = f"""
WITH totals AS (
    SELECT "Year", "Quarter", Origin_AirportName, count(*) AS n_flights, sum(DepDelayMinutes) AS mins
    FROM {enriched()} GROUP BY ALL)
SELECT "Year", "Quarter",
    row_number() OVER (PARTITION BY "Year", "Quarter" ORDER BY mins DESC, Origin_AirportName)::INT AS "position",
    Origin_AirportName, n_flights, mins AS total_mins_delay_dep, mins / all_mins AS delay_share
FROM totals JOIN (SELECT "Year", "Quarter", sum(mins) AS all_mins FROM totals GROUP BY ALL) USING ("Year", "Quarter")
WHERE Origin_AirportName IS NOT NULL AND mins > 0 QUALIFY "position" <= 10"""

AIRPORT_DAILY_BALANCE = f"""
WITH e AS {enriched()},
o AS (SELECT FlightDate, Origin_AirportName AS name, count(*) AS n, sum(DepDelayMinutes) AS mins FROM e GROUP BY ALL),
i AS (SELECT FlightDate, Dest_AirportName AS name, count(*) AS n, sum(ArrDelayMinutes) AS mins FROM e GROUP BY ALL)
SELECT coalesce(o.FlightDate, i.FlightDate) AS FlightDate, coalesce(o.name, i.name) AS airport_name,
    coalesce(o.n, 0) AS n_departures, coalesce(i.n, 0) AS n_arrivals, o.mins AS mins_delay_out, i.mins AS mins_delay_in,
    coalesce(o.mins, 0) - coalesce(i.mins, 0) AS mins_added
FROM o FULL JOIN i ON o.FlightDate IS NOT DISTINCT FROM i.FlightDate AND o.name IS NOT DISTINCT FROM i.name"""

DEST_YEAR_OVER_YEAR = f"""
WITH monthly AS (
    SELECT Dest_AirportName, "Year", "Month", count(*) AS n_flights,
        sum(ArrDelayMinutes) / count(*) AS arr_delay_per_flight
    FROM {enriched()} WHERE "Year" IS NOT NULL AND "Month" IS NOT NULL GROUP BY ALL)
SELECT m.*, p.n_flights AS prior_flights, m.n_flights / p.n_flights AS traffic_ratio,
    p.arr_delay_per_flight AS prior_delay_per_flight
FROM monthly m LEFT JOIN monthly p
    ON p.Dest_AirportName IS NOT DISTINCT FROM m.Dest_AirportName AND p."Month" = m."Month" AND p."Year" = m."Year" - 1
"""

AIRPORT_DISRUPTION_DAYS = f"""
WITH daily AS (
    SELECT Origin_AirportName, FlightDate, count(*) AS n, coalesce(sum(DepDelayMinutes), 0)::HUGEINT AS mins
    FROM {enriched()} GROUP BY ALL),
disrupted AS (
    SELECT d.Origin_AirportName, d.FlightDate, d.n AS n_flights, d.mins / d.n AS delay_per_flight,
        sum(b.mins) / sum(b.n) AS baseline
    FROM daily d JOIN daily b
        ON b.Origin_AirportName = d.Origin_AirportName AND b.FlightDate BETWEEN d.FlightDate - 28 AND d.FlightDate - 1
    GROUP BY d.Origin_AirportName, d.FlightDate, d.n, d.mins
    HAVING sum(b.n) >= 10 AND d.mins >= 30 * d.n AND d.mins * sum(b.n) > 3 * sum(b.mins) * d.n),
marked AS (
    SELECT *, lag(FlightDate) OVER (PARTITION BY Origin_AirportName ORDER BY FlightDate) AS previous FROM disrupted)
SELECT * EXCLUDE (previous), max(FlightDate) FILTER (previous IS DISTINCT FROM FlightDate - 1)
    OVER (PARTITION BY Origin_AirportName ORDER BY FlightDate) AS spell_start
FROM marked"""

AIRPORT_DELAY_CORRELATION = """
WITH daily AS (
    SELECT OriginAirportID AS airport, FlightDate, avg(DepDelayMinutes) AS v
    FROM flights WHERE DepDelayMinutes IS NOT NULL GROUP BY ALL)
SELECT a.airport AS airport_a, b.airport AS airport_b, count(*) AS n_days,
    CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL
        WHEN abs(corr(a.v, b.v)) < 1e-8 THEN 0 ELSE corr(a.v, b.v) END AS correlation
FROM daily a JOIN daily b ON a.FlightDate = b.FlightDate AND a.airport < b.airport
GROUP BY 1, 2 HAVING count(*) >= 30"""

AIRLINE_SHARE_AT_AIRPORTS = """
WITH by_airline AS (
    SELECT "Year", OriginAirportID, Reporting_Airline, count(*) AS n, coalesce(sum(DepDelayMinutes), 0) AS mins,
        n / sum(n) OVER (PARTITION BY "Year", OriginAirportID) AS flight_share
    FROM flights WHERE COLUMNS(['Year', 'OriginAirportID', 'Reporting_Airline']) IS NOT NULL GROUP BY 1, 2, 3)
SELECT "Year", OriginAirportID, (sum(n) OVER market)::BIGINT AS n_flights, count(*) OVER market AS n_airlines,
    Reporting_Airline AS top_airline, flight_share AS top_flight_share,
    mins / nullif(sum(mins) OVER market, 0) AS top_delay_share, sum(flight_share ^ 2) OVER market AS concentration
FROM by_airline WINDOW market AS (PARTITION BY "Year", OriginAirportID)
QUALIFY row_number() OVER (market ORDER BY n DESC, Reporting_Airline) = 1"""

DELAY_BY_WEEKDAY_AND_HOUR = f"""
SELECT OriginAirportID, isodow(FlightDate)::INT AS weekday, CRSDepTime // 100 AS dep_hour, count(*) AS n_flights,
    count(DepDelayMinutes) AS n_measured, avg(DepDelayMinutes) AS mean_dep_delay,
    count(*) FILTER (DepDelayMinutes >= 15) / nullif(n_measured, 0) AS late_share
FROM flights WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND {VALID_TIME} GROUP BY 1, 2, 3"""

AIRPORT_PEAK_HOUR = f"""
WITH timed AS (SELECT *, {_DUE_OUT} AS due_out FROM flights WHERE {VALID_TIME}),
spans AS (
    SELECT s.OriginAirportID, date_trunc('month', s.FlightDate)::DATE AS month_start, s.FlightDate AS peak_date,
        s.CRSDepTime AS peak_time, count(*) AS n_departures, avg(f.DepDelayMinutes) AS mean_dep_delay
    FROM (SELECT DISTINCT OriginAirportID, FlightDate, CRSDepTime, due_out, unnest([0, 1]) AS days_on FROM timed) s
    JOIN timed f ON f.OriginAirportID = s.OriginAirportID AND f.FlightDate = s.FlightDate + s.days_on
        AND f.due_out >= s.due_out AND f.due_out < s.due_out + 60
    GROUP BY ALL)
FROM spans
QUALIFY 1 = row_number() OVER (
    PARTITION BY OriginAirportID, month_start ORDER BY n_departures DESC, peak_date, peak_time)"""

ROUTE_DELAY_SUMMARY = f"""
WITH routes AS (
    SELECT "Year", OriginAirportID, DestAirportID, count(*) AS n_flights,
        count(DISTINCT Reporting_Airline) AS n_airlines, avg(ArrDelayMinutes) AS mean_arr_delay,
        count(ArrDelayMinutes) AS n, list(ArrDelayMinutes ORDER BY ArrDelayMinutes NULLS LAST) AS delays
    FROM flights WHERE COLUMNS(['Year', 'OriginAirportID', 'DestAirportID']) IS NOT NULL GROUP BY ALL)
SELECT "Year", OriginAirportID, DestAirportID,
    (SELECT min({AIRPORT_NAME}) FROM airports WHERE Code = OriginAirportID) AS Origin_AirportName,
    (SELECT min({AIRPORT_NAME}) FROM airports WHERE Code = DestAirportID) AS Dest_AirportName,
    n_flights, n_airlines, mean_arr_delay, delays[(n + 1) // 2] AS p50_arr_delay,
    delays[(9 * n + 9) // 10] AS p90_arr_delay
FROM routes"""

_SERVICE = (
    "Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID"
)

CHRONICALLY_LATE_FLIGHTS = f"""
WITH RECURSIVE newest AS (
    FROM flights WHERE COLUMNS({[*_SERVICE.split(", "), "FlightDate"]}) IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY {_SERVICE}, FlightDate)),
listed AS (
    SELECT {_SERVICE}, date_trunc('month', FlightDate)::DATE AS month_start, count(*) AS n_flights,
        count(*) FILTER (Cancelled = 1 OR ArrDelayMinutes > 30) AS n_bad
    FROM newest GROUP BY ALL HAVING n_flights >= 10 AND n_bad > n_flights / 2),
runs AS (
    SELECT *, 1 AS n FROM listed
    UNION ALL
    SELECT listed.*, n + 1 FROM listed JOIN runs USING ({_SERVICE})
    WHERE listed.month_start = runs.month_start + INTERVAL 1 MONTH)
SELECT * EXCLUDE (n), max(n) AS months_running FROM runs GROUP BY ALL"""

_IS_LEG = f"""COLUMNS(['Reporting_Airline', 'Tail_Number', 'FlightDate']) IS NOT NULL AND {VALID_TIME}
    AND Cancelled IS DISTINCT FROM 1"""
_IS_NEWEST_LEG = "record_id = max(record_id) OVER (PARTITION BY Reporting_Airline, Tail_Number, FlightDate, CRSDepTime)"

AIRCRAFT_TURNAROUNDS = f"""
WITH legs AS (
    SELECT *, {_DUE_OUT} AS due_out FROM flights WHERE {_IS_LEG} AND CRSElapsedTime > 0 QUALIFY {_IS_NEWEST_LEG})
SELECT l.record_id, p.record_id AS previous_record_id, l.OriginAirportID,
    l.due_out - p.due_out - p.CRSElapsedTime AS planned_ground_mins,
    planned_ground_mins + l.DepDelayMinutes - p.ArrDelayMinutes AS actual_ground_mins,
    CASE WHEN actual_ground_mins IS NOT NULL THEN least(l.DepDelayMinutes, p.ArrDelayMinutes) END AS inherited_mins
FROM legs l ASOF JOIN legs p
    ON l.Reporting_Airline = p.Reporting_Airline AND l.Tail_Number = p.Tail_Number AND l.due_out > p.due_out
WHERE p.DestAirportID = l.OriginAirportID AND planned_ground_mins BETWEEN 0 AND 1440"""

DELAY_CHAIN_ROOTS = f"""
WITH RECURSIVE legs AS (FROM flights WHERE {_IS_LEG} QUALIFY {_IS_NEWEST_LEG}),
linked AS (
    SELECT record_id, OriginAirportID, DepDelayMinutes,
        CASE WHEN lag(DestAirportID) OVER w = OriginAirportID AND lag(ArrDelayMinutes) OVER w >= 15
            AND DepDelayMinutes >= 15 THEN lag(record_id) OVER w END AS parent
    FROM legs WINDOW w AS (PARTITION BY Reporting_Airline, Tail_Number, FlightDate ORDER BY CRSDepTime)),
chains(root_record_id, last_record_id, root_airport_id, n_followers, knock_on_mins) AS (
    SELECT record_id, record_id, OriginAirportID, 0::BIGINT, 0::DOUBLE FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT root_record_id, record_id, root_airport_id, n_followers + 1, knock_on_mins + DepDelayMinutes
    FROM chains JOIN linked ON parent = last_record_id)
FROM chains WHERE n_followers > 0 QUALIFY n_followers = max(n_followers) OVER (PARTITION BY root_record_id)"""

MISSED_CONNECTIONS = f"""
WITH timed AS (
    SELECT *, {_DUE_OUT} AS due_out, due_out + CRSElapsedTime::BIGINT AS due_in
    FROM flights WHERE {VALID_TIME} AND CRSElapsedTime > 0)
SELECT i.Reporting_Airline, i.DestAirportID AS airport_id, date_trunc('month', i.FlightDate)::DATE AS month_start,
    count(*) AS n_connections,
    count(*) FILTER (i.Cancelled = 1 OR o.Cancelled = 1 OR i.Diverted = 1
        OR o.due_out - i.due_in + coalesce(o.DepDelayMinutes, 0) - coalesce(i.ArrDelayMinutes, 0) < 30) AS n_missed
FROM (SELECT *, unnest([0, 1]) AS days_on FROM timed) i JOIN timed o
    ON o.Reporting_Airline = i.Reporting_Airline AND o.OriginAirportID = i.DestAirportID
    AND floor(o.due_out / 1440) = floor(i.due_in / 1440) + days_on
    AND o.DestAirportID <> i.OriginAirportID AND o.due_out - i.due_in BETWEEN 30 AND 180
GROUP BY ALL"""

EN_ROUTE_DELAY_RECOVERY = """
SELECT "Year", Reporting_Airline, (Distance - Distance % 500)::BIGINT AS from_miles, count(*) AS n_late_departures,
    (sum(DepDelayMinutes) - sum(ArrDelayMinutes)) / count(*) AS mean_mins_recovered,
    count(*) FILTER (ArrDelayMinutes < 15) / count(*) AS on_time_share
FROM flights
WHERE DepDelayMinutes >= 15 AND ArrDelayMinutes IS NOT NULL AND Distance > 0
    AND Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1
GROUP BY ALL"""

ROUTE_SERVICE_SPELLS = """
WITH months AS (
    SELECT Reporting_Airline, OriginAirportID, DestAirportID, date_trunc('month', FlightDate)::DATE AS month_start,
        count(*) AS n
    FROM flights WHERE Cancelled IS DISTINCT FROM 1 GROUP BY ALL),
marked AS (
    SELECT *, lag(month_start) OVER (PARTITION BY Reporting_Airline, OriginAirportID, DestAirportID
        ORDER BY month_start) IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS opens
    FROM months WHERE COLUMNS(*) IS NOT NULL),
spells AS (
    SELECT *, max(month_start) FILTER (opens) OVER (PARTITION BY Reporting_Airline, OriginAirportID, DestAirportID
        ORDER BY month_start) AS first_month
    FROM marked)
SELECT Reporting_Airline, OriginAirportID, DestAirportID, first_month, max(month_start) AS last_month,
    count(*) AS n_months, sum(n)::BIGINT AS n_flights
FROM spells GROUP BY ALL"""

REGION_DELAY_FLOWS = f"""
WITH places AS (
    SELECT Code, string_split(string_split(Description, ':')[1], ',') AS parts
    FROM airports WHERE contains(Description, ':')),
regions AS (SELECT Code, nullif(trim(parts[-1], ' '), '') AS region FROM places WHERE len(parts) > 1),
located AS (
    SELECT *, (SELECT min(region) FROM regions WHERE Code = OriginAirportID) AS origin_region,
        (SELECT min(region) FROM regions WHERE Code = DestAirportID) AS dest_region
    FROM flights)
SELECT "Year", "Quarter", origin_region, dest_region, {_ROLLUP_TOTALS} FROM located GROUP BY ALL"""

_KNOWN_LEGS = f"""
legs AS (
    SELECT *, {_DUE_OUT} AS due_out, date_trunc('month', FlightDate)::DATE AS month_start
    FROM (SELECT * REPLACE (upper(trim(Tail_Number, ' ')) AS Tail_Number) FROM flights)
    WHERE {_IS_LEG} AND CRSElapsedTime > 0 AND Tail_Number NOT IN ('0', 'UNKNOWN')
        AND Tail_Number SIMILAR TO '[A-Z0-9-]+' AND length(Tail_Number) <= 10
    QUALIFY {_IS_NEWEST_LEG})"""

FLEET_UTILIZATION = f"""
WITH {_KNOWN_LEGS}
SELECT Reporting_Airline, month_start, count(DISTINCT Tail_Number) AS n_aircraft,
    count(DISTINCT (Tail_Number, FlightDate)) AS n_aircraft_days, count(*) / n_aircraft_days AS legs_per_day,
    sum(CRSElapsedTime) / 60 / n_aircraft_days AS hours_per_day
FROM legs GROUP BY Reporting_Airline, month_start"""

AIRCRAFT_ROTATION_BREAKS = f"""
WITH {_KNOWN_LEGS},
checked AS (
    SELECT l.Reporting_Airline, l.month_start, l.due_out - p.due_out <= 7 * 1440 AS follows,
        follows AND l.due_out < p.due_out + p.CRSElapsedTime AS is_overlapping,
        follows AND l.OriginAirportID <> p.DestAirportID AS is_displaced
    FROM legs l ASOF LEFT JOIN legs p
        ON l.Reporting_Airline = p.Reporting_Airline AND l.Tail_Number = p.Tail_Number AND l.due_out > p.due_out)
SELECT Reporting_Airline, month_start, count(*) AS n_legs, count(*) FILTER (is_overlapping) AS n_overlapping,
    count(*) FILTER (is_displaced) AS n_displaced,
    count(*) FILTER (is_overlapping OR is_displaced) / count(*) AS broken_share
FROM checked GROUP BY ALL"""

CANCELLATION_REBOOKING_WAITS = f"""
WITH scheduled AS (
    SELECT *, {_DUE_OUT} AS due_out FROM flights
    WHERE COLUMNS(['Reporting_Airline', 'OriginAirportID', 'DestAirportID', 'FlightDate']) IS NOT NULL
        AND {VALID_TIME}),
completed AS (FROM scheduled WHERE Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1),
waits AS (
    SELECT c.Reporting_Airline, date_trunc('month', c.FlightDate)::DATE AS month_start, f.due_out - c.due_out AS wait
    FROM (FROM scheduled WHERE Cancelled = 1) c ASOF LEFT JOIN completed f
        ON c.Reporting_Airline = f.Reporting_Airline AND c.OriginAirportID = f.OriginAirportID
        AND c.DestAirportID = f.DestAirportID AND c.due_out < f.due_out)
SELECT Reporting_Airline, month_start, count(*) AS n_cancelled, count(*) FILTER (wait <= 1440) AS n_rebookable,
    avg(wait) FILTER (wait <= 1440) AS mean_wait_mins
FROM waits GROUP BY ALL"""

AIRPORT_CONGESTION_DELAY = f"""
WITH loaded AS (
    SELECT *, year(FlightDate)::INT AS flight_year,
        count(*) OVER (PARTITION BY OriginAirportID, FlightDate, CRSDepTime // 100) AS n
    FROM flights WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND {VALID_TIME}),
peaks AS (SELECT OriginAirportID, flight_year, max(n) AS peak FROM loaded GROUP BY ALL)
SELECT OriginAirportID, flight_year, ((5 * n + peak - 1) // peak)::INT AS load_band,
    count(DISTINCT (FlightDate, CRSDepTime // 100)) AS n_hours, count(*) AS n_flights,
    avg(DepDelayMinutes) AS mean_dep_delay
FROM loaded JOIN peaks USING (OriginAirportID, flight_year) GROUP BY ALL"""

DELAY_CHANGE_DRIVERS = """
WITH measured AS (
    SELECT Reporting_Airline AS airline, "Year" AS y, [OriginAirportID, DestAirportID] AS route,
        ArrDelayMinutes AS delay
    FROM flights
    WHERE COLUMNS(['Year', 'Reporting_Airline', 'OriginAirportID', 'DestAirportID', 'ArrDelayMinutes']) IS NOT NULL),
years AS (SELECT airline, y, count(*) AS n, avg(delay) AS mean FROM measured GROUP BY ALL),
routes AS (
    SELECT airline, y, route, count(*) / min(n) AS s, avg(delay) AS m
    FROM measured JOIN years USING (airline, y) GROUP BY ALL)
SELECT airline AS Reporting_Airline, y AS "Year", mean AS mean_delay, p AS prior_mean_delay,
    coalesce(sum(s * (m - m0)), 0) AS performance_effect, coalesce(sum((s - s0) * (m0 - p)), 0) AS mix_effect,
    coalesce(sum(s * (m - p)) FILTER (s0 IS NULL), 0) AS new_routes_effect,
    coalesce(sum(s0 * (p - m0)) FILTER (s IS NULL), 0) AS dropped_routes_effect
FROM routes FULL JOIN (SELECT airline, y + 1 AS y, route, s AS s0, m AS m0 FROM routes) USING (airline, y, route)
JOIN years USING (airline, y) JOIN (SELECT airline, y + 1 AS y, mean AS p FROM years) USING (airline, y)
GROUP BY ALL"""
