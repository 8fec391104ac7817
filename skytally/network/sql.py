"""The network analyses as recursive SQL in DuckDB's dialect. Tests compare each query with its namesake."""

from skytally.reports.sql import MINUTE_OF_DAY, VALID_TIME

_IS_LINK = "Reporting_Airline IS NOT NULL AND OriginAirportID <> DestAirportID AND Cancelled IS DISTINCT FROM 1"

FEWEST_LEGS_BETWEEN_AIRPORTS = f"""
WITH RECURSIVE routes AS (
    SELECT Reporting_Airline, OriginAirportID, DestAirportID, min(Distance) AS length
    FROM flights WHERE {_IS_LINK} AND Distance > 0 GROUP BY ALL),
paths(Reporting_Airline, from_airport_id, to_airport_id, n_legs, miles)
USING KEY (Reporting_Airline, from_airport_id, to_airport_id) AS (
    SELECT Reporting_Airline, OriginAirportID, DestAirportID, 1, length FROM routes
    UNION ALL
    SELECT p.Reporting_Airline, p.from_airport_id, r.DestAirportID, p.n_legs + 1, min(p.miles + r.length)
    FROM paths p JOIN routes r ON r.Reporting_Airline = p.Reporting_Airline AND r.OriginAirportID = p.to_airport_id
    ANTI JOIN recurring.paths known ON known.Reporting_Airline = p.Reporting_Airline
        AND known.from_airport_id = p.from_airport_id AND known.to_airport_id = r.DestAirportID
    WHERE r.DestAirportID <> p.from_airport_id GROUP BY ALL)
FROM paths"""

AIRLINE_NETWORK_COMPONENTS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT Reporting_Airline, "Year", "Month",
        unnest([OriginAirportID, DestAirportID]) AS airport_id, unnest([DestAirportID, OriginAirportID]) AS neighbour
    FROM flights WHERE {_IS_LINK} AND "Year" IS NOT NULL AND "Month" IS NOT NULL),
reachable AS (
    SELECT Reporting_Airline, "Year", "Month", airport_id, airport_id AS source FROM links
    UNION
    SELECT Reporting_Airline, "Year", "Month", neighbour, source
    FROM reachable JOIN links USING (Reporting_Airline, "Year", "Month", airport_id))
SELECT Reporting_Airline, "Year", "Month", airport_id, min(source) AS component_id, count(*) AS n_airports
FROM reachable GROUP BY ALL"""

EARLIEST_ARRIVAL_FROM_HUB = f"""
WITH RECURSIVE hub AS (
    SELECT OriginAirportID FROM flights WHERE OriginAirportID IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
usable AS (
    SELECT FlightDate, OriginAirportID, DestAirportID, {MINUTE_OF_DAY} + DepDelayMinutes AS leaves,
        {MINUTE_OF_DAY} + CRSElapsedTime + ArrDelayMinutes AS lands
    FROM flights
    WHERE FlightDate IS NOT NULL AND {VALID_TIME} AND CRSElapsedTime > 0
        AND Cancelled IS DISTINCT FROM 1 AND Diverted IS DISTINCT FROM 1 AND lands > leaves),
landings(FlightDate, airport_id, lands) AS (
    SELECT FlightDate, DestAirportID, lands FROM usable WHERE OriginAirportID = (FROM hub)
    UNION
    SELECT u.FlightDate, u.DestAirportID, u.lands FROM landings l JOIN usable u
        ON u.FlightDate = l.FlightDate AND u.OriginAirportID = l.airport_id AND u.leaves >= l.lands + 30)
SELECT FlightDate, airport_id, min(lands)::BIGINT AS arrival_minute
FROM landings WHERE airport_id <> (FROM hub) GROUP BY ALL"""
