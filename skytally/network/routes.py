"""Airport network analyses. Each aggregates flights into edges, then runs a graph algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    departure_minute,
    has_valid_departure_time,
    is_cancelled,
    is_diverted,
)
from skytally.functions.predicates import all_present
from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.earliest_arrival import earliest_arrival
from skytally.operators.graphs.fewest_hops import fewest_hops
from skytally.operators.graphs.pagerank import pagerank
from skytally.schema import ROUTE_KEY

_EDGE_COLUMN_MAPPING = {"OriginAirportID": "src", "DestAirportID": "dst"}


def compute_airport_centrality(
    flights: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each airport's PageRank per year, with routes weighted by flight count."""
    routes = (
        _build_flight_edges(flights, "Year")
        .groupBy("Year", "src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    scores = pagerank(routes, ["Year"], tolerance=tolerance)
    return scores.withColumnsRenamed(
        {"node": "airport_id", "out_weight": "n_departures"}
    )


def find_fewest_legs(flights: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths in each airline's network by number of legs, breaking ties by total miles."""
    valid_edges = _build_flight_edges(flights, "Reporting_Airline").filter(
        F.col("Distance") > 0
    )
    routes = valid_edges.groupBy("Reporting_Airline", "src", "dst").agg(
        F.min("Distance").alias("length")
    )
    column_mapping = {
        "source": "from_airport_id",
        "node": "to_airport_id",
        "hops": "n_legs",
        "distance": "miles",
    }
    return fewest_hops(routes, ["Reporting_Airline"]).withColumnsRenamed(column_mapping)


def find_monthly_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each airline's monthly network, treating routes as undirected."""
    graph_keys = ["Reporting_Airline", "Year", "Month"]
    sorted_endpoints = (
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    edges = (
        _build_flight_edges(flights, *graph_keys)
        .select(*graph_keys, *sorted_endpoints)
        .distinct()
    )
    column_mapping = {
        "node": "airport_id",
        "component": "component_id",
        "size": "n_airports",
    }
    return connected_components(edges, graph_keys).withColumnsRenamed(column_mapping)


def find_largest_hub(flights: DataFrame) -> int | None:
    """Return the airport with the most departures, breaking ties by smallest ID, or None if no flight has an origin."""
    departures = (
        flights.filter(all_present("OriginAirportID"))
        .groupBy("OriginAirportID")
        .count()
    )
    busiest = departures.orderBy(F.desc("count"), "OriginAirportID").first()
    return busiest["OriginAirportID"] if busiest else None


def find_earliest_arrivals(
    flights: DataFrame, origin_id: int | None, min_connection_minutes: int = 30
) -> DataFrame:
    """Find the earliest arrival at each airport from `origin_id` on each day, in minutes after midnight.

    Uses actual departure and arrival times, so delays affect which connections are feasible.
    """
    actual_departure = (departure_minute() + F.col("DepDelayMinutes")).cast("bigint")
    actual_arrival = (
        departure_minute() + F.col("CRSElapsedTime") + F.col("ArrDelayMinutes")
    ).cast("bigint")
    completed = flights.filter(
        all_present("FlightDate", *ROUTE_KEY, "DepDelayMinutes", "ArrDelayMinutes")
        & has_valid_departure_time()
        & (F.col("CRSElapsedTime") > 0)
        & ~(is_cancelled() | is_diverted())
        & (actual_arrival > actual_departure)
    )
    timetable = completed.groupBy(
        "FlightDate", *ROUTE_KEY, actual_departure.alias("leaves")
    ).agg(F.min(actual_arrival).alias("lands"))
    arrivals = earliest_arrival(
        timetable.withColumnsRenamed(_EDGE_COLUMN_MAPPING),
        ["FlightDate"],
        origin_id,
        min_connection_minutes,
    )
    return arrivals.withColumnsRenamed(
        {"node": "airport_id", "arrival": "arrival_minute"}
    )


def _build_flight_edges(flights: DataFrame, *graph_keys: str) -> DataFrame:
    """Convert flights to (`src`, `dst`) edges, dropping cancellations, self-loops and null graph or route keys."""
    operated_flights = flights.filter(
        all_present(*graph_keys, *ROUTE_KEY) & ~is_cancelled()
    )
    return operated_flights.withColumnsRenamed(_EDGE_COLUMN_MAPPING).filter(
        "src != dst"
    )
