"""Tests for reports, using synthetic flight data small enough to verify by hand."""

from skytally.reports.airlines import recovery_en_route
from skytally.reports.airports import delay_by_load
from skytally.reports.rotations import rotation_breaks, turnarounds, utilization
from skytally.reports.routes import (
    chronically_late,
    rebooking_waits,
    region_flows,
    service_periods,
)
from skytally.schema import AIRPORT_LOOKUP_COLUMNS
from skytally.sources.tables import literal_table
from tests.building import parse_date, flight, make_flights_df
from tests.comparing import rows


def make_monthly_flights(month: str, n_bad: int, n_good: int) -> list[dict]:
    delays = [31] * n_bad + [30] * n_good
    return [
        flight(f"{month}-{day:02d}", ArrDelayMinutes=delay)
        for day, delay in enumerate(delays, start=1)
    ]


def test_chronically_late_uses_latest_report_per_day(spark):
    reports = [
        *make_monthly_flights("2023-12", n_bad=6, n_good=4),
        *make_monthly_flights("2024-01", n_bad=6, n_good=5),
        *make_monthly_flights("2024-02", n_bad=6, n_good=4),
        flight("2024-02-01", ArrDelayMinutes=None),
        *make_monthly_flights("2024-03", n_bad=10, n_good=0),
        *make_monthly_flights("2024-04", n_bad=9, n_good=0) * 2,
    ]
    assert rows(
        chronically_late(make_flights_df(spark, *reports)),
        "month_start",
        "n_bad",
        "months_running",
    ) == [
        (parse_date("2023-12-01"), 6, 1),
        (parse_date("2024-01-01"), 6, 2),
        (parse_date("2024-03-01"), 10, 1),
    ]


def test_month_with_only_cancelled_flights_ends_service_period(spark):
    dates = ["2023-12-31", "2024-01-01", "2024-01-31", "2024-03-05", None]
    periods_df = service_periods(
        make_flights_df(spark, *map(flight, dates), flight("2024-02-10", Cancelled=1))
    )
    assert rows(periods_df, "first_month", "last_month", "n_months", "n_flights") == [
        (parse_date("2023-12-01"), parse_date("2024-01-01"), 2, 3),
        (parse_date("2024-03-01"), parse_date("2024-03-01"), 1, 1),
    ]


def test_region_flows_count_each_flight_exactly_once(spark):
    airports = [
        (1, "Port, Isle, QB : One: Old"),
        (1, "Town, QC: One"),
        (2, "No region: Two, Field"),
        (3, "A, QA"),
    ]
    flights_df = make_flights_df(
        spark, *(flight(DestAirportID=code) for code in (1, 2, 3, 4, None))
    )
    flows_df = region_flows(
        flights_df, literal_table(spark, airports, AIRPORT_LOOKUP_COLUMNS)
    )
    assert rows(flows_df, "origin_region", "dest_region", "n_flights") == [
        ("QB", None, 4),
        ("QB", "QB", 1),
    ]


def test_utilization_deduplicates_legs_and_ignores_invalid_tail_numbers(spark):
    same_aircraft_legs = [
        flight(),
        flight(),
        flight(CRSDepTime=1500),
        flight("2024-01-31", CRSElapsedTime=180),
    ]
    tail_numbers = ("Z-2", "z-2", "UNKNOWN", "unknown", "SEE LOG SWAPPED AT GATE", None)
    other_legs = [flight(Tail_Number=tail_number) for tail_number in tail_numbers]
    assert rows(
        utilization(make_flights_df(spark, *same_aircraft_legs, *other_legs))
    ) == [("AA", parse_date("2024-01-01"), 2, 3, 4 / 3, 2.0)]


def test_rotation_breaks_on_overlapping_legs_or_airport_mismatch(spark):
    schedule = [(900, 1, 2), (1000, 2, 3), (1059, 3, 1), (1300, 2, None), (1500, 4, 1)]
    legs = (
        flight(CRSDepTime=time, OriginAirportID=origin, DestAirportID=dest)
        for time, origin, dest in schedule
    )
    assert rows(rotation_breaks(make_flights_df(spark, *legs))) == [
        ("AA", parse_date("2024-01-01"), 5, 1, 1, 0.4)
    ]


def test_turnarounds_pair_only_consecutive_legs_regardless_of_duration(spark):
    year_long_leg = flight("2023-01-10", CRSElapsedTime=364 * 1440)
    return_leg = flight("2024-01-10", OriginAirportID=2)
    assert rows(turnarounds(make_flights_df(spark, year_long_leg, return_leg))) == [
        (2, 1, 2, 1440.0, 1438.0, 5.0)
    ]
    assert (
        rows(
            turnarounds(
                make_flights_df(spark, year_long_leg, flight("2023-02-02"), return_leg)
            )
        )
        == []
    )


def test_recovery_includes_only_completed_flights_with_late_departure(spark):
    delays = [(15, 0), (20, 25), (14, 0), (30, None)]
    reports = [
        flight(DepDelayMinutes=dep_delay, ArrDelayMinutes=arr_delay, Distance=500)
        for dep_delay, arr_delay in delays
    ]
    flights_df = make_flights_df(
        spark, *reports, flight(DepDelayMinutes=90, Diverted=1)
    )
    assert rows(recovery_en_route(flights_df)) == [(2024, "AA", 500, 2, 5.0, 0.5)]


def test_rebooking_uses_next_completed_flight_on_same_airline_and_route(spark):
    cancelled = [
        flight(Cancelled=1),
        flight(Cancelled=1),
        flight(Cancelled=1, CRSDepTime=859),
    ]
    ineligible = [
        flight(CRSDepTime=1000, **overrides)
        for overrides in ({"Diverted": 1}, {"DestAirportID": 3})
    ]
    waits_df = rebooking_waits(
        make_flights_df(spark, *cancelled, *ineligible, flight("2024-01-11"))
    )
    assert rows(waits_df) == [("AA", parse_date("2024-01-01"), 3, 2, 1440.0)]


def test_delay_by_load_buckets_hours_relative_to_peak_hour(spark):
    count_and_delay_by_time = {
        800: (10, 30),
        900: (2, 4),
        1000: (1, None),
        1100: (3, None),
    }
    reports = [
        flight(CRSDepTime=time, DepDelayMinutes=delay)
        for time, (n, delay) in count_and_delay_by_time.items()
        for _ in range(n)
    ]
    bucketed_df = delay_by_load(make_flights_df(spark, *reports))
    assert [row[2:] for row in rows(bucketed_df)] == [
        (1, 2, 3, 4.0),
        (2, 1, 3, None),
        (5, 1, 10, 30.0),
    ]
