"""Edge-case tests for queries, using a few synthetic flights and hand-calculated expected results."""

import pytest

from skytally.registry import get_queries_by_name
from tests.building import parse_date, flight, write_data_folder
from tests.comparing import rows

AIRLINES = [
    ("AA", "Alpha"),
    ("BB", "Beta"),
    ("CC", "Gamma"),
    ("TW", "Twice"),
    ("TW", "Twice"),
]
AIRPORTS = [(1, "Town, QA: One"), (2, "City, QB: Two")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given reports and collects its rows. Record IDs start at 1."""

    def add_record_ids(reports):
        return [
            {"record_id": record_id} | report
            for record_id, report in enumerate(reports, start=1)
        ]

    def make_lookup_records(pairs):
        return [
            {"Code": code, "Description": description} for code, description in pairs
        ]

    def run_query(name, *reports, airlines=AIRLINES, airports=AIRPORTS, reissued=()):
        lookups = {
            "airlines": make_lookup_records(airlines),
            "airports": make_lookup_records(airports),
        }
        input_dir = write_data_folder(
            tmp_path,
            flights=add_record_ids(reports),
            reissued_flights=add_record_ids(reissued),
            **lookups,
        )
        return rows(get_queries_by_name()[name](spark, input_dir))

    return run_query


def arriving(delay, airline="AA", date="2024-01-10", **columns):
    return flight(date, Reporting_Airline=airline, ArrDelayMinutes=delay, **columns)


def make_departure(delay, date="2024-01-10", **columns):
    return flight(date, DepDelayMinutes=delay, **columns)


def test_rollup_distinguishes_data_nulls_from_subtotal_nulls(run):
    result = run(
        "airline_period_rollup",
        arriving(6),
        arriving(None, Month=None),
        arriving(3, "??"),
    )
    assert [(*row[:6], row[8]) for row in result] == [
        ("airline", None, None, None, None, 1, 3.0),
        ("airline", "Alpha", None, None, None, 2, 3.0),
        ("all", None, None, None, None, 3, 3.0),
        ("month", None, 2024, 1, 1, 1, 3.0),
        ("month", "Alpha", 2024, 1, None, 1, None),
        ("month", "Alpha", 2024, 1, 1, 1, 6.0),
        ("quarter", None, 2024, 1, None, 1, 3.0),
        ("quarter", "Alpha", 2024, 1, None, 2, 3.0),
        ("year", None, 2024, None, None, 1, 3.0),
        ("year", "Alpha", 2024, None, None, 2, 3.0),
    ]


def test_ties_share_rank_and_previous_month_crosses_year_boundary(run):
    earlier_reports = [
        arriving(9, "AA", "2023-12-01"),
        arriving(1, "BB", "2023-12-01"),
        arriving(1, "CC", "2023-11-01"),
    ]
    january_reports = [
        arriving(8),
        arriving(None),
        arriving(4, "BB"),
        arriving(5, "CC"),
        arriving(None, "TW"),
    ]
    assert run("airline_monthly_ranking", *earlier_reports, *january_reports)[3:] == [
        (2024, 1, "Alpha", 2, 4.0, 1, 2),
        (2024, 1, "Beta", 1, 4.0, 1, 1),
        (2024, 1, "Gamma", 1, 5.0, 3, None),
    ]


def test_rolling_delay_fills_date_gaps_and_resets_year_to_date(run):
    result = run(
        "airline_rolling_delay",
        arriving(10, date="2023-12-31"),
        arriving(None, date="2024-01-08"),
    )
    assert [row[2:] for row in result] == [
        (1, 10, 10, 10),
        *[(0, 10, 10, 0)] * 6,
        (0, None, 10, 0),
        (1, 0, 5, 0),
    ]


def test_scorecard_assigns_flight_to_first_matching_category(run):
    reports = [
        arriving(99, Cancelled=1, Diverted=1),
        arriving(99, Diverted=1),
        *map(arriving, (None, 15, 14)),
    ]
    assert run("on_time_scorecard", *reports, arriving(0, None)) == [
        (2024, 1, None, 1, 0, 0, 0, 0, 1, 1.0, None),
        (2024, 1, "AA", 5, 1, 1, 1, 1, 1, 0.2, 15.0),
    ]


def test_unexplained_minutes_are_never_negative(run):
    reports = [
        arriving(15, CarrierDelay=5, NASDelay=-3),
        arriving(20, CarrierDelay=25),
        arriving(14, WeatherDelay=14),
    ]
    result = run("delay_cause_breakdown", *reports)
    assert [row[2:] for row in result] == [
        ("carrier", 2, 30, 0.75),
        ("unexplained", 1, 10, 0.25),
    ]


def test_airline_is_compared_only_with_competitors_on_same_route_and_month(run):
    competitor_reports = [arriving(0, "BB"), arriving(5, "CC", DestAirportID=3)]
    reports = [
        arriving(10),
        arriving(20),
        arriving(99, date="2024-02-01"),
        *competitor_reports,
    ]
    assert run("route_adjusted_airline_delay", *reports) == [
        (2024, "AA", 3, 2, 15.0, 0.0, None),
        (2024, "BB", 1, 1, 0.0, 15.0, 0.0),
        (2024, "CC", 1, 0, None, None, None),
    ]


def test_worst_origins_break_ties_by_name_and_include_unnamed_airports_in_share(run):
    airports = [(code, f"Town, QA: {name}") for code, name in enumerate("kjihgfedcbZ")]
    reports = [
        *(make_departure(5, OriginAirportID=code) for code in range(11)),
        make_departure(45, OriginAirportID=99),
    ]
    expected = [
        (2024, 1, rank, name, 1, 5.0, 0.05)
        for rank, name in enumerate("Zbcdefghij", start=1)
    ]
    assert run("worst_origin_airports", *reports, airports=airports) == expected


def test_daily_balance_merges_null_name_departures_and_arrivals(run):
    result = run(
        "airport_daily_balance",
        flight(DestAirportID=None),
        flight(OriginAirportID=9, ArrDelayMinutes=None),
    )
    expected = [
        (None, 1, 1, 5, 7, -2),
        ("One", 1, 0, 5, None, 5),
        ("Two", 0, 1, None, None, 0),
    ]
    assert [row[1:] for row in result] == expected


def test_dest_year_over_year_compares_only_consecutive_years(run):
    delays = [(2021, 1), (2023, 4), (2024, None), (2024, 6)]
    reports = (
        arriving(delay, date=f"{year}-01-10", DestAirportID=9) for year, delay in delays
    )
    assert run("dest_year_over_year", *reports) == [
        (None, 2021, 1, 1, 1.0, None, None, None),
        (None, 2023, 1, 1, 4.0, None, None, None),
        (None, 2024, 1, 2, 3.0, 1, 2.0, 4.0),
    ]


def test_disruption_requires_more_than_three_times_baseline(run):
    baseline_reports = [
        make_departure(10, "2023-12-20", OriginAirportID=origin) for origin in (1, 2)
    ] * 10
    spike_reports = [
        make_departure(30, "2023-12-31", OriginAirportID=2),
        make_departure(32, "2023-12-31"),
        make_departure(37, "2024-01-01"),
    ]
    assert run("airport_disruption_days", *baseline_reports, *spike_reports) == [
        ("One", parse_date("2023-12-31"), 1, 32.0, 10.0, parse_date("2023-12-31")),
        ("One", parse_date("2024-01-01"), 1, 37.0, 12.0, parse_date("2023-12-31")),
    ]


def test_top_airline_at_airport_breaks_ties_by_lowest_code(run):
    tied_reports = [
        make_departure(30, Reporting_Airline="aa"),
        make_departure(10, Reporting_Airline="BB"),
    ]
    reports = [*tied_reports, make_departure(None, OriginAirportID=2)]
    assert run("airline_share_at_airports", *reports) == [
        (2024, 1, 2, 2, "BB", 0.5, 0.25, 0.5),
        (2024, 2, 1, 1, "AA", 1.0, None, 1.0),
    ]


def test_week_starts_on_monday_and_invalid_times_are_excluded(run):
    sunday_reports = [
        make_departure(delay, "2024-01-07", CRSDepTime=time)
        for delay, time in [(15, 2359), (14, 2300), (None, 2330)]
    ]
    monday_reports = [
        make_departure(None, "2024-01-08", CRSDepTime=time) for time in (0, 2400, 975)
    ]
    result = run("delay_by_weekday_and_hour", *sunday_reports, *monday_reports)
    assert result == [(1, 1, 0, 1, 0, None, None), (1, 7, 23, 3, 2, 14.5, 0.5)]


def test_peak_hour_window_crosses_year_boundary_and_is_end_exclusive(run):
    departures = [
        (2, "2023-12-31", 2330),
        (4, "2024-01-01", 29),
        (None, "2024-01-01", 30),
        (9, "2024-01-01", 129),
    ]
    assert run(
        "airport_peak_hour",
        *(
            make_departure(delay, date, CRSDepTime=time)
            for delay, date, time in departures
        ),
    ) == [
        (1, parse_date("2023-12-01"), parse_date("2023-12-31"), 2330, 2, 3.0),
        (1, parse_date("2024-01-01"), parse_date("2024-01-01"), 29, 2, 4.0),
    ]


def test_route_percentiles_are_not_interpolated(run):
    null_delay_reports = [arriving(None), arriving(None, DestAirportID=9)]
    reports = [
        arriving(1),
        arriving(2),
        arriving(2, "TW"),
        arriving(35, None),
        *null_delay_reports,
    ]
    assert run(
        "route_delay_summary", *reports, airports=[*AIRPORTS, (1, "Town, QA: Another")]
    ) == [
        (2024, 1, 2, "Another", "Two", 5, 2, 10.0, 2.0, 35.0),
        (2024, 1, 9, "Another", None, 1, 1, None, None, None),
    ]


def test_delay_chain_ends_when_delay_drops_below_fifteen_minutes(run):
    legs = [
        (800, 1, 2, 0, 15),
        (1000, 2, 1, 99, 0),
        (1000, 2, 1, 15, 20),
        (1200, 1, 2, 30, 14),
        (1400, 2, 1, 50, 50),
    ]
    reports = (
        make_departure(
            dep_delay,
            CRSDepTime=time,
            OriginAirportID=origin,
            DestAirportID=dest,
            ArrDelayMinutes=arr_delay,
        )
        for time, origin, dest, dep_delay, arr_delay in legs
    )
    assert run("delay_chain_roots", *reports) == [(1, 4, 1, 2, 45.0)]


def test_lookup_key_audit_assigns_first_matching_status(run):
    airlines = [*AIRLINES, ("EE", ""), ("XX", "Beta"), (None, "Alpha")]
    reports = (arriving(1, code) for code in (None, "AA", "aa", "BB", "EE", "TW"))
    result = run("lookup_key_audit", *reports, airlines=airlines)
    assert [
        (code, n_lookup_rows, status)
        for role, code, _, n_lookup_rows, status in result
        if role == "airline"
    ] == [
        (None, 0, "null_code"),
        ("AA", 1, "ok"),
        ("BB", 1, "shared_name"),
        ("EE", 1, "no_name"),
        ("TW", 2, "repeated"),
        ("aa", 0, "unmatched"),
    ]


def test_late_and_date_mismatch_checks_can_overlap_and_skip_null_dates(run):
    dates = [None, "2023-01-31", "2024-01-31", "2024-02-01"]
    reports = [
        *(flight(date, (2024, 1)) for date in dates),
        flight("2023-12-31", (2024, 1), Year=2024, Month=None),
    ]
    assert run("calendar_consistency", *reports, flight("2024-02-29")) == [
        (2024, 1, 5, 1, 2, 1, 1, 3, 335),
        (2024, 2, 1, 0, 0, 0, 0, 0, None),
    ]


def test_reporting_gap_requires_seven_full_days(run):
    result = run(
        "reporting_gaps",
        *map(flight, ["2023-12-21", "2023-12-28", "2023-12-28", "2024-01-05"]),
    )
    assert result == [
        ("AA", 1, parse_date("2023-12-29"), parse_date("2024-01-04"), 7, 2)
    ]


def test_column_profile_compares_with_previous_non_empty_file(run):
    january_reports = [
        flight(Tail_Number=tail_number) for tail_number in ("z", "Z", "", None)
    ]
    result = run(
        "profile_flight_columns",
        flight("2023-10-01", Tail_Number=None),
        *january_reports,
    )
    assert [row for row in result if row[2] == "Tail_Number"] == [
        (2023, 10, "Tail_Number", 1, 1, 0, 1.0, None),
        (2024, 1, "Tail_Number", 4, 1, 3, 0.25, 1.0),
    ]


def test_reissue_is_diffed_against_latest_report_per_flight_in_original_file(run):
    def make_report(flight_number, delay):
        return arriving(delay, Flight_Number_Reporting_Airline=flight_number)

    original_reports = [
        make_report(1, 1),
        make_report(1, 2),
        make_report(2, 0),
        make_report(3, 3),
        make_report(None, 4),
        flight("2024-02-01"),
    ]
    result = run(
        "reissue_changes",
        *original_reports,
        reissued=[make_report(1, 2), make_report(2, None), make_report(4, 5)],
    )
    assert [(row[4], *row[6:]) for row in result] == [
        (2, "corrected", 3, 2, 0.0, None),
        (3, "removed", 4, None, 3.0, None),
        (4, "added", None, 3, None, 5.0),
    ]


def test_four_effects_sum_to_change_in_mean_delay(run):
    arrivals_by_year = {
        2021: [(2, 0)],
        2023: [(2, 10), (3, 30)],
        2024: [(2, 14), (4, 4), (4, 4), (4, 4), (3, None)],
    }
    reports = [
        arriving(delay, date=f"{year}-01-10", DestAirportID=dest)
        for year in arrivals_by_year
        for dest, delay in arrivals_by_year[year]
    ]
    assert run("delay_change_drivers", *reports) == [
        ("AA", 2024, 6.5, 20.0, 1.0, 2.5, -12.0, -5.0)
    ]
