"""Tests for data quality audits on datasets small enough to verify by hand. The invalid reports are synthetic."""

import datetime

import pytest
from pyspark.sql import functions as F

from skytally.audits.completeness import count_reports_by_lag, find_low_volume_days
from skytally.audits.deliveries import repeated_reports
from skytally.audits.gate import check_file_quality
from skytally.audits.lookup_keys import compare_lookups, suggest_airline_codes
from skytally.audits.plausibility import count_violations
from tests.building import parse_date, flight, make_flights_df, make_lookups
from tests.comparing import rows


def test_distinguishes_duplicates_from_revisions(spark):
    same_key_reports = [
        flight(),
        flight(),
        flight(file=(2024, 2), ArrDelayMinutes=None),
    ]
    flights_df = make_flights_df(
        spark, *same_key_reports, flight("2024-01-11"), flight(None), flight(None)
    )
    assert [row[4:] for row in rows(repeated_reports(flights_df))] == [
        (3, 2, 2, 3, 14.0)
    ]


def test_key_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_key: F.month("FlightDate"))
    flights_df = make_flights_df(
        spark, flight("2024-01-10"), flight("2024-01-11"), flight("2024-01-11")
    )
    assert rows(repeated_reports(flights_df), "FlightDate", "n_rows") == [
        (parse_date("2024-01-11"), 2)
    ]


def test_quality_check_flags_truncated_misnamed_and_missing_column_files(spark):
    def make_daily_reports(month: int, n_days: int, **overrides) -> list[dict]:
        return [
            flight(f"2023-{month:02d}-{day:02d}", **overrides)
            for day in range(1, n_days + 1)
        ]

    files = [
        make_daily_reports(1, 31) + [flight(None, (2023, 1))],
        make_daily_reports(2, 14),
        make_daily_reports(1, 31, file=(2023, 3)),
        make_daily_reports(4, 27),
        make_daily_reports(5, 31, ArrDelayMinutes=None),
        make_daily_reports(6, 30, DestAirportID=None),
        make_daily_reports(7, 31, Year=None),
    ]
    result_df = check_file_quality(
        make_flights_df(spark, *(report for file in files for report in file)),
        make_lookups(spark),
    )
    assert rows(result_df, "file_month", "verdict", "failed_checks") == [
        (1, "load", ""),
        (2, "hold", "empty_days,lost_rows"),
        (3, "hold", "empty_days,outside_month"),
        (4, "load", ""),
        (5, "hold", "without_delay,lost_column"),
        (6, "hold", "unlisted_code,lost_column"),
        (7, "hold", "lost_column"),
    ]


def test_quality_check_flags_halved_row_count_despite_daily_coverage(spark):
    rows_per_day = {"2023-11": 10, "2023-12": 8, "2024-01": 5}
    reports = [
        flight(f"{month}-{day:02d}")
        for month, n in rows_per_day.items()
        for day in [*range(1, 31)] * n
    ]
    result_df = check_file_quality(
        make_flights_df(spark, *reports), make_lookups(spark)
    )
    assert rows(result_df, "file_month", "failed_checks") == [
        (1, "lost_rows"),
        (11, ""),
        (12, ""),
    ]


def test_suggests_airline_code_only_for_unique_match(spark):
    flights_df = make_flights_df(
        spark,
        *(flight(Reporting_Airline=code) for code in ("AA", "aa ", "Bb", "CC", None)),
    )
    lookups = make_lookups(
        spark,
        airlines=[("AA", "Alpha"), ("AA", "Alpha"), ("BB", "Beta"), ("bb", "beta")],
    )
    assert rows(suggest_airline_codes(flights_df, lookups)) == [
        ("Bb", 1, None, None),
        ("CC", 1, None, None),
        ("aa ", 1, "AA", "Alpha"),
    ]


def test_reports_lookup_changes_for_referenced_codes(spark):
    old = make_lookups(
        spark,
        airlines=[
            ("D", "Gone"),
            ("N", None),
            ("R", "Twice"),
            ("R", "Twice"),
            ("S", "Same"),
        ],
    )
    new = make_lookups(
        spark,
        airlines=[
            ("A", "New"),
            ("N", "Named"),
            ("R", "Twice"),
            ("S", "Same"),
            ("U", "Unused"),
        ],
    )
    flights_df = make_flights_df(
        spark, *(flight(Reporting_Airline=code) for code in "AADNRS")
    )
    assert rows(compare_lookups(flights_df, old, new)) == [
        ("airline", "A", "added", None, "New", 2),
        ("airline", "D", "dropped", "Gone", None, 1),
        ("airline", "N", "renamed", None, "Named", 1),
        ("airline", "R", "recounted", "Twice", "Twice", 1),
    ]


def test_measures_lag_in_file_months_across_year_boundary(spark):
    files = [(2023, 11), (2023, 12), (2023, 12), (2024, 2)]
    flights_df = make_flights_df(
        spark, flight(None), *(flight("2023-12-31", file) for file in files)
    )
    assert rows(count_reports_by_lag(flights_df)) == [
        (parse_date("2023-12-01"), 0, 3, 0.75),
        (parse_date("2023-12-01"), 2, 1, 1.0),
    ]


def test_flags_missing_and_low_volume_days_but_not_weekly_seasonality(spark):
    dates = [
        parse_date("2024-01-01") + datetime.timedelta(days=offset)
        for offset in range(60)
    ]
    counts = {date: 10 if date.weekday() == 5 else 100 for date in dates}
    counts |= {
        parse_date("2024-01-15"): 0,
        parse_date("2024-01-16"): 50,
        parse_date("2024-01-17"): 80,
        parse_date("2024-01-20"): 5,
    }
    flights_df = make_flights_df(
        spark,
        *(flight(str(date)) for date, count in counts.items() for _ in range(count)),
    )
    assert rows(find_low_volume_days(flights_df)) == [
        (parse_date("2024-01-15"), 0, 100.0),
        (parse_date("2024-01-16"), 50, 100.0),
    ]


def test_flags_trailing_empty_days_in_latest_file(spark):
    dates = [
        parse_date("2024-05-01") + datetime.timedelta(days=offset)
        for offset in range(61)
    ]
    flights_df = make_flights_df(
        spark, *(flight(str(date)) for date in dates[:46] * 60)
    )
    assert rows(find_low_volume_days(flights_df), "FlightDate", "n_flights") == [
        (date, 0) for date in dates[46:]
    ]


def test_detects_each_violation_and_ignores_nulls(spark):
    invalid_reports = {
        "cancelled_but_arrived": flight(Cancelled=1),
        "causes_do_not_add_up": flight(WeatherDelay=6),
        "delay_over_a_day": flight(DepDelayMinutes=1441, ArrDelayMinutes=None),
        "impossible_time": flight(CRSDepTime=975),
        "no_distance": flight(Distance=0),
        "no_duration": flight(CRSElapsedTime=-5),
        "same_airport": flight(DestAirportID=1),
    }
    valid_reports = [
        flight(WeatherDelay=3, NASDelay=4),
        flight(DepDelayMinutes=1440),
        {"file_year": 2024, "file_month": 1},
    ]
    actual = rows(
        count_violations(
            make_flights_df(spark, *invalid_reports.values(), *valid_reports)
        )
    )
    assert actual == [
        (2024, 1, rule, 1, i, pytest.approx(0.1))
        for i, rule in enumerate(invalid_reports, start=1)
    ]
