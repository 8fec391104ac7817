"""Tests for the enriched fact table and daily series, using inputs small enough to verify by hand."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skytally.schema import AIRLINE, ALL_SERIES, MEASURES
from skytally.series.enrich import enrich_flights
from skytally.series.newest_reports import get_latest_reports
from skytally.series.preview import get_latest_rows, preview
from skytally.series.revisions import find_revised_rows
from skytally.series.totals import series_totals, stacked_totals
from skytally.sources.lookups import airport_name
from skytally.sources.tables import literal_table
from tests.building import parse_date, flight, make_flights_df, make_lookups
from tests.comparing import rows


def get_totals_by_airline(spark, reports, **lookups):
    totals_df = series_totals(
        make_flights_df(spark, *reports), make_lookups(spark, **lookups), AIRLINE
    )
    return rows(totals_df, "airlane_name", *MEASURES)


def test_airport_name_extracts_second_field_of_description(spark):
    expected_names = {
        "Town, QA: Beta: North ": "Beta",
        "No colon": None,
        "Bare:": "",
        "A:  ": "",
        "A: \tB  ": "\tB ",
    }
    descriptions_df = literal_table(
        spark, ([text] for text in expected_names), {"text": "string"}
    )
    assert (
        dict(descriptions_df.select("text", airport_name(F.col("text"))).collect())
        == expected_names
    )


def test_unmatched_flights_are_grouped_under_null_name(spark):
    reports = [flight(Reporting_Airline=code) for code in ("AA", "aa", "AA ", None)]
    totals = get_totals_by_airline(
        spark, reports, airlines=[("AA", "Alpha Air"), (None, "Nobody")]
    )
    assert totals == [(None, 3, 21.0, 15.0), ("Alpha Air", 1, 7.0, 5.0)]


def test_null_delay_flights_are_counted_and_sum_is_null_only_if_all_null(spark):
    reports = [
        flight(ArrDelayMinutes=None),
        flight(ArrDelayMinutes=None, DepDelayMinutes=None, Cancelled=1),
    ]
    assert get_totals_by_airline(spark, reports) == [("Alpha Air", 2, None, 5.0)]


def test_codes_are_joined_as_strings_and_grouped_by_name(spark):
    reports = [flight(Reporting_Airline=code) for code in ("07", "7", "1E2", "100")]
    totals = get_totals_by_airline(
        spark, reports, airlines=[("07", "Same"), ("7", "same"), ("1E2", "Same")]
    )
    assert [total[:2] for total in totals] == [(None, 1), ("Same", 2), ("same", 1)]


def test_airline_and_airport_with_same_name_are_aggregated_separately(spark):
    lookups = make_lookups(
        spark, airlines=[("AA", "Same")], airports=[(1, "a: Same"), (2, "b: Same")]
    )
    stacked_df = stacked_totals(make_flights_df(spark, flight()), lookups)
    assert rows(stacked_df, "name", "n_flights") == [("Same", 1)] * 3


def test_reported_period_is_preserved_when_it_conflicts_with_flight_date(spark):
    totals_df = series_totals(
        make_flights_df(spark, flight("2024-01-10", Year=2019, Month=None)),
        make_lookups(spark),
        AIRLINE,
    )
    assert rows(totals_df, "FlightDate", "Year", "Month", "Quarter") == [
        (parse_date("2024-01-10"), 2019, None, 1)
    ]


def test_duplicate_lookup_keys_fan_out_flights_in_every_series(spark):
    flights_df = make_flights_df(spark, flight())
    lookups = make_lookups(
        spark,
        [("AA", "New"), ("AA", "Old")],
        [(1, "a: One"), (1, "a: One"), (1, "a: Uno")],
    )
    assert enrich_flights(flights_df, lookups).count() == 6

    stacked_df = stacked_totals(flights_df, lookups)
    assert rows(stacked_df, "series", "name", "n_flights", "total_mins_delay_arr") == [
        ("airline", "New", 3, 21.0),
        ("airline", "Old", 3, 21.0),
        ("dest", None, 6, 42.0),
        ("origin", "One", 4, 28.0),
        ("origin", "Uno", 2, 14.0),
    ]
    for series in ALL_SERIES:
        series_df = stacked_df.filter(F.col("series") == series.label).drop("series")
        assert rows(series_df) == rows(series_totals(flights_df, lookups, series))

    deduplicated_totals_df = stacked_totals(flights_df, lookups.unique())
    assert rows(deduplicated_totals_df, "series", "name", "n_flights") == [
        ("airline", "New", 1),
        ("dest", None, 1),
        ("origin", "One", 1),
    ]


def test_billion_row_fan_out_is_counted_without_materializing(spark):
    lookups = make_lookups(
        spark, [("AA", "Alpha Air")] * 1000, [(1, "a: One"), (2, "b: Two")] * 1000
    )
    assert (
        rows(stacked_totals(make_flights_df(spark, flight()), lookups), *MEASURES)
        == [(10**9, 7e9, 5e9)] * 3
    )


def test_name_hash_collision_fails_job(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    with pytest.raises(
        SparkRuntimeException, match="'One' and 'Two' have the same hash"
    ):
        stacked_totals(make_flights_df(spark, flight()), make_lookups(spark)).collect()


def test_keeps_only_latest_report_from_latest_file_versions(spark):
    original_reports = [
        flight("2023-12-30"),
        flight("2023-12-31"),
        flight("2024-01-10"),
        *[flight(None, (2024, 2))] * 2,
    ]
    reissued_df = make_flights_df(spark, flight("2023-12-31", (2024, 1), record_id=0))
    assert rows(
        get_latest_reports(make_flights_df(spark, *original_reports), reissued_df),
        "record_id",
    ) == [(0,), (1,), (4,), (5,)]


@pytest.mark.parametrize("n_rows", [2, 3, 5])
def test_preview_matches_latest_rows_of_full_aggregation(spark, n_rows):
    reports = [
        *map(flight, ["2024-01-03", "2024-01-02", "2020-01-01", None]),
        flight("2024-01-03", DestAirportID=1),
    ]
    flights_df = make_flights_df(spark, *reports)
    lookups = make_lookups(spark)
    assert rows(preview(flights_df, lookups, n_rows)) == rows(
        get_latest_rows(stacked_totals(flights_df, lookups), n_rows)
    )


def test_row_is_revised_when_later_file_adds_flights(spark):
    reports = [
        flight(file=(2024, 3)),
        flight(ArrDelayMinutes=None),
        flight("2024-01-11"),
        flight("2024-01-11"),
    ]
    revised_df = find_revised_rows(
        make_flights_df(spark, *reports), make_lookups(spark)
    )
    assert [row[6:] for row in rows(revised_df)] == [
        (2, 202401, 202403, 1, None, 5.0, 2, 7.0, 10.0)
    ] * 3
