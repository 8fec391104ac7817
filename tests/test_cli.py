"""End-to-end CLI tests, from downloaded archives to reports."""

import pytest

from skytally.__main__ import main
from skytally.loads.newest_flights import NEWEST_FLIGHTS
from skytally.streaming.flight_streams import ENRICHED_FLIGHTS
from skytally.streaming.raw_zone_stream import get_streaming_tables
from tests.building import (
    LOOKUP_FILES,
    make_flight_csv,
    flight,
    make_flights_df,
    write_files,
    make_zip,
)
from tests.comparing import flights_by_day, rows

EXPECTED_FLIGHTS_BY_DAY = {"2023-12-31": 2, "2024-01-10": 1, "2024-02-02": 1}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @name to a directory under tmp_path."""
    months = {
        "2023_12": ["2023-12-31"],
        "2024_1": ["2024-01-10", "2023-12-31"],
        "2024_2": ["2024-02-02"],
    }
    archives = {
        f"on time_{month}.zip": make_zip({"flights.csv": make_flight_csv(*dates)})
        for month, dates in months.items()
    }
    lookups = {
        path.removeprefix("raw/"): content for path, content in LOOKUP_FILES.items()
    }
    write_files(tmp_path / "downloads", archives | lookups)
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


def test_land_fails_without_matching_archive(run):
    with pytest.raises(SystemExit, match="no usable archive"):
        run(
            "land --downloads @downloads --raw-root @lake --mode month --year 2024 --month 3"
        )


def test_check_month_accepts_only_valid_months(run, tmp_path, capsys):
    january_csv, april_csv = (
        make_flight_csv(*(f"2024-0{month}-{day:02d}" for day in range(1, 31)))
        for month in (1, 4)
    )
    csv_with_tail_numbers = january_csv.replace("\n", ",Z-1\n").replace(
        "Z-1", "Tail_Number", 1
    )
    months = {
        "01": csv_with_tail_numbers,
        "02": make_flight_csv("2024-02-01"),
        "03": make_flight_csv(),
        "04": april_csv,
    }
    write_files(
        tmp_path / "lake",
        LOOKUP_FILES
        | {f"raw/flights/2024/{mm}.csv": text for mm, text in months.items()},
    )
    run("check-month --year 2024 --month 1 --raw-root @lake")
    assert "verdict: load" in capsys.readouterr().out
    for month, reason in [
        (2, "fails empty_days"),
        (3, "has no flights"),
        (4, "fails lost_column"),
    ]:
        with pytest.raises(SystemExit, match=reason):
            run(f"check-month --year 2024 --month {month} --raw-root @lake")


def test_convert_all_columns_infers_undeclared_column_types(
    run, spark, tmp_path, caplog
):
    files = {
        "01": "Year,TaxiOut,Gate,year,a.b\n2024,12,7,1,1\n",
        "02": "Gate,TaxiOut\nB2,3.50\n",
    }
    write_files(
        tmp_path / "lake",
        LOOKUP_FILES
        | {f"raw/flights/2024/{mm}.csv": text for mm, text in files.items()},
    )
    run("convert --raw-root @lake --data-dir @data --all-columns")
    converted_df = spark.read.parquet(str(tmp_path / "data/flights.parquet"))
    assert rows(converted_df, "Year", "TaxiOut", "Gate") == [
        (None, 3.5, "B2"),
        (2024, 12.0, "7"),
    ]
    assert "'year' is left out" in caplog.text and "'a.b' is left out" in caplog.text


def test_landed_months_are_upserted_by_flight_key(run, dataset):
    for month_args in ("--year 2024 --month 1", "--year 2023 --month 12"):
        run(f"land --downloads @downloads --raw-root @lake --mode month {month_args}")
        run(f"upsert-flights {month_args} --raw-root @lake --output @dataset")
    assert rows(dataset.read(NEWEST_FLIGHTS), "period", "file_month") == [
        (20231225, 1),
        (20240108, 1),
    ]


def test_convert_then_query_score_and_audit(run, spark, tmp_path):
    run("land --downloads @downloads --raw-root @lake")
    run(
        "land --downloads @downloads --raw-root @lake --mode month --year 2024 --month 1"
    )
    run("convert --raw-root @lake --data-dir @data")
    run("query duplicate_flights --data-dir @data --output @duplicates")
    assert rows(
        spark.read.parquet(str(tmp_path / "duplicates")),
        "n_rows",
        "n_files",
        "n_versions",
    ) == [(2, 2, 1)]

    run("train --data-dir @data --model @model")
    run("score --data-dir @data --model @model --output @scores --cutoff 2024-01-05")
    assert rows(spark.read.parquet(str(tmp_path / "scores")), "is_late", "p_late") == [
        (False, 0.0)
    ]

    run("audit-raw-zone --raw-root @lake --output @findings")
    headers_df = spark.read.parquet(str(tmp_path / "findings/file_headers"))
    assert rows(headers_df, "missing_columns") == [("Tail_Number",)] * 2


def test_watch_and_stream(run, spark, dataset, tmp_path):
    run("land --downloads @downloads --raw-root @lake")
    run("watch --raw-root @lake --output @dataset")
    assert flights_by_day(get_streaming_tables(dataset).read()) == {"2023-12-31": 1}

    make_flights_df(spark, flight()).write.parquet(str(tmp_path / "inbox"))
    run("stream enriched --inbox @inbox --raw-root @lake --output @dataset")
    assert rows(dataset.read(ENRICHED_FLIGHTS), "Dest_AirportName") == [("Two",)]


@pytest.mark.parametrize(
    "line",
    [
        "load-month --year 2024 --raw-root @lake --dataset @dataset",
        "load-month --year 2024 --month 13 --raw-root @lake --dataset @dataset",
        "query no_such_query --data-dir @data",
        "stream enriched --inbox @inbox --output @dataset",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code
