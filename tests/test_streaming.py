"""Streaming restart tests. The last micro-batch fails during commit and again after its write, then is replayed."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from skytally.schema import CORE_COLUMNS, DEST
from skytally.series.sql import SERIES_AIRLINE
from skytally.sources.lookups import read_lookups
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import read_flights
from skytally.streaming import flight_streams as streams
from skytally.streaming.raw_zone_stream import (
    read_streaming_series,
    watch_raw_zone,
    get_streaming_tables,
)
from skytally.streaming.target import StreamTarget, await_all
from tests.building import (
    LOOKUP_FILES,
    CommitFailingDataset,
    FailingDataset,
    make_flight_csv,
    parse_date,
    flight,
    make_flights_df,
    make_lookups,
    snapshot_mtimes,
    write_files,
)
from tests.comparing import (
    assert_same_rows,
    flights_by_day,
    get_physical_plan,
    rows,
    run_sql,
)


@pytest.fixture
def deliver(spark, dataset, tmp_path):
    """Return a function that appends reports to the source directory and runs a job until it catches up.

    If ``crash_in`` is a table, the job is first run with failures injected into writes to that table.
    """
    source_dir = str(tmp_path / "inbox")

    def append_and_run(job, *reports, crash_in=None):
        make_flights_df(spark, *reports).write.mode("append").parquet(source_dir)
        if crash_in:
            commit_failing_datasets = (
                []
                if crash_in == streams.DISTINCT_REPORTS
                else [CommitFailingDataset(spark, dataset.root)]
            )
            for failing_dataset in [
                *commit_failing_datasets,
                FailingDataset(dataset, crash_in.name, after_writing=True),
            ]:
                with pytest.raises(StreamingQueryException, match="Outage"):
                    await_all(
                        job(
                            streams.read_flight_stream(spark, source_dir),
                            StreamTarget(failing_dataset),
                        )
                    )
        await_all(
            job(streams.read_flight_stream(spark, source_dir), StreamTarget(dataset))
        )

    return append_and_run


def test_enriched_flights_are_appended_once(spark, dataset, deliver):
    job = partial(streams.follow_enriched, lookups=make_lookups(spark))
    deliver(job, flight(record_id=1))
    deliver(job, flight(None, record_id=2, Reporting_Airline=None))
    deliver(job)
    assert rows(
        dataset.read(streams.ENRICHED_FLIGHTS), "record_id", "airlane_name"
    ) == [(1, "Alpha Air"), (2, None)]


def test_late_data_updates_only_affected_partitions(spark, dataset, deliver):
    job = partial(streams.follow_airline_series, lookups=make_lookups(spark))
    table = streams.RUNNING_AIRLINE_SERIES
    deliver(job, flight("2020-01-01"), flight("2024-01-10"), flight(None, Year=None))
    recent_partition_mtimes = snapshot_mtimes(
        f"{dataset.location(table)}/period=20240101"
    )
    deliver(
        job, flight("2020-01-01", (2024, 2)), flight(None, Year=None), crash_in=table
    )
    assert rows(dataset.read(table), "Year", "n_flights") == [
        (None, 2),
        (2020, 2),
        (2024, 1),
    ]
    assert (
        recent_partition_mtimes
        and snapshot_mtimes(f"{dataset.location(table)}/period=20240101")
        == recent_partition_mtimes
    )


def test_running_series_is_independent_of_batch_boundaries(
    spark, dataset, cramped_dir, tmp_path
):
    read_flights(spark, cramped_dir).repartition(3).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = streams.read_flight_stream(
        spark, str(tmp_path / "inbox"), max_files_per_batch=1
    )
    await_all(
        streams.follow_airline_series(
            stream_df, StreamTarget(dataset), read_lookups(spark, cramped_dir)
        )
    )
    assert_same_rows(
        dataset.read(streams.RUNNING_AIRLINE_SERIES).drop("period"),
        run_sql(SERIES_AIRLINE, cramped_dir),
    )


def test_flights_past_grace_period_are_quarantined(dataset, deliver):
    job = streams.follow_origin_totals
    table = streams.ORIGIN_TOTALS
    deliver(
        job,
        flight("2024-01-01", (2024, 2)),
        flight("2023-12-31", (2024, 2)),
        flight(None),
    )
    deliver(job, flight("2024-01-01"), flight("2024-01-01", (2024, 3)), crash_in=table)
    assert rows(
        dataset.read(table),
        "FlightDate",
        "n_flights",
        "total_mins_delay_arr",
        "n_too_late",
    ) == [
        (parse_date("2023-12-31"), 0, None, 1),
        (parse_date("2024-01-01"), 2, 14.0, 1),
    ]
    assert rows(dataset.read(streams.QUARANTINED_FLIGHTS), "reason") == [
        ("too_late",),
        ("too_late",),
        ("undated",),
    ]


def test_deduplicates_across_restarts_and_keeps_revisions(dataset, deliver):
    job = streams.follow_distinct_reports
    table = streams.DISTINCT_REPORTS
    report_with_nulls = flight(None, Year=None, Month=None, ArrDelayMinutes=None)
    deliver(job, flight(), flight(), report_with_nulls)
    deliver(
        job,
        flight(file=(2030, 1), Distance=1),
        flight(ArrDelayMinutes=8),
        report_with_nulls,
        crash_in=table,
    )
    assert rows(dataset.read(table), "ArrDelayMinutes") == [(None,), (7.0,), (8.0,)]


def test_late_data_raises_and_retracts_alerts(dataset, deliver):
    job = streams.follow_delay_alerts
    table = streams.DELAY_ALERTS
    deliver(
        job,
        *[flight("2022-06-10", Cancelled=1)] * 5,
        *[flight("2024-01-10", DepDelayMinutes=15)] * 3,
    )
    assert rows(dataset.read(table), "first_day") == [
        (parse_date(f"2022-06-{first_day:02d}"),) for first_day in (8, 9, 10)
    ]

    deliver(
        job, *[flight("2022-06-10")] * 6, *[flight("2024-01-12")] * 3, crash_in=table
    )
    assert rows(
        dataset.read(table), "first_day", "last_day", "n_flights", "n_troubled"
    ) == [(parse_date("2024-01-10"), parse_date("2024-01-12"), 6, 3)]


def test_late_data_updates_aircraft_totals_but_not_last_position(dataset, deliver):
    job = streams.follow_aircraft
    table = streams.AIRCRAFT_STATE
    deliver(
        job,
        flight(record_id=1, DestAirportID=None),
        flight(record_id=2, CRSDepTime=None),
    )
    deliver(
        job,
        flight("2023-01-01", record_id=3),
        flight("2024-05-05", Cancelled=1),
        crash_in=table,
    )
    state = rows(
        dataset.read(table),
        "n_flights",
        "total_miles",
        "last_record_id",
        "last_airport_id",
    )
    assert state == [(3, 300.0, 1, None)]


def test_incoming_csv_files_are_ingested_exactly_once(spark, dataset, tmp_path):
    lake_dir = tmp_path / "a lake"
    write_files(lake_dir, LOOKUP_FILES)
    write_files(
        lake_dir,
        {
            "raw/flights/2024/01.csv": make_flight_csv("2024-01-10"),
            "raw/flights/2024/x.tmp": "x\n1",
        },
    )
    raw_zone = RawZone(spark, str(lake_dir))
    tables = get_streaming_tables(dataset)
    await_all(watch_raw_zone(raw_zone, StreamTarget(dataset)))

    write_files(
        lake_dir, {"raw/flights/2024/02.csv": "Year,FlightDate\n2024,2024-01-10\n"}
    )
    write_files(
        lake_dir, {"raw/flights/2020/03.csv/volume.csv": make_flight_csv("2020-03-03")}
    )
    os.utime(lake_dir / "raw/flights/2020/03.csv/volume.csv", (1e9, 1e9))
    with pytest.raises(StreamingQueryException, match="Outage"):
        await_all(
            watch_raw_zone(
                raw_zone, StreamTarget(FailingDataset(dataset, DEST.table_name))
            )
        )
    await_all(watch_raw_zone(raw_zone, StreamTarget(dataset)))
    assert flights_by_day(tables.read()) == {"2020-03-03": 1, "2024-01-10": 2}
    assert len(set(rows(tables.read(), "path"))) == 3

    mtimes_after_load = snapshot_mtimes(dataset.root)
    await_all(watch_raw_zone(raw_zone, StreamTarget(dataset)))
    assert snapshot_mtimes(dataset.root) == mtimes_after_load


def test_file_parts_from_different_batches_are_read_as_one_file(
    spark, dataset, tmp_path
):
    part_files = {
        f"raw/flights/2024/01.csv/volume-{suffix}.csv": make_flight_csv("2024-01-10")
        for suffix in "ab"
    }
    raw_zone = RawZone(spark, write_files(tmp_path / "lake", LOOKUP_FILES | part_files))
    await_all(watch_raw_zone(raw_zone, StreamTarget(dataset), max_files_per_batch=1))
    assert set(rows(get_streaming_tables(dataset).read(), "batch_id")) == {(0,), (1,)}
    assert (
        rows(read_streaming_series(dataset), "path", "n_flights")
        == [("raw/flights/2024/01.csv", 2)] * 3
    )


def test_late_report_reads_only_matching_stored_reports_without_shuffle(
    spark, dataset, deliver
):
    reports = [flight(Flight_Number_Reporting_Airline=i, Year=i) for i in range(500)]
    deliver(streams.follow_distinct_reports, *reports)
    late_df = make_flights_df(spark, reports[7]).selectExpr("*", "20240101 AS period")
    matching_df = dataset.read_matching(streams.DISTINCT_REPORTS, late_df, CORE_COLUMNS)
    assert "hashpartitioning" not in get_physical_plan(matching_df)
    assert rows(matching_df, "Year") == [(7,)]
    assert dataset.partitions(streams.DISTINCT_REPORTS) == {(20240101,)}


def test_stream_with_processing_time_trigger_keeps_running(spark, dataset, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    target = StreamTarget(dataset, every="1 second")
    (query,) = streams.follow_distinct_reports(
        streams.read_flight_stream(spark, str(source_dir)), target
    )
    try:
        for expected_count, date in enumerate(["2024-01-01", "2024-01-02"], start=1):
            make_flights_df(spark, flight(date)).write.mode("append").parquet(
                str(source_dir)
            )
            # The first call may return on a trigger that listed the source directory just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert dataset.read(streams.DISTINCT_REPORTS).count() == expected_count
    finally:
        query.stop()
