"""Check that the data held per task stays bounded as tables grow. All flight data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.audits.deliveries import repeated_reports
from skytally.loads.newest_flights import NEWEST_FLIGHTS, upsert_flights
from skytally.operators import combining
from skytally.operators.changes import find_new_rows
from skytally.plans.partitions import (
    filter_partitions,
    count_rows_per_partition,
    repartition_for_write,
    estimate_task_count,
)
from skytally.reports import rotations, routes
from skytally.schema import FLIGHT_COLUMNS
from skytally.sources.tables import literal_table
from tests.building import flight, make_flights_df
from tests.comparing import get_physical_plan, rows


@pytest.fixture
def small_portions(monkeypatch, configure):
    """Limit map-side combining to batches of three rows."""
    monkeypatch.setattr(combining, "_ROWS_AT_ONCE", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)


def make_synthetic_flights(spark, n_rows: int) -> DataFrame:
    """Build a flights DataFrame for plan inspection only; it is never materialized."""
    column_exprs = {name: F.hash("id", F.lit(name)) for name in FLIGHT_COLUMNS}
    column_exprs["FlightDate"] = F.date_from_unix_date(column_exprs["FlightDate"])
    return spark.range(n_rows).select(
        *(
            column_exprs[name].cast(data_type).alias(name)
            for name, data_type in FLIGHT_COLUMNS.items()
        )
    )


def assert_tasks_scale_with_input(spark, job, n_shuffles: int) -> None:
    """Assert that the scan stage has no sort or aggregation and the first shuffles get 10x the tasks for 10x the rows."""
    task_counts = []
    for n_rows in (1 << 28, 10 << 28):
        plan_details = get_physical_plan(
            job(make_synthetic_flights(spark, n_rows))
        ).split("\n(1) ")[1]
        assert not re.search(
            r"\) (\w*Aggregate|Sort)", plan_details.split(") Exchange")[0]
        )
        task_counts.append(
            [
                int(n_tasks)
                for n_tasks in re.findall(
                    r"partition\w+\(.*, (\d+)\), [A-Z]", plan_details
                )[:n_shuffles]
            ]
        )
    assert len(task_counts[0]) == n_shuffles
    assert task_counts[1] == [10 * n_tasks for n_tasks in task_counts[0]]


def test_join_task_estimate_is_sum_of_input_estimates(spark):
    df = spark.range(1 << 28)
    assert estimate_task_count(
        df.join(spark.range(1 << 28), "id")
    ) == 2 * estimate_task_count(df)


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 37)
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
        )
        == 37
    )


def test_keeps_latest_row_per_key_within_each_batch(spark, small_portions):
    records = [
        ("a", 1),
        ("a", 3),
        ("a", None),
        (None, 5),
        ("a", 2),
        (None, 4),
        ("b", None),
    ]
    df = literal_table(spark, records, {"key": "string", "edition": "bigint"}).coalesce(
        1
    )
    assert rows(combining.keep_latest_within_partitions(df, ["key"], ["edition"])) == [
        (None, 5),
        ("a", 2),
        ("a", 3),
        ("b", None),
    ]


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (rotations.turnarounds, 2),
        (rotations.delay_chains, 1),
        (rotations.utilization, 1),
    ],
)
def test_rotation_report_tasks_scale_with_input(spark, job, n_shuffles):
    assert_tasks_scale_with_input(spark, job, n_shuffles)


def test_uses_latest_report_per_leg_across_batches(spark, small_portions):
    inbound_reports = [flight(ArrDelayMinutes=minutes) for minutes in range(7)]
    flights_df = make_flights_df(
        spark, *inbound_reports, flight(OriginAirportID=2, CRSDepTime=1100)
    ).coalesce(1)
    assert rows(rotations.turnarounds(flights_df)) == [(8, 7, 2, 60.0, 59.0, 5.0)]


def test_rotation_breaks_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, rotations.rotation_breaks, 2)


def test_initial_load_uses_single_shuffle_without_prior_sort(
    spark, dataset, monkeypatch, small_portions
):
    original_append, plans = dataset.append, []

    def capture_plan_and_append(table, reports_df):
        assert not table.rebalance
        plans.append(get_physical_plan(reports_df).split("\n(1) ")[1])
        original_append(table, reports_df)

    monkeypatch.setattr(dataset, "append", capture_plan_and_append)
    reports = [flight(file=(2024, 2)), *[flight()] * 6, flight("2024-03-05")]
    upsert_flights(dataset, make_flights_df(spark, *reports).coalesce(1), "history")
    scan_stage, *post_shuffle_stages = plans[0].split(") Exchange")
    assert len(post_shuffle_stages) == 1 and ") Sort" not in scan_stage
    assert rows(dataset.read(NEWEST_FLIGHTS), "record_id") == [(1,), (8,)]


@pytest.mark.parametrize(
    ("limit", "joins"),
    [(0, {"SortMerge"}), (2, {"SortMerge", "Broadcast"}), (5, {"Broadcast"})],
)
def test_only_partitions_with_many_keys_are_shuffled(spark, configure, limit, joins):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    weeks = [1] * 4 + [2] * 2 + [None] * 2 + [3]
    incoming_keys = [0, 1, 2, 4, 6]
    stored_df, incoming_df = (
        literal_table(
            spark,
            [(weeks[key], key) for key in keys],
            {"week": "bigint", "key": "bigint"},
        )
        for keys in (range(len(weeks)), incoming_keys)
    )
    for join_type, expected_keys in {
        "left_semi": incoming_keys,
        "left_anti": [3, 5, 7],
    }.items():
        result_df = filter_partitions(
            stored_df, incoming_df, ["week"], ["key"], join_type, limit
        )
        assert (
            set(
                re.findall(
                    "(SortMerge|Broadcast)(?:Hash)?Join", get_physical_plan(result_df)
                )
            )
            == joins
        )
        assert rows(result_df, "key") == [(key,) for key in expected_keys]


def test_reissue_above_broadcast_limits_replaces_only_matching_flights(
    spark, dataset, monkeypatch
):
    monkeypatch.setattr("skytally.loads.newest_flights.BROADCAST_LIMIT_ROWS", 2)
    monkeypatch.setattr("skytally.sinks.datasets._BROADCAST_LIMIT_HASHES", 2)
    original_reports = [
        flight(date, Flight_Number_Reporting_Airline=n)
        for date in ("2024-01-10", "2023-11-10")
        for n in range(4)
    ]
    upsert_flights(dataset, make_flights_df(spark, *original_reports), "first")
    upsert_flights(
        dataset,
        make_flights_df(spark, *original_reports[1:5]),
        "reissue",
        reissued=True,
    )
    stored_reports = rows(
        dataset.read(NEWEST_FLIGHTS),
        "FlightDate",
        "Flight_Number_Reporting_Airline",
        "reissued",
    )
    assert [report[2] for report in stored_reports] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_repartition_for_write_splits_large_partitions_and_combines_small_ones(
    spark, monkeypatch
):
    monkeypatch.setattr("skytally.plans.partitions._ROWS_PER_TASK", 1000)
    skewed_df = spark.range(20_000).selectExpr(
        "id", "int(IF(id < 5000, id DIV 100, NULL)) AS week"
    )
    repartitioned_df = repartition_for_write(
        skewed_df, ["id"], ["week"], count_rows_per_partition(skewed_df, ["week"])
    )
    rows_by_file = (
        repartitioned_df.groupBy(F.spark_partition_id().alias("writer"), "week")
        .count()
        .toPandas()
    )
    rows_by_writer = rows_by_file.groupby("writer")["count"].sum()
    assert rows_by_writer.sum() == 20_000 and rows_by_writer.max() < 1200
    assert len(rows_by_file) < 51 + len(rows_by_writer)


def test_repeated_reports_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, repeated_reports, 1)


def test_duplicates_are_counted_within_and_across_batches(spark, small_portions):
    same_batch_reports = [flight("2024-01-11", Tail_Number=None)] * 3
    cross_batch_reports = [
        *[flight()] * 4,
        flight(file=(2024, 2), ArrDelayMinutes=30),
        flight(),
    ]
    flights_df = make_flights_df(
        spark, *same_batch_reports, *cross_batch_reports, flight("2024-01-12")
    ).coalesce(1)
    assert [row[4:] for row in rows(repeated_reports(flights_df))] == [
        (6, 2, 2, 9, 58.0),
        (3, 1, 1, 3, 14.0),
    ]


def test_find_new_rows_tasks_scale_with_input(spark):
    def find_new_reports(flights_df):
        incoming_df, existing_df = (
            df.withColumn("period", F.lit(20240101))
            for df in (flights_df, make_synthetic_flights(spark, 10))
        )
        return find_new_rows(incoming_df, existing_df, ["period"])

    assert_tasks_scale_with_input(spark, find_new_reports, 1)


def test_find_new_rows_deduplicates_across_batches(spark, small_portions):
    schema = {"tail": "string", "minutes": "double"}
    incoming_df = literal_table(
        spark,
        [("a", 1.0), ("a", 1.0), (None, None), ("", None), ("A", None)] * 3,
        schema,
    )
    existing_df = literal_table(spark, [("A", None), ("b", 2.0)], schema)
    assert rows(find_new_rows(incoming_df.coalesce(1), existing_df, ["minutes"])) == [
        (None, None),
        ("", None),
        ("a", 1.0),
    ]


def test_rebooking_waits_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, routes.rebooking_waits, 2)


def test_same_minute_cancellations_are_counted_across_batches(spark, small_portions):
    later_flights = [
        flight(CRSDepTime=930, Diverted=1),
        flight(CRSDepTime=1000),
        flight(CRSDepTime=1100, Cancelled=1),
    ]
    flights_df = make_flights_df(
        spark, *[flight(Cancelled=1)] * 5, flight(), *later_flights
    ).coalesce(1)
    assert rows(
        routes.rebooking_waits(flights_df),
        "n_cancelled",
        "n_rebookable",
        "mean_wait_mins",
    ) == [(6, 5, 60.0)]
