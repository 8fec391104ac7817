"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import itertools
import re
from types import SimpleNamespace

import pytest

from skytally.functions.predicates import is_one_of
from skytally.operators.changes import newest_per_key
from skytally.plans.joins import (
    broadcast_if_few,
    broadcast_if_small,
    estimate_size_bytes,
)
from skytally.plans.lineage import LoopState, get_shared_folder, new_work_folder
from skytally.plans.partitions import coalesce_if_small, repartition_if_small
from skytally.registry import get_queries_by_name
from skytally.reports import queries as reports
from skytally.schema import AIRLINE, FLIGHT_KEY
from skytally.series.queries import enriched_flights, preview_series
from skytally.series.totals import series_totals, stacked_totals
from skytally.sinks.datasets import Table
from skytally.sources.lookups import read_lookups
from skytally.sources.tables import literal_table, read_flights, read_table
from skytally.storage import folders
from tests.comparing import get_physical_plan, rows

REPORTS = [
    query
    for query in get_queries_by_name().values()
    if query.__module__ == reports.__name__
]


def test_enrichment_does_not_shuffle_flights(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(enriched_flights(spark, sample_dir))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 3
    assert "hashpartitioning" not in plan


def test_stacked_totals_use_single_pruned_scan(spark, sample_dir):
    plan = get_physical_plan(
        stacked_totals(read_flights(spark, sample_dir), read_lookups(spark, sample_dir))
    )
    assert plan.count("flights.parquet") == 1
    assert plan.count("hashpartitioning(series") == 1
    assert "Tail_Number" not in plan and "SortMergeJoin" not in plan


def test_series_totals_use_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        series_totals(
            read_flights(spark, sample_dir), read_lookups(spark, sample_dir), AIRLINE
        )
    )
    assert plan.count("hashpartitioning") == 1


def test_preview_pushes_down_date_filter(spark, sample_dir):
    assert "GreaterThanOrEqual(FlightDate," in get_physical_plan(
        preview_series(spark, sample_dir)
    )


def test_coalesces_only_small_inputs(spark):
    small_df, large_df = (
        coalesce_if_small(spark.range(size, numPartitions=4)) for size in (10**3, 10**7)
    )
    assert "Coalesce" in get_physical_plan(
        small_df
    ) and "Coalesce" not in get_physical_plan(large_df)


def test_repartitions_only_small_inputs(spark):
    small_df, large_df = (
        repartition_if_small(spark.range(size, numPartitions=2), by=["id"])
        for size in (10**3, 10**7)
    )
    assert "Exchange" in get_physical_plan(
        small_df
    ) and "Exchange" not in get_physical_plan(large_df)


def test_loop_state_deletes_old_checkpoints_and_keeps_size_estimate_accurate(spark):
    state = LoopState(spark)
    initial_df = pointers_df = state.advance(
        spark.range(64, numPartitions=1).selectExpr(
            "id", "greatest(id - 1, 0) AS parent"
        )
    )
    initial_files = initial_df.inputFiles()
    initial_estimate = estimate_size_bytes(initial_df)
    for _ in range(6):
        joined_df = pointers_df.join(
            pointers_df.toDF("parent", "grandparent"), "parent"
        )
        pointers_df = state.advance(joined_df.selectExpr("id", "grandparent AS parent"))
    assert rows(pointers_df) == [(node_id, 0) for node_id in range(64)]
    assert estimate_size_bytes(pointers_df) < 10 * initial_estimate
    assert initial_files and not any(
        folders.exists(spark, file) for file in initial_files
    )


def test_turnarounds_scan_legs_once_and_reuse_exchange(spark, sample_dir):
    result_df = reports.aircraft_turnarounds(spark, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("duplicate_flights", 1),
        ("missed_connections", 2),
        ("route_delay_summary", 2),
        ("approx_busiest_routes", 2),
    ],
)
def test_scans_flights_once_and_reshuffles_only_aggregates(
    spark, sample_dir, name, n_shuffles
):
    plan = get_physical_plan(get_queries_by_name()[name](spark, sample_dir))
    assert (plan.count("flights.parquet"), plan.count("hashpartitioning")) == (
        1,
        n_shuffles,
    )


@pytest.mark.parametrize("hint", [broadcast_if_small, broadcast_if_few])
def test_does_not_broadcast_above_threshold(spark, sample_dir, configure, hint):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    flights_df = read_flights(spark, sample_dir)
    airports_df = read_table(spark, sample_dir, "airports")
    for threshold, expected_join in [
        (10**6, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ]:
        assert expected_join in get_physical_plan(
            flights_df.join(
                hint(airports_df, threshold),
                flights_df.OriginAirportID == airports_df.Code,
            )
        )


def test_partially_deduplicates_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        newest_per_key(read_flights(spark, sample_dir), FLIGHT_KEY, ["record_id"])
    )
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "Arguments: hashpartitioning"
    )


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_unpruned_scans(
    spark, cramped_dir, query
):
    plan = get_physical_plan(query(spark, cramped_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    assert all(
        schema.count(":") <= 11 for schema in re.findall("ReadSchema: (.*)", plan)
    )


def test_period_filter_prunes_partitions(spark, dataset, tmp_path):
    table = Table("periods", {"id": "bigint", "y": "int", "m": "int"}, ("y", "m"))
    dataset.replace(
        table,
        spark.range(4).selectExpr(
            "id", "int(nullif(id DIV 2, 0)) AS y", "int(id % 2) AS m"
        ),
    )
    # Add a corrupt file so the scan fails unless this partition is pruned.
    (tmp_path / "dataset/periods/y=1/m=1/damaged.parquet").write_text("not Parquet")
    assert rows(
        dataset.read(table).filter(is_one_of(["y", "m"], [(None, 1), (1, 0)])), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "wanted",
    [[], [(None, None)], [(0, 1), (1, 1), (1, None)], [(None, 0), (0, 0), (1, 1)]],
)
def test_is_one_of_and_its_negation_select_complementary_rows(spark, wanted):
    combinations = list(itertools.product([None, 0, 1], repeat=2))
    df = literal_table(spark, combinations, {"y": "int", "m": "int"})
    predicate = is_one_of(["y", "m"], wanted)
    assert set(rows(df.filter(predicate))) == set(wanted)
    assert set(rows(df.filter(~predicate))) == set(combinations) - set(wanted)


def test_work_folders_are_unique_and_under_shared_folder(spark):
    assert get_shared_folder(spark) in new_work_folder(spark)
    assert new_work_folder(spark) != new_work_folder(spark)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_session)
