"""Tests validating models against dense reference solutions and held-out flights."""

import datetime
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytally.models import late_arrival, queries
from skytally.models.change_points import (
    find_optimal_segmentation,
    detect_stable_periods,
)
from skytally.models.explanatory import fit_arrival_delay_regressions
from skytally.models.forecast import forecast_airlines
from skytally.months import FIRST_DAY_AFTER_HISTORY as CUTOFF
from skytally.operators import kmeans
from skytally.operators.additive_model import fit_additive
from skytally.operators.kmeans import assign_clusters
from skytally.operators.linear_systems import solve_symmetric
from skytally.reports.sql import VALID_TIME
from skytally.sources.tables import literal_table, read_flights
from tests.building import parse_date, flight, make_flights_df
from tests.comparing import rows, run_sql, fetch_sql_rows


def test_arrival_delay_regressions_match_numpy_least_squares(spark, data_dir):
    sql = """SELECT Reporting_Airline AS airline, FlightDate < DATE '2024-01-01' AS trains, 1 AS one,
        DepDelayMinutes AS dep, Distance AS miles, ArrDelayMinutes AS arr FROM flights"""
    expected = {}
    for airline, airline_pdf in (
        run_sql(sql, data_dir).drop_null().to_pandas().groupby("airline")
    ):
        x = airline_pdf[["one", "dep", "miles"]].values
        y = airline_pdf.arr.values
        train_mask = airline_pdf.trains.values
        if train_mask.sum() >= 30:
            coefficients = np.linalg.lstsq(x[train_mask], y[train_mask])[0]
            rmse = (
                None
                if train_mask.all()
                else np.sqrt(np.mean((x @ coefficients - y)[~train_mask] ** 2))
            )
            expected_fit = (
                None if value is None else pytest.approx(value, rel=1e-8)
                for value in (*coefficients, rmse)
            )
            expected[airline] = (train_mask.sum(), (~train_mask).sum(), *expected_fit)
    assert {
        row[0]: row[1:] for row in rows(queries.fit_arrival_delay(spark, data_dir))
    } == expected


@pytest.mark.parametrize(
    "miles", [lambda dep: 333, lambda dep: 7 * dep + 11], ids=["constant", "collinear"]
)
def test_rank_deficient_regression_returns_nulls(spark, miles):
    records = [
        flight(
            "2023-05-05",
            DepDelayMinutes=dep,
            Distance=miles(dep),
            ArrDelayMinutes=dep % 7,
        )
        for dep in range(49)
    ]
    fits_df = fit_arrival_delay_regressions(
        make_flights_df(spark, *records, flight()), CUTOFF
    )
    assert rows(fits_df) == [("AA", 49, 1, None, None, None, None)]


def test_delay_effects_match_dense_ridge_regression(spark, data_dir):
    sql = f"""SELECT Reporting_Airline AS airline, OriginAirportID::VARCHAR AS origin,
        (CRSDepTime // 100)::VARCHAR AS hour, month(FlightDate)::VARCHAR AS month, DepDelayMinutes AS delay
        FROM flights WHERE {VALID_TIME}"""
    observations_pdf = run_sql(sql, data_dir).drop_null().to_pandas()
    dummies_pdf = pd.get_dummies(
        observations_pdf.drop(columns="delay"), prefix_sep="=", dtype=float
    )
    x = dummies_pdf.values
    y = (observations_pdf.delay - observations_pdf.delay.mean()).values
    effects = np.linalg.solve(x.T @ x + 100 * np.eye(x.shape[1]), x.T @ y)

    fitted = rows(queries.fit_delay_effects(spark, data_dir))
    result = {(f"{factor}={level}", n): effect for factor, level, n, effect in fitted}
    assert result == pytest.approx(
        dict(zip(dummies_pdf.sum().items(), effects)), abs=1e-8
    )


@pytest.mark.parametrize("size", [2, 700])
def test_solver_matches_dense_solution_across_partitions(spark, configure, size):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(1)
    upper = np.triu(rng.random((size, size)) * (rng.random((size, size)) < 8 / size), 1)
    matrix = upper + upper.T + np.diag((upper + upper.T).sum(axis=1) + 1)
    rhs = rng.normal(size=size)
    schema = {"unknown": "bigint", "diagonal": "double", "right_side": "double"}
    equations_df = literal_table(
        spark, zip(range(size), matrix.diagonal(), rhs), schema
    )
    entries = zip(*upper.nonzero(), upper[upper.nonzero()])
    off_diagonal_df = literal_table(
        spark, entries, {"first": "bigint", "second": "bigint", "coefficient": "double"}
    )
    solution = [row[-1] for row in rows(solve_symmetric(equations_df, off_diagonal_df))]
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs), abs=1e-10)


def test_additive_model_treats_null_as_factor_level(spark):
    observations_df = spark.range(300).selectExpr(
        "id % 2 AS a", "nullif(id % 3, 0) AS b", "if(b IS NULL, 3D, 0D) AS y"
    )
    model_df = fit_additive(
        observations_df, {"a": F.col("a"), "b": F.col("b")}, F.col("y"), 100.0
    )
    assert [row[3] for row in rows(model_df)] == pytest.approx(
        [1, 0, 0, 1, -0.5, -0.5], abs=1e-10
    )


def test_late_arrival_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    scored_pdf = (
        queries.predict_late_arrival(spark, sample_dir)
        .toArrow()
        .drop_null()
        .to_pandas()
    )
    n_late = scored_pdf.is_late.sum()
    n_on_time = (~scored_pdf.is_late).sum()
    roc_auc = (
        scored_pdf.p_late.rank()[scored_pdf.is_late].sum() - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert roc_auc >= 0.58
    assert scored_pdf.p_late.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.06
    )


def test_every_holdout_flight_is_scored(spark, data_dir):
    scored_rows = rows(queries.predict_late_arrival(spark, data_dir))
    holdout_sql = "SELECT record_id, ArrDelayMinutes >= 15 AS late FROM flights WHERE FlightDate >= '2024-01-01' ORDER BY 1"
    assert [row[:2] for row in scored_rows] == fetch_sql_rows(holdout_sql, data_dir)
    assert all(0 <= row[2] <= 1 for row in scored_rows)


def test_scoring_uses_saved_model_without_target_leakage(spark, dataset):
    holdout_df = make_flights_df(
        spark,
        flight(),
        flight(
            ArrDelayMinutes=900, DepDelayMinutes=900, Cancelled=1, Tail_Number="other"
        ),
        flight(Reporting_Airline="unseen"),
        flight(Reporting_Airline="BB"),
    )
    with pytest.raises(LookupError, match="train"):
        late_arrival.score(holdout_df, dataset)
    training_records = [flight(), flight(Reporting_Airline="BB", ArrDelayMinutes=15)]
    late_arrival.train(make_flights_df(spark, *training_records * 100), dataset)
    assert [
        row[2] for row in rows(late_arrival.score(holdout_df, dataset))
    ] == pytest.approx([0.25, 0.25, 0.5, 0.75])


def test_forecasts_cover_active_airlines_and_beat_seasonal_naive_baseline(
    spark, data_dir
):
    sql = """
        WITH daily AS (
            SELECT Reporting_Airline AS airline, FlightDate AS d, count(*) AS n, sum(ArrDelayMinutes) AS mins
            FROM flights GROUP BY ALL),
        grid AS (
            SELECT DISTINCT airline, DATE '2024-01-01' + unnest(range(28))::INT AS d
            FROM daily WHERE year(daily.d) = 2023 AND airline IS NOT NULL)
        SELECT grid.*, coalesce(a.n, 0) AS n, coalesce(a.mins, 0) AS mins,
            coalesce(b.n, 0) AS earlier_n, coalesce(b.mins, 0) AS earlier_mins
        FROM grid LEFT JOIN daily a USING (airline, d)
        LEFT JOIN daily b ON b.airline = grid.airline AND b.d = grid.d - 28
        ORDER BY 1, 2"""
    expected = fetch_sql_rows(sql, data_dir)
    result = rows(queries.forecast_airline_series(spark, data_dir))
    assert [row[:2] + row[4:] for row in result] == [row[:4] for row in expected]
    if result:
        forecast, actual = np.hsplit(np.array([row[2:] for row in result]), 2)
        baseline = np.array([row[4:] for row in expected])
        assert (forecast >= 0).all()
        assert (
            ((forecast - actual) ** 2).sum(axis=0)
            < ((baseline - actual) ** 2).sum(axis=0)
        ).all()


def test_forecasts_ignore_flights_on_or_after_cutoff(spark, cramped_dir):
    flights_df = read_flights(spark, cramped_dir)
    with_future, without_future = (
        np.array([row[2:4] for row in rows(forecast_airlines(input_df, CUTOFF))])
        for input_df in (flights_df, flights_df.where(F.col("FlightDate") < CUTOFF))
    )
    np.testing.assert_allclose(with_future, without_future, rtol=1e-9)


def test_forecast_handles_single_day_of_history(spark):
    result = rows(
        forecast_airlines(
            make_flights_df(
                spark, flight("2023-12-31"), flight(Reporting_Airline="new")
            ),
            CUTOFF,
        )
    )
    assert len(result) == 28
    assert sum(row[2] for row in result) == pytest.approx(4)


def compute_squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_airport_clusters_converge_with_cost_near_best_random_restart(
    spark, sample_dir
):
    result = np.array(rows(queries.cluster_airports(spark, sample_dir)))
    sql = """SELECT OriginAirportID, count(*) AS n, avg(DepDelayMinutes) AS mean,
            avg((DepDelayMinutes >= 15)::INT) AS late
        FROM flights WHERE OriginAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL
        GROUP BY 1 HAVING n >= 30 ORDER BY 1"""
    np.testing.assert_allclose(result[:, :4], fetch_sql_rows(sql, sample_dir))

    points = np.column_stack([np.log(result[:, 1]), result[:, 2:4]])
    labels = result[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    assert (
        compute_squared_distances_to_centroids(points, labels).argmin(axis=1) == labels
    ).all()

    rng, costs = np.random.default_rng(1), []
    for _ in range(100):
        trial_labels = rng.integers(4, size=len(points))
        for _ in range(30):
            trial_labels = compute_squared_distances_to_centroids(
                points, trial_labels
            ).argmin(axis=1)
        costs.append(
            compute_squared_distances_to_centroids(points, trial_labels)
            .min(axis=1)
            .sum()
        )
    assert compute_squared_distances_to_centroids(points, labels).min(
        axis=1
    ).sum() <= 1.02 * min(costs)


@pytest.mark.parametrize(
    ("values", "n_clusters"), [([], 0), ([0.1] * 7, 1), ([1.0, 1.0, 2.0, 9.0], 3)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, values, n_clusters):
    points_df = literal_table(spark, enumerate(values), {"id": "bigint", "x": "double"})
    assignments = rows(
        assign_clusters(points_df, "id", {"axis": F.col("x"), "flat": F.lit(3.0)}, k=4),
        "x",
        "cluster_id",
    )
    assert len(assignments) == len(values)
    assert sorted(cluster for _, cluster in set(assignments)) == list(range(n_clusters))


def test_kmeans_finds_small_outlier_cluster(spark):
    points_df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 500 ELSE id % 2 * 10 END AS centre"
    )
    features = {"x": F.col("centre") + F.sin("id"), "y": F.col("centre") + F.cos("id")}
    clustered_df = assign_clusters(points_df, "id", features, k=3)
    assert sorted(
        count
        for *_, count in clustered_df.groupBy("centre", "cluster_id").count().collect()
    ) == [3, 9998, 9999]
    assert clustered_df.select("cluster_id").distinct().count() == 3


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        assign_clusters(spark.range(100), "id", {"x": F.sin("id")}, k=2)


@pytest.mark.parametrize("seed", range(8))
def test_segmentation_cost_matches_brute_force_minimum(seed):
    rng = np.random.default_rng(seed)
    n_flights = rng.integers(1, 90, 13)
    n_disrupted = rng.binomial(n_flights, rng.choice([0.1, 0.9], 4).repeat(4)[:13])

    def compute_cost(starts) -> float:
        n = np.add.reduceat(n_flights, starts)
        disrupted = np.add.reduceat(n_disrupted, starts)
        meets_min_length = np.diff([*starts, 13]).min() >= 3
        return (
            (disrupted - disrupted * disrupted / n + np.log(n_flights.sum())).sum()
            if meets_min_length
            else np.inf
        )

    segmentations = (
        (0, *breakpoints)
        for count in range(4)
        for breakpoints in itertools.combinations(range(1, 13), count)
    )
    assert compute_cost(
        find_optimal_segmentation(n_flights, n_disrupted, min_days=3)
    ) == pytest.approx(min(map(compute_cost, segmentations)))


def test_detects_change_point_and_keeps_short_history_as_one_period(spark):
    dates = [
        parse_date("2024-01-01") + datetime.timedelta(2 * index) for index in range(70)
    ]
    records = [
        flight(str(date), DepDelayMinutes=15 if date >= dates[40] else None)
        for date in dates
    ]
    null_key_records = [flight(None), flight(OriginAirportID=None)]
    other_records = [
        flight(OriginAirportID=2, Cancelled=1),
        flight(OriginAirportID=2),
        *null_key_records,
    ]
    assert rows(
        detect_stable_periods(make_flights_df(spark, *records, *other_records))
    ) == [
        (1, dates[0], dates[39], 40, 0.0),
        (1, dates[40], dates[69], 30, 1.0),
        (2, parse_date("2024-01-10"), parse_date("2024-01-10"), 2, 0.5),
    ]


def test_every_dated_flight_belongs_to_one_period(spark, data_dir):
    sql = """SELECT OriginAirportID, count(*) AS n FROM flights
        WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL GROUP BY 1 ORDER BY 1"""
    periods_df = queries.airport_change_points(spark, data_dir)
    assert rows(
        periods_df.groupBy("OriginAirportID").sum("n_flights")
    ) == fetch_sql_rows(sql, data_dir)
