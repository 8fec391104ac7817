"""Explanatory delay models: factor effects, arrival delay regressions and airport clustering."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    LATE_MINUTES,
    departure_hour,
    has_valid_departure_time,
)
from skytally.functions.predicates import all_present
from skytally.operators.additive_model import INTERCEPT_FACTOR, fit_additive
from skytally.operators.kmeans import assign_clusters
from skytally.plans.joins import broadcast_if_few
from skytally.plans.lineage import checkpoint

# Predictors whose squared correlation is this close to 1 are collinear, up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_delay_effects(flights: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Estimate the effect of each airline, origin, hour and month on departure delay in minutes, all else being equal.

    The effects are fitted jointly, and the L2 penalty shrinks those of rare levels towards zero.
    """
    factors = {
        "airline": F.col("Reporting_Airline"),
        "origin": F.col("OriginAirportID"),
        "hour": departure_hour(),
        "month": F.month("FlightDate"),
    }
    is_complete = all_present(
        "Reporting_Airline", "OriginAirportID", "FlightDate", "DepDelayMinutes"
    )
    valid_flights = flights.filter(is_complete & has_valid_departure_time())
    model = fit_additive(valid_flights, factors, F.col("DepDelayMinutes"), penalty)
    return model.filter(F.col("factor") != INTERCEPT_FACTOR).withColumnsRenamed(
        {"n_rows": "n_flights", "effect": "effect_mins"}
    )


def fit_arrival_delay_regressions(
    flights: DataFrame, cutoff: datetime.date, min_training_flights: int = 30
) -> DataFrame:
    """Fit an OLS regression of arrival delay on departure delay and distance per airline code, with its test RMSE.

    Flights before `cutoff` form the training set and the rest the test set. All airlines are fitted in one
    aggregation, from their means and covariances. Coefficients and RMSE are null if the fit is not unique.
    """
    dep = "DepDelayMinutes"
    distance = "Distance"
    arr = "ArrDelayMinutes"
    valid_flights = flights.filter(
        all_present("Reporting_Airline", "FlightDate", dep, distance, arr)
    )

    var_dep = F.var_pop(dep)
    var_distance = F.var_pop(distance)
    cov_dep_distance = F.covar_pop(dep, distance)
    cov_dep_arr = F.covar_pop(dep, arr)
    cov_distance_arr = F.covar_pop(distance, arr)
    determinant = var_dep * var_distance - cov_dep_distance**2
    predictors_vary = (F.min(dep) < F.max(dep)) & (F.min(distance) < F.max(distance))
    divisor = F.when(
        predictors_vary
        & (determinant > _COLLINEARITY_TOLERANCE * var_dep * var_distance),
        determinant,
    )
    dep_slope = (
        cov_dep_arr * var_distance - cov_distance_arr * cov_dep_distance
    ) / divisor
    distance_slope = (
        cov_distance_arr * var_dep - cov_dep_arr * cov_dep_distance
    ) / divisor
    coefficients = {
        "intercept": F.avg(arr)
        - dep_slope * F.avg(dep)
        - distance_slope * F.avg(distance),
        "dep_slope": dep_slope,
        "distance_slope": distance_slope,
    }
    models = checkpoint(
        valid_flights.filter(F.col("FlightDate") < cutoff)
        .groupBy("Reporting_Airline")
        .agg(
            F.count("*").alias("n_train"),
            *(value.alias(name) for name, value in coefficients.items())
        )
        .filter(F.col("n_train") >= min_training_flights)
    )

    prediction = (
        F.col("intercept")
        + F.col("dep_slope") * F.col(dep)
        + F.col("distance_slope") * F.col(distance)
    )
    test_metrics = (
        valid_flights.filter(F.col("FlightDate") >= cutoff)
        .join(broadcast_if_few(models), "Reporting_Airline")
        .groupBy("Reporting_Airline")
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg((F.col(arr) - prediction) ** 2)).alias("test_rmse"),
        )
    )
    return models.join(test_metrics, "Reporting_Airline", "left").select(
        "Reporting_Airline",
        "n_train",
        F.zeroifnull("n_test").alias("n_test"),
        *coefficients,
        "test_rmse"
    )


def assign_airport_clusters(
    flights: DataFrame, n_clusters: int = 4, min_flights: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster origin airports by log flight count, mean departure delay and share of late flights."""
    delay = F.col("DepDelayMinutes")
    airports = (
        flights.filter(all_present("OriginAirportID", "DepDelayMinutes"))
        .groupBy("OriginAirportID")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg(delay).alias("mean_dep_delay"),
            F.avg((delay >= LATE_MINUTES).cast("double")).alias("late_share"),
        )
        .filter(F.col("n_flights") >= min_flights)
    )
    features = {
        "size": F.ln("n_flights"),
        "delay": F.col("mean_dep_delay"),
        "lateness": F.col("late_share"),
    }
    return assign_clusters(airports, "OriginAirportID", features, n_clusters, seed)
