"""Predict the probability of a late arrival from features known at scheduling time.

This is a linear probability model. With about a quarter of all flights late, it ranks them as a logistic model
would. It trains in one pass, and its coefficients read as percentage points per airline, airport and time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import (
    LATE_MINUTES,
    departure_hour,
    has_valid_departure_time,
)
from skytally.operators.additive_model import (
    MODEL_COLUMNS,
    fit_additive,
    predict_additive,
)
from skytally.sinks.datasets import Dataset, Table

LATE_ARRIVAL_MODEL = Table("late_arrival_model", MODEL_COLUMNS)


def train(flights: DataFrame, dataset: Dataset, penalty: float = 100.0) -> None:
    """Train on flights with a non-null arrival delay and save the model to the dataset."""
    labelled = flights.filter(_is_late().isNotNull())
    dataset.replace(
        LATE_ARRIVAL_MODEL,
        fit_additive(
            labelled, _schedule_features(), _is_late().cast("double"), penalty
        ),
    )


def score(flights: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each flight's `p_late` from the saved model and its label if known. Accepts null and unseen codes."""
    model = dataset.read(LATE_ARRIVAL_MODEL)
    if model.isEmpty():
        raise LookupError(
            f"the dataset has no {LATE_ARRIVAL_MODEL.name}; train one first"
        )
    probability = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction"))
    predictions = predict_additive(flights, _schedule_features(), model)
    return predictions.select(
        "record_id", _is_late().alias("is_late"), probability.alias("p_late")
    )


def _is_late() -> Column:
    return F.col("ArrDelayMinutes") >= LATE_MINUTES


def _schedule_features() -> dict[str, Column]:
    return {
        "airline": F.col("Reporting_Airline"),
        "origin": F.col("OriginAirportID"),
        "dest": F.col("DestAirportID"),
        "hour": F.when(has_valid_departure_time(), departure_hour()),
        "month": F.month("FlightDate"),
        "weekday": F.weekday("FlightDate"),
    }
