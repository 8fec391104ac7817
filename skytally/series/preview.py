"""Preview the latest rows of each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.series.totals import stacked_totals
from skytally.sources.lookups import Lookups

PREVIEW_ROWS = 20


def preview(
    flights: DataFrame, lookups: Lookups, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest `n_rows` rows of each series without aggregating the full history.

    Every date with flights has at least one row in each series, so only the latest `n_rows` dates are needed.
    A scan of the date column finds them, and the resulting filter lets the main scan skip older files.
    """
    latest_dates = (
        flights.select("FlightDate")
        .dropna()
        .distinct()
        .orderBy(F.desc("FlightDate"))
        .take(n_rows)
    )
    if latest_dates and len(latest_dates) == n_rows:
        flights = flights.filter(F.col("FlightDate") >= latest_dates[-1].FlightDate)
    return get_latest_rows(stacked_totals(flights, lookups), n_rows)


def get_latest_rows(stacked: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top `n_rows` rows of each stacked series by date descending, with the row number in `position`.

    Each task keeps only its local top rows, which avoids a full sort of any series.
    """
    tiebreakers = (
        F.asc_nulls_last(column) for column in ("Year", "Month", "Quarter", "name")
    )
    window = Window.partitionBy("series").orderBy(
        F.desc_nulls_last("FlightDate"), *tiebreakers
    )
    return stacked.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= n_rows
    )
