"""Data-quality gate for monthly files, to be run after landing and before loading.

Loads are permissive and turn unparseable values into nulls, so a file that is truncated, misnamed or missing a
column would be published without any error. Each of those problems shows up in one of the metrics computed here.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import (
    count_days_of_month,
    file_month_start,
    month_start,
)
from skytally.functions.predicates import all_present, matching_condition_names
from skytally.plans.joins import broadcast_if_small
from skytally.schema import ALL_SERIES, CORE_COLUMNS, FILE_COLUMNS
from skytally.sources.lookups import Lookups

# Maximum share allowed by each check. The 0.5 thresholds are deliberately lenient: mass cancellations or a new
# airline are valid data, whereas a missing column affects every row.
QUALITY_THRESHOLDS = {
    # Share of the days in the month.
    "empty_days": 0.1,
    # Share of the file's rows; `lost_column` is the highest null share of any core column.
    "outside_month": 0.1,
    "without_delay": 0.5,
    "unlisted_code": 0.5,
    "lost_column": 0.5,
    # Drop in rows per day, relative to the average of the preceding files.
    "lost_rows": 0.3,
}
BASELINE_FILE_COUNT = 3


def check_file_quality(
    flights: DataFrame,
    lookups: Lookups,
    thresholds: Mapping[str, float] = QUALITY_THRESHOLDS,
) -> DataFrame:
    """Return the quality metrics, failed checks and `verdict` ('load' or 'hold') for each non-empty file."""
    for role in ALL_SERIES:
        codes = (
            lookups.of_series(role)
            .select("code", F.lit(True))
            .distinct()
            .toDF(role.code_column, role.label)
        )
        flights = flights.join(broadcast_if_small(codes), role.code_column, "left")

    is_in_month = month_start().eqNullSafe(file_month_start())
    n_days = F.day(F.last_day(file_month_start()))
    shares = {
        "empty_days": (
            n_days - count_days_of_month(F.when(is_in_month, F.col("FlightDate")))
        )
        / n_days,
        "outside_month": _fraction_where(~is_in_month),
        "without_delay": _fraction_where(
            ~all_present("DepDelayMinutes", "ArrDelayMinutes")
        ),
        "unlisted_code": _fraction_where(
            ~all_present(*(role.label for role in ALL_SERIES))
        ),
        "lost_column": F.greatest(
            *(_fraction_where(F.col(column).isNull()) for column in CORE_COLUMNS)
        ),
    }
    metrics = flights.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        *(share.alias(f"{check}_share") for check, share in shares.items()),
    )
    # An unpartitioned window is safe here: there is only one row per monthly file.
    baseline_window = Window.orderBy(*FILE_COLUMNS).rowsBetween(
        -BASELINE_FILE_COUNT, -1
    )
    rows_per_day = F.col("n_rows") / n_days
    volume_drop = 1 - rows_per_day / F.avg(rows_per_day).over(baseline_window)
    metrics = metrics.withColumn("lost_rows_share", F.greatest(volume_drop, F.lit(0.0)))
    failed = matching_condition_names(
        {
            check: F.col(f"{check}_share") > threshold
            for check, threshold in thresholds.items()
        }
    )
    return metrics.withColumns(
        {
            "failed_checks": failed,
            "verdict": F.when(failed == "", "load").otherwise("hold"),
        }
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
