"""Completeness checks: reporting lag and days with unusually low record counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import file_month_start, month_start
from skytally.functions.predicates import all_present
from skytally.plans.lineage import checkpoint


def count_reports_by_lag(flights: DataFrame) -> DataFrame:
    """Count records by flight month and reporting lag in months, with the cumulative share received.

    This shows how long late-arriving data keeps changing a month's totals, and so what grace period to allow before
    closing a day. A record delivered in a file before its flight month has a lag of zero.
    """
    months_late = F.greatest(
        F.months_between(file_month_start(), month_start()).cast("int"), F.lit(0)
    )
    by_file_and_day = (
        flights.filter(all_present("FlightDate"))
        .groupBy("file_year", "file_month", "FlightDate")
        .count()
    )
    by_lag = by_file_and_day.groupBy(
        month_start(), months_late.alias("months_late")
    ).agg(F.sum("count").alias("n_flights"))
    month_window = Window.partitionBy("month_start")
    running_total = F.sum("n_flights").over(month_window.orderBy("months_late"))
    month_total = F.sum("n_flights").over(month_window)
    return by_lag.withColumn("share_reported", running_total / month_total)


def find_low_volume_days(
    flights: DataFrame, weeks: int = 4, max_share: float = 0.75, min_sigmas: float = 3.0
) -> DataFrame:
    """Find days with unusually few records, for example because a file was truncated.

    The baseline is the mean count for the same weekday in the `weeks` before and after. A day is flagged if its
    count is below `max_share` of the baseline and more than `min_sigmas` Poisson standard deviations under it.
    Days with no records are checked too, through the end of the latest file's month.
    """
    file_end = F.unix_date(F.last_day(F.max(file_month_start()))).alias("file_end")
    by_day = flights.groupBy(F.unix_date("FlightDate").alias("day"))
    daily_counts = checkpoint(by_day.agg(F.count("*").alias("n_flights"), file_end))
    days = daily_counts.select(
        F.sequence(F.min("day"), F.max(F.greatest("day", "file_end"))).alias("days")
    )
    calendar = (
        days.select(F.explode("days").alias("day"))
        .join(daily_counts, "day", "left")
        .fillna({"n_flights": 0})
    )
    weekday_window = Window.partitionBy(F.pmod("day", F.lit(7)))
    baseline_window = weekday_window.orderBy("day").rowsBetween(-weeks, weeks)
    n = F.col("n_flights")
    baseline = F.col("usual_flights")
    return (
        calendar.withColumn(
            "usual_flights",
            F.try_divide(
                F.sum(n).over(baseline_window) - n, F.count(n).over(baseline_window) - 1
            ),
        )
        .filter(
            (n < max_share * baseline) & (baseline - n > min_sigmas * F.sqrt(baseline))
        )
        .select(F.date_from_unix_date("day").alias("FlightDate"), n, baseline)
    )
