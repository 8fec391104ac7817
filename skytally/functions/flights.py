"""Column expressions for a flight record's schedule, status and source file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.months import FIRST_MONTHLY_LOAD

MINUTES_PER_DAY = 1440

# Industry-standard delay threshold for classifying a flight as late.
LATE_MINUTES = 15

# Tail numbers that airlines report when the aircraft is unknown.
PLACEHOLDER_TAILS = ("", "0", "UNKNOWN")

# Flights dated outside these years go to the null partition, so corrupt dates cannot inflate the partition count.
PLAUSIBLE_YEARS = (1987, 2060)


def has_valid_departure_time() -> Column:
    """Return true if CRSDepTime is a valid hhmm time. The source data includes values such as 2400 and 975."""
    hhmm = F.col("CRSDepTime")
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def departure_hour() -> Column:
    """Return the scheduled departure hour, 0 to 23."""
    return F.floor(F.col("CRSDepTime") / 100).cast("int")


def departure_minute() -> Column:
    """Return the scheduled departure in minutes after midnight."""
    return departure_hour() * 60 + F.col("CRSDepTime") % 100


def day_start_epoch_minutes(date: Column) -> Column:
    """Return the start of the day in epoch minutes. All airports share one time base, so no time zone applies."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY


def departure_epoch_minutes() -> Column:
    """Return the scheduled departure in minutes since the Unix epoch."""
    return day_start_epoch_minutes(F.col("FlightDate")) + departure_minute()


def is_cancelled() -> Column:
    """Return true if the flight is flagged as cancelled, treating null as false."""
    return F.col("Cancelled").eqNullSafe(1)


def is_diverted() -> Column:
    """Return true if the flight is flagged as diverted, treating null as false."""
    return F.col("Diverted").eqNullSafe(1)


def normalized_tail_number() -> Column:
    """Trim and uppercase the tail number, returning null for placeholders and free text."""
    tail_number = F.upper(F.trim("Tail_Number"))
    return F.when(
        tail_number.rlike(r"\A[A-Z0-9-]{1,10}\z")
        & ~tail_number.isin(*PLACEHOLDER_TAILS),
        tail_number,
    )


def storage_period(unit: str, date_column: str = "FlightDate") -> Column:
    """Return a date's partition value: the first day of its 'year', 'quarter', 'month' or 'week', as yyyymmdd."""
    period_start = F.trunc(date_column, unit)
    partition_value = (
        F.year(period_start) * 10_000
        + F.month(period_start) * 100
        + F.day(period_start)
    )
    return F.when(F.year(date_column).between(*PLAUSIBLE_YEARS), partition_value)


def month_start() -> Column:
    """Truncate FlightDate to the start of its month, ignoring the Year and Month columns."""
    return F.trunc("FlightDate", "month").alias("month_start")


def count_days_of_month(date: Column) -> Column:
    """Count distinct dates within a single month, using a bitmask to avoid the shuffle of a distinct count."""
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.day(date))
    return F.zeroifnull(F.bit_count(F.bit_or(day_bit)))


def file_year_month() -> Column:
    """Return the month of the row's source file as yyyymm."""
    return F.col("file_year") * 100 + F.col("file_month")


def file_month_start() -> Column:
    """Return the first day of the source file's month."""
    return F.make_date("file_year", "file_month", F.lit(1))


def is_history() -> Column:
    """Return true for rows whose source file predates the monthly loads."""
    return F.col("file_year") < FIRST_MONTHLY_LOAD.year
