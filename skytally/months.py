"""The month of a published file, and the month ranges of the historical and incremental loads."""

from __future__ import annotations

import datetime
from typing import NamedTuple


class FileMonth(NamedTuple):
    """Year and month of one monthly file. Sorts in calendar order."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int | str | None, month: int | str | None) -> FileMonth:
        """Parse and validate a year and month given as integers or as strings, as passed by schedulers."""
        if not (str(year).isdecimal() and str(month).isdecimal()):
            raise ValueError(
                f"year and month must be whole numbers, got {year!r} and {month!r}"
            )
        if not (1000 <= int(year) <= 9999 and 1 <= int(month) <= 12):
            raise ValueError(f"there is no month {month} in year {year}")
        return cls(int(year), int(month))

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"


def months_in_year_range(first_year: int, last_year: int) -> tuple[FileMonth, ...]:
    """Return every month from January of `first_year` through December of `last_year`."""
    return tuple(
        FileMonth(year, month)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    )


# The history is backfilled in a single batch; later months are loaded incrementally, one file at a time.
HISTORY = months_in_year_range(2020, 2023)
MONTHLY_LOADS = months_in_year_range(2024, 2024)[:6]
FIRST_MONTHLY_LOAD = MONTHLY_LOADS[0]
FIRST_DAY_AFTER_HISTORY = datetime.date(*FIRST_MONTHLY_LOAD, 1)
