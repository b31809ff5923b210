"""Time levels: days, weeks that start on any weekday, and calendar months."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY = 1
MONDAY_WEEKS = "W.2"


@dataclass(frozen=True)
class Days:
    """Daily periods."""

    def start(self, day: Column) -> Column:
        return day

    def end(self, day: Column) -> Column:
        return day

    def advance(self, day: Column, periods: Column) -> Column:
        return F.date_add(day, periods)

    def distance(self, start_date: Column, end_date: Column) -> Column:
        return F.datediff(end_date, start_date)


@dataclass(frozen=True)
class Weeks:
    """Weeks that begin on ``first_weekday``: 1 is Sunday, 2 is Monday, and the numbers wrap after 7."""

    first_weekday: int = SUNDAY

    def start(self, day: Column) -> Column:
        # The Unix epoch (1970-01-01) was a Thursday, which is weekday 5.
        return F.date_sub(
            day, F.pmod(F.unix_date(day) + (5 - self.first_weekday) % 7, 7)
        )

    def end(self, day: Column) -> Column:
        return F.date_add(self.start(day), 6)

    def advance(self, day: Column, periods: Column) -> Column:
        return F.date_add(day, periods * 7)

    def distance(self, start_date: Column, end_date: Column) -> Column:
        return F.floor(F.datediff(end_date, self.start(start_date)) / 7).cast("int")


@dataclass(frozen=True)
class Months:
    """Calendar months."""

    def start(self, day: Column) -> Column:
        return F.trunc(day, "month")

    def end(self, day: Column) -> Column:
        return F.last_day(day)

    def advance(self, day: Column, periods: Column) -> Column:
        return F.add_months(day, periods)

    def distance(self, start_date: Column, end_date: Column) -> Column:
        return (
            (F.year(end_date) - F.year(start_date)) * 12
            + F.month(end_date)
            - F.month(start_date)
        )


# Each level returns the start and end of a date's period, shifts a date by whole periods, and counts the period
# boundaries between two dates.
TimeLevel = Days | Weeks | Months


def time_level(code: str) -> TimeLevel:
    """Parse a time level code: ``D``, ``DAY``, ``W``, ``WEEK``, ``W.n``, ``WEEK.n``, ``M`` or ``MONTH``.

    Weeks start on Sunday by default. Any other code raises ``ValueError``, so a typo cannot silently change the grain.
    """
    if code in ("D", "DAY"):
        return Days()
    if code in ("M", "MONTH"):
        return Months()
    if week_match := re.fullmatch(r"(?:W|WEEK)(?:\.([0-9]+))?", code):
        return Weeks(int(week_match[1] or SUNDAY))
    raise ValueError(
        f"Unknown time level {code!r}; use D, DAY, W, WEEK, W.n, WEEK.n, M or MONTH"
    )


def date_literal(day: dt.date) -> Column:
    """Return a date literal. Casting from a string makes it independent of the JVM's time zone and calendar."""
    return F.lit(day.isoformat()).cast("date")


def period_start(day: Column | str, level: str) -> Column:
    """Return the first day of the period containing ``day``."""
    return time_level(level).start(F.to_date(day))


def period_end(day: Column | str, level: str) -> Column:
    """Return the last day of the period containing ``day``."""
    return time_level(level).end(F.to_date(day))


def periods_between(
    start_date: Column | str, end_date: Column | str, level: str
) -> Column:
    """Count the periods between two dates: 0 within the same period, negative if ``end_date`` is in an earlier one."""
    return time_level(level).distance(F.to_date(start_date), F.to_date(end_date))
