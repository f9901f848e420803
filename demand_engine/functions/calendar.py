"""Calendar expressions for the running week axis.

Week 1 starts on Wednesday 2020-01-01 and week ``w`` covers the seven days
from ``2020-01-01 + 7(w-1)``. Weeks up to 145 carry history; later weeks are
the forecast horizon.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

EPOCH = _dt.date(2020, 1, 1)
LAST_HISTORY_WEEK = 145
HORIZON_WEEKS = (146, 155)


def week_start(week: str | Column, epoch: _dt.date = EPOCH) -> Column:
    return F.date_add(F.lit(epoch), (col_(week) - 1) * 7)


def week_end(week: str | Column, epoch: _dt.date = EPOCH) -> Column:
    return F.date_add(week_start(week, epoch), 6)


def week_end_instant(week: str | Column, epoch: _dt.date = EPOCH) -> Column:
    """Midnight UTC that closes week ``w``: epoch plus 7w days, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.lit(epoch), col_(week) * 7)).cast("bigint") * 86400)


def running_week(date: str | Column, epoch: _dt.date = EPOCH) -> Column:
    """Running week of a date: ``floor((date - epoch) / 7) + 1``, also before the epoch."""
    return (F.floor(F.datediff(col_(date), F.lit(epoch)) / 7) + 1).cast("int")


def seasonal_week(date: str | Column) -> Column:
    """``floor(day_of_year / 7) + 1``."""
    return (F.floor(F.dayofyear(col_(date)) / 7) + 1).cast("int")


def first_monday_on_or_after(date: str | Column) -> Column:
    return F.next_day(F.date_sub(col_(date), 1), "Mon")


def is_weekend(date: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0 .. Sunday 6)."""
    return F.weekday(col_(date)) >= 5


def weekday_factor(date: str | Column, weekend: float = 1.2) -> Column:
    return F.when(is_weekend(date), F.lit(weekend)).otherwise(F.lit(1.0))


def week_caption(start: str | Column, end: str | Column) -> Column:
    """``'Oct 12 - Oct 18, 2022'``: English month abbreviations, year of the end date."""
    return F.concat(F.date_format(col_(start), "MMM d"), F.lit(" - "),
                    F.date_format(col_(end), "MMM d"), F.lit(", "),
                    F.date_format(col_(end), "yyyy"))


def days_between(spark, first: _dt.date, last: _dt.date, name: str = "date"):
    """One-column frame of every date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def long_date(date: str | Column) -> Column:
    """``'Sunday, April 27, 2025'``: weekday, month name, two-digit day and year."""
    return F.date_format(col_(date), "EEEE, MMMM dd, yyyy")


def parse_date(text: str | Column) -> Column:
    """Year-month-day text (unpadded month and day allowed) to a date; null if not a real date."""
    t = F.trim(col_(text))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))
