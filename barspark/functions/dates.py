"""Date and time expressions that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(date: datetime.date | None) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, common in placeholder dates."""
    return F.lit(date and date.isoformat()).cast("date")


def calendar_fields(date_col: str = "trade_date") -> dict[str, Column]:
    """Return year, month and day expressions, keyed by their column names in stored tables."""
    return {
        "bar_year": F.year(date_col),
        "bar_month": F.month(date_col),
        "bar_day": F.day(date_col),
    }


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def interval_start(timestamp_col: str, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``minutes`` since midnight.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def split_cutoff(start: Column, end: Column, train_percent: int) -> Column:
    """Return the last training date: ``train_percent`` percent into the range, rounded down."""
    return F.date_add(
        start, F.floor(F.datediff(end, start) * train_percent / 100).cast("int")
    )
