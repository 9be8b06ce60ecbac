"""Date helpers: literal dates and day-first text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def parse_day_first(c) -> Column:
    """``dd-MM-yyyy`` text to a date; text that is not a valid date gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "dd-MM-yyyy")


def parse_time_hour(c) -> Column:
    """Hour of an ``HH:mm:ss`` text; NULL when the text does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), col), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.hour(ts)
