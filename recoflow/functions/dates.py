"""Date helpers: lenient conversion to a calendar day and run-day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F, types as T

# 'YYYY-MM-DD', optionally followed by a time (and zone) after a space or a 'T'.
ISO_DAY_TEXT = (r"^\s*(\d{4}-\d{2}-\d{2})"
                r"([ T]\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?\s?(Z|UTC|[+-]\d{2}(:?\d{2})?)?)?\s*$")


def to_day(column: str | Column, data_type: T.DataType | None = None) -> Column:
    """Turn a date, timestamp or ISO text column into a date.

    A date stays as it is; a timestamp gives its calendar day (session time zone for
    TIMESTAMP, as written for TIMESTAMP_NTZ); text 'YYYY-MM-DD', optionally followed by a
    time and surrounded by white space, gives that day. Any other text, or an impossible
    date, gives NULL instead of failing the job.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    day_text = F.regexp_extract(c.cast("string"), ISO_DAY_TEXT, 1)
    return F.when(day_text != "", day_text.try_cast("date"))


def days_before(as_of: dt.date | str | Column, days: int) -> Column:
    """The run day minus ``days`` days, as a date column."""
    day = as_of if isinstance(as_of, Column) else F.lit(_as_date(as_of))
    return F.date_sub(day, int(days))


def week_start(column: str | Column) -> Column:
    """Monday of the week holding the day."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_trunc("week", c).cast("date")


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


as_date = _as_date
