"""Row filters on calendar days and categories.

Each compares a day column with a literal date, so Catalyst pushes the predicate into the
Parquet scan (row-group skipping) and prunes partitions when the table is laid out by day.
Rows whose predicate is NULL are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from recoflow.functions.dates import as_date, days_before, to_day


def _day(df: DataFrame, column: str) -> Column:
    return to_day(column, df.schema[column].dataType)


def since(df: DataFrame, column: str, cutoff: dt.date | str) -> DataFrame:
    """Rows on or after ``cutoff``."""
    return df.where(_day(df, column) >= F.lit(as_date(cutoff)))


def lookback(df: DataFrame, column: str, as_of: dt.date | str, days: int = 14) -> DataFrame:
    """Rows from ``days`` days before ``as_of`` onwards, with no upper bound."""
    return df.where(_day(df, column) >= days_before(as_of, days))


def on_day(df: DataFrame, column: str, as_of: dt.date | str) -> DataFrame:
    """Rows of one calendar day."""
    return df.where(_day(df, column) == F.lit(as_date(as_of)))


def equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case and white space matter)."""
    return df.where(F.col(column) == F.lit(value))
