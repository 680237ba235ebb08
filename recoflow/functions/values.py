"""Helpers for the model score, which may be NULL or NaN."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_number(column: str | Column) -> Column:
    """True when the value is a real number: neither NULL nor NaN."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(column: str | Column) -> Column:
    """The value when it is a number, else NULL, so min/max/avg skip NaN as well as NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(is_number(c), c)


def row_total() -> Column:
    """Count of rows, repeats included (``count(*)``)."""
    return F.count(F.lit(1))
