"""Data-quality checks. Each returns a lazy DataFrame; an empty violation set means a pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from recoflow.functions.alerts import alert_message
from recoflow.functions.dates import as_date
from recoflow.operators.filters import on_day
from recoflow.operators.joins import rows_for_keys

ALERT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("check_date", T.DateType()),
    T.StructField("observed", T.LongType()),
    T.StructField("message", T.StringType()),
])
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key, NULL a key of its own (partial counts are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row holding the exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(name or f"distinct_{column}"))


def freshness(df: DataFrame, date_column: str, entity_column: str, as_of: dt.date | str,
              entity_name: str = "distinct_entities") -> DataFrame:
    """Exactly one row for the day ``as_of``: rows that day, distinct entities, staleness.

    Both metrics come from one ungrouped aggregate over one filtered scan.
    """
    day = as_date(as_of)
    return (on_day(df, date_column, day)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.col(entity_column)).alias(entity_name))
            .select(F.lit(day).alias("check_date"), "row_count", entity_name,
                    (F.col("row_count") == 0).alias("is_stale")))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Each key occurring more than once, with its row count; NULL is a key."""
    return group_count(df, keys, name).where(F.col(name) > 1)


def dependency_violations(df: DataFrame, determinant: Sequence[str], dependent: Sequence[str],
                          scope: Column | None = None) -> DataFrame:
    """All rows of ``df`` whose determinant maps to several dependent values.

    The rule "determinant -> dependent" is tested on the rows in ``scope``; NULL counts as a
    dependent value (the values are wrapped in a struct, which is never NULL). The offending
    determinants are then joined back to the whole of ``df``, so rows outside the scope are
    reported too, and NULL determinants never are.
    """
    scoped = df.where(scope) if scope is not None else df
    offenders = (scoped.groupBy(*determinant)
                 .agg(F.count_distinct(F.struct(*dependent)).alias("_values"))
                 .where(F.col("_values") > 1))
    return rows_for_keys(df, offenders, determinant)


def alert(metrics: DataFrame, check_name: str, fails: Column, observed: Column,
          as_of: dt.date | str) -> DataFrame:
    """Zero or one alert row from a one-row metrics frame: one row when ``fails`` is true."""
    day = F.lit(as_date(as_of))
    name = F.lit(check_name)
    obs = observed.cast("long")
    return (metrics.where(fails)
            .select(name.alias("check_name"), day.alias("check_date"), obs.alias("observed"),
                    alert_message(name, day, obs).alias("message")))


def alert_when_rows(violations: DataFrame, check_name: str, as_of: dt.date | str) -> DataFrame:
    """An alert when the violation set is non-empty; observed is its number of rows."""
    counted = row_count(violations, "_rows")
    return alert(counted, check_name, F.col("_rows") > 0, F.col("_rows"), as_of)


def alert_when_stale(freshness_row: DataFrame, check_name: str, as_of: dt.date | str) -> DataFrame:
    """An alert when a freshness row is stale; observed is 0."""
    return alert(freshness_row, check_name, F.col("is_stale"), F.lit(0), as_of)
