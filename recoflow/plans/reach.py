"""How many outlets recommendations reach over trailing periods, from stored daily sketches.

A day's sketch of one recommendation type summarises which outlets got it. Sketches of several days
merge without counting an outlet twice, so any period is answered from one small row per day and
type, and the recommendations are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from recoflow.functions.dates import as_date

SKETCH_BITS = 14                # a standard error of 0.8 %
PERIODS = (7, 28)


def daily_outlet_sketches(recs: DataFrame) -> DataFrame:
    """One row per update day and type with a sketch of its outlets."""
    return (recs.where(F.col("LAST_UPDATE").isNotNull()).groupBy("LAST_UPDATE", "type")
            .agg(F.hll_sketch_agg("poc_code", SKETCH_BITS).alias("outlets")))


def _estimate(sketches: str | Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("long")


def outlets_reached(sketches: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Estimated outlets per type over the days from ``start`` to ``end``, both included."""
    days = F.col("LAST_UPDATE").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return sketches.where(days).groupBy("type").agg(_estimate("outlets").alias("outlets"))


def trailing_outlet_reach(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated outlets per calendar day and type over the trailing ``periods``, in days."""
    last = sketches.agg(F.max("LAST_UPDATE")).first()[0]
    until = F.least(F.date_add("LAST_UPDATE", max(periods) - 1), F.lit(last).cast("date"))
    # Each sketch goes to the days whose longest period holds it.
    spread = sketches.where("LAST_UPDATE IS NOT NULL").withColumn("day", F.explode(F.sequence("LAST_UPDATE", until)))
    age = F.date_diff("day", "LAST_UPDATE")
    return spread.groupBy("day", "type").agg(*[
        _estimate(F.when(age < days, F.col("outlets"))).alias(f"outlets_{days}d") for days in periods])
