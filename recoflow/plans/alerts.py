"""Reports over the stored alerts of the daily checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def alert_history(alerts: DataFrame) -> DataFrame:
    """Every alert with the first and last day of the run of days on which its check kept failing.

    A run is a stretch of consecutive calendar days with at least one alert of the check.
    """
    days = alerts.select("check_name", "check_date").distinct()
    order = Window.partitionBy("check_name").orderBy("check_date")
    # Days in a row keep the same distance to their number within the check.
    runs = days.withColumn("_run", F.date_sub("check_date", F.row_number().over(order)))
    run = Window.partitionBy("check_name", "_run")
    spans = runs.select("check_name", "check_date", F.min("check_date").over(run).alias("failing_since"),
                        F.max("check_date").over(run).alias("failing_until"))
    return alerts.join(spans, ["check_name", "check_date"]).select(
        "check_name", "check_date", "observed", "message", "failing_since", "failing_until")


ALERT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT check_name, check_date FROM alerts),
r AS (SELECT *, check_date - CAST(row_number() OVER (PARTITION BY check_name ORDER BY check_date) AS INTEGER) AS run FROM d),
s AS (SELECT check_name, check_date, MIN(check_date) OVER (PARTITION BY check_name, run) AS failing_since,
             MAX(check_date) OVER (PARTITION BY check_name, run) AS failing_until FROM r)
SELECT check_name, check_date, observed, message, failing_since, failing_until
FROM alerts JOIN s USING (check_name, check_date)
"""
