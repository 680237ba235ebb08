"""Alerts on days whose recommendations had not begun to arrive by a deadline.

The stream keeps, per snapshot day, when its first and its latest row arrived. The latest arrival of
all is the clock: once it has passed a day's due time, the day is overdue unless a row of it had come,
even if none ever does. Minimum and maximum don't depend on how rows are split into files and batches,
or on their order, and taking them twice changes nothing, so replays after a restart are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from recoflow.sources.keyed import BUCKET, read_keyed_table, rewrite_buckets, stored_buckets, upsert_keyed_table
from recoflow.streaming.files import file_stream, layout, run

DEADLINE = dt.time(7, 30)


def overdue_snapshots(arrivals: DataFrame, deadline: dt.time | str = DEADLINE) -> DataFrame:
    """Days without a row by their due time, from ``arrivals``: LAST_UPDATE, first_arrived_at, last_arrived_at."""
    at = dt.time.fromisoformat(deadline) if isinstance(deadline, str) else deadline
    due = F.col("LAST_UPDATE").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(at.hour), F.lit(at.minute),
                                                                          F.lit(at.second + at.microsecond / 1e6))
    span = arrivals.agg(F.min("first_arrived_at").alias("start"), F.max("last_arrived_at").alias("now")).where("now IS NOT NULL")
    days = (span.select("now", F.explode(F.sequence(F.to_date("start"), F.to_date("now"))).alias("LAST_UPDATE"))
            .withColumn("due_at", due).where("due_at <= now"))
    return (days.join(arrivals.select("LAST_UPDATE", "first_arrived_at"), "LAST_UPDATE", "left")
            .where("first_arrived_at IS NULL OR first_arrived_at > due_at")
            .select("LAST_UPDATE", "due_at", "first_arrived_at"))


def stream_overdue_snapshots(spark: SparkSession, folder: str, work_dir: str, deadline: dt.time | str = DEADLINE,
                             pattern: str | None = None, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The overdue days after all files so far; each batch also stores an alert for every newly overdue day."""
    paths = layout(work_dir)
    rows = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)

    def combine(stored: DataFrame) -> DataFrame:
        return stored.groupBy("LAST_UPDATE", BUCKET).agg(F.min("first_arrived_at").alias("first_arrived_at"),
                                                         F.max("last_arrived_at").alias("last_arrived_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = batch.groupBy("LAST_UPDATE").agg(F.min("arrived_at").alias("first_arrived_at"),
                                                F.max("arrived_at").alias("last_arrived_at"))
        # A row per calendar day needs no more than one bucket.
        buckets = stored_buckets(session, paths["table"], 1)
        rewrite_buckets(session, seen, paths["table"], ["LAST_UPDATE"], combine, buckets)
        overdue = overdue_snapshots(read_keyed_table(session, paths["table"]), deadline)
        alerts = overdue.select("LAST_UPDATE", "due_at", F.lit(batch_id).cast("long").alias("alert_batch"))
        upsert_keyed_table(session, alerts, paths["table_2"], ["LAST_UPDATE"], [F.col("alert_batch").asc()], buckets=1)

    run(rows.writeStream.foreachBatch(merge), paths["checkpoint"], trigger)
    return overdue_snapshots(read_keyed_table(spark, paths["table"]), deadline)


def overdue_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts raised so far, each day once: LAST_UPDATE, due_at and the batch that raised it."""
    return read_keyed_table(spark, layout(work_dir)["table_2"])


OVERDUE_SNAPSHOTS_SQL = """
WITH s AS (SELECT MIN(arrived_at) AS a, MAX(arrived_at) AS b FROM recommendation_arrivals),
d AS (SELECT CAST(unnest(generate_series(CAST(a AS DATE), CAST(b AS DATE), INTERVAL 1 DAY)) AS DATE) AS LAST_UPDATE, b FROM s),
f AS (SELECT LAST_UPDATE, MIN(arrived_at) AS first_arrived_at FROM recommendation_arrivals GROUP BY 1)
SELECT LAST_UPDATE, LAST_UPDATE + INTERVAL '7 hours 30 minutes' AS due_at, first_arrived_at
FROM d LEFT JOIN f USING (LAST_UPDATE)
WHERE due_at <= b AND (first_arrived_at IS NULL OR first_arrived_at > due_at)
"""
