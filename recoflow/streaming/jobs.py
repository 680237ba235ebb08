"""Streaming versions of the recommendation jobs.

Every function takes the folder the files arrive in, a file-name pattern and a working
folder (checkpoints and output tables live there; keep it on shared storage), runs the
stream, and returns the resulting table as a DataFrame. Rerunning with the same working
folder continues from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from recoflow.functions.labels import normalise_label
from recoflow.functions.values import is_number, row_total
from recoflow.operators.filters import lookback, since as since_filter
from recoflow.operators.ranking import first_per_group
from recoflow.plans import core
from recoflow.plans.outlets import latest_poc_order
from recoflow.plans.quality import quarantine_reason
from recoflow.sources.keyed import holds_table, path_exists, read_keyed_table, upsert_keyed_table
from recoflow.sources.sinks import overwrite_partitions
from recoflow.sources.tables import POCS_COLUMNS, RECOMMENDATION_COLUMNS, RECOMMENDATION_SCHEMA
from recoflow.streaming.files import file_stream, layout, run

BATCH = "_batch"
# Tables with a row per outlet, product or hour: a batch touches most buckets, so a few large ones do.
MASTER_BUCKETS = 8


def _latest_batch_wins(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("long"))


def stream_recommendation_freshness(spark: SparkSession, folder: str, work_dir: str,
                                    pattern: str | None = None, trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows and distinct outlets per update day.

    The (day, outlet) table is partitioned by day, so a batch rewrites only its days. The stream
    keeps rows per (day, outlet) in its state (distinct counts are not streamable, but this pair table is) and upserts each micro-batch's updated pairs into a keyed table;
    a replayed batch carries the same totals, so the upsert is idempotent. The per-day report
    is a small aggregate over that table, and late rows simply update their own day.
    """
    paths = layout(work_dir)
    pairs = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
             .where(F.col("LAST_UPDATE").isNotNull())
             .groupBy("LAST_UPDATE", "poc_code").agg(row_total().alias("n")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed_table(batch.sparkSession, _latest_batch_wins(batch, batch_id), paths["table"],
                           ["LAST_UPDATE", "poc_code"], [F.col(BATCH).desc()], partition_by="LAST_UPDATE")

    run(pairs.writeStream.outputMode("update").foreachBatch(merge), paths["checkpoint"], trigger)
    return (read_keyed_table(spark, paths["table"]).groupBy("LAST_UPDATE")
            .agg(F.sum("n").alias("rows"), F.count("poc_code").alias("distinct_pocs")))


def stream_hourly_scoring_volume(spark: SparkSession, folder: str, work_dir: str,
                                 pattern: str | None = None, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and rated rows per scoring hour and normalised model label, late rows included.

    No watermark: a row is never dropped for arriving late; its hour's counts are updated
    and upserted. The state holds one small row per (hour, label).
    """
    paths = layout(work_dir)
    # Without a detour through a time zone, in which some hours do not exist.
    hour = F.expr("recommendation_ts - make_dt_interval(0, 0, minute(recommendation_ts), "
                  "extract(SECOND FROM recommendation_ts))")
    counts = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
              .groupBy(hour.alias("hour_start"), normalise_label("model_type").alias("model_label"))
              .agg(row_total().alias("rows"), F.count(F.when(is_number("rating"), 1)).alias("rated_rows")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed_table(batch.sparkSession, _latest_batch_wins(batch, batch_id), paths["table"],
                           ["hour_start", "model_label"], [F.col(BATCH).desc()], MASTER_BUCKETS)

    run(counts.writeStream.outputMode("update").foreachBatch(merge), paths["checkpoint"], trigger)
    return read_keyed_table(spark, paths["table"]).select("hour_start", "model_label", "rows", "rated_rows")


def stream_min_rating_per_poc(spark: SparkSession, folder: str, work_dir: str,
                              since: dt.date | str = core.DEFAULT_SINCE, pattern: str | None = None,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The minimum-rating table kept current: each micro-batch's winners are upserted by
    (poc_code, LAST_UPDATE), where the lower-rated row (same order as the batch job) wins.
    The table is partitioned by LAST_UPDATE, so a batch rewrites only the days it carries.
    Taking a minimum twice changes nothing, so replays are harmless; late rows update their day.
    """
    paths = layout(work_dir)
    rows = since_filter(file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger),
                        "LAST_UPDATE", since).select(*core.MIN_RATING_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = first_per_group(batch, ["poc_code", "LAST_UPDATE"], core.MIN_RATING_ORDER)
        upsert_keyed_table(batch.sparkSession, winners, paths["table"], ["poc_code", "LAST_UPDATE"],
                           core.MIN_RATING_ORDER, partition_by="LAST_UPDATE")

    run(rows.writeStream.foreachBatch(merge), paths["checkpoint"], trigger)
    return read_keyed_table(spark, paths["table"]).select(*core.MIN_RATING_COLUMNS)


def stream_pocs_current(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current outlet master kept up to date: versions are upserted by poc_code and a
    version older than the stored one never replaces it."""
    paths = layout(work_dir)
    rows = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
            .where(F.col("poc_code").isNotNull()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed_table(batch.sparkSession, batch.select(*POCS_COLUMNS), paths["table"], ["poc_code"],
                           latest_poc_order(), MASTER_BUCKETS)

    run(rows.writeStream.foreachBatch(merge), paths["checkpoint"], trigger)
    return read_keyed_table(spark, paths["table"]).select(*POCS_COLUMNS)


def stream_recent_recommendations(spark: SparkSession, folder: str, work_dir: str, hpid_info: DataFrame,
                                  as_of: dt.date | str, days: int = core.DEFAULT_DAYS,
                                  pattern: str | None = None, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Recent recommendations enriched with business as files arrive (stream-static join),
    appended by Spark's exactly-once file sink partitioned by CREATED_DATE and business."""
    paths = layout(work_dir)
    dim = hpid_info.where(F.col("HIGH_pid").isNotNull()).select("HIGH_pid", "business")
    rows = lookback(file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger),
                    "CREATED_DATE", as_of, days)
    enriched = rows.join(dim, "HIGH_pid", "left").select(*RECOMMENDATION_COLUMNS, "business")
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .partitionBy("CREATED_DATE", "business").option("path", paths["table"]))
    run(writer, paths["checkpoint"], trigger)
    schema = enriched.select(*[c for c in RECOMMENDATION_COLUMNS if c != "CREATED_DATE"],
                             "CREATED_DATE", "business").schema
    return spark.read.schema(schema).parquet(paths["table"]).select(*RECOMMENDATION_COLUMNS, "business")


def stream_dedup_recommendations(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Only the first copy of each distinct row is appended, however late a repeat arrives.

    The deduplication state holds every distinct row seen, on disk. The rating is compared through a copy where -0.0 equals 0.0, as in the
    batch job, and the first copy's value is kept.
    """
    paths = layout(work_dir)
    rows = file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    keyed = rows.withColumn("_rating_key", F.when(F.col("rating") == 0, F.lit(0.0)).otherwise(F.col("rating")))
    key_columns = [c for c in RECOMMENDATION_COLUMNS if c != "rating"] + ["_rating_key"]
    firsts = keyed.dropDuplicates(key_columns).select(*RECOMMENDATION_COLUMNS)
    writer = (firsts.writeStream.format("parquet").outputMode("append")
              .partitionBy("LAST_UPDATE").option("path", paths["table"]))
    run(writer, paths["checkpoint"], trigger)
    return spark.read.schema(_partitioned_last(["LAST_UPDATE"])).parquet(paths["table"]).select(*RECOMMENDATION_COLUMNS)


def _partitioned_last(by: list[str]):
    fields = [f for f in RECOMMENDATION_SCHEMA.fields if f.name not in by]
    fields += [RECOMMENDATION_SCHEMA[name] for name in by]
    return RECOMMENDATION_SCHEMA.__class__(fields)


def stream_duplicate_products(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count per pid (NULL a value); the pids seen two or more times.

    Each micro-batch first records an alert for every pid whose count reaches two in that
    batch (kept once per pid, the earliest batch wins), then upserts the counts; a replayed
    batch writes the same alert and the same counts again.
    """
    paths = layout(work_dir)
    counts = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
              .groupBy("pid").agg(row_total().alias("count")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            if holds_table(session, paths["table"]):
                stored = read_keyed_table(session, paths["table"]).select(
                    F.col("pid").alias("_pid"), F.col("count").alias("_before"))
                joined = batch.join(stored, batch.pid.eqNullSafe(stored._pid), "left")
            else:
                joined = batch.withColumn("_before", F.lit(None).cast("long"))
            reached = (joined.where((F.col("count") >= 2) & (F.coalesce(F.col("_before"), F.lit(0)) < 2))
                       .select("pid", "count", F.lit(batch_id).cast("long").alias("alert_batch")))
            upsert_keyed_table(session, reached, paths["table_2"], ["pid"], [F.col("alert_batch").asc()],
                               MASTER_BUCKETS)
            upsert_keyed_table(session, _latest_batch_wins(batch, batch_id), paths["table"], ["pid"],
                               [F.col(BATCH).desc()], MASTER_BUCKETS)
        finally:
            batch.unpersist()

    run(counts.writeStream.outputMode("update").foreachBatch(merge), paths["checkpoint"], trigger)
    return read_keyed_table(spark, paths["table"]).where(F.col("count") >= 2).select("pid", "count")


def duplicate_product_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts recorded by :func:`stream_duplicate_products`: pid, count then, batch."""
    schema = T.StructType([T.StructField("pid", T.LongType()), T.StructField("count", T.LongType()),
                           T.StructField("alert_batch", T.LongType())])
    path = layout(work_dir)["table_2"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_keyed_table(spark, path, schema)


def stream_recommendation_quarantine(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                                     trigger: dict | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Usable rows appended to a curated table by LAST_UPDATE, quarantined rows with their
    reason to a separate table; two exactly-once file sinks with their own checkpoints."""
    paths = layout(work_dir)
    tagged = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
              .select(*RECOMMENDATION_COLUMNS, quarantine_reason().alias("reason")))
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    run(usable.writeStream.format("parquet").partitionBy("LAST_UPDATE").option("path", paths["table"]),
        paths["checkpoint"], trigger)
    run(quarantined.writeStream.format("parquet").partitionBy("LAST_UPDATE").option("path", paths["table_2"]),
        paths["checkpoint_2"], trigger)
    schema = quarantined.select(*[c for c in RECOMMENDATION_COLUMNS if c != "LAST_UPDATE"], "reason",
                                "LAST_UPDATE").schema
    return spark.read.schema(schema).parquet(paths["table_2"]).select(*RECOMMENDATION_COLUMNS, "reason")


def curated_recommendations(spark: SparkSession, work_dir: str) -> DataFrame:
    """The usable rows written by :func:`stream_recommendation_quarantine`."""
    return spark.read.schema(_partitioned_last(["LAST_UPDATE"])).parquet(layout(work_dir)["table"]) \
        .select(*RECOMMENDATION_COLUMNS)


def stream_late_rows(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                     trigger: dict | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Rows arriving after their update day was already published.

    Every file is a micro-batch of its own, so what is late doesn't depend on how many wait. A day
    counts as published once a micro-batch has brought rows of a later day, so a day split over two
    deliveries has no late rows. A row of a published day is reported with the batch it arrived in
    and the batch that published its day. Late rows are written to a table partitioned by arrival
    batch with dynamic overwrite, and each latest day is stored with the first batch that reached
    it, so replays change nothing.
    """
    paths = layout(work_dir)
    rows = (file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
            .where(F.col("LAST_UPDATE").isNotNull()).select(*RECOMMENDATION_COLUMNS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if holds_table(session, paths["state_table"]):  # not before a file with rows has arrived
            reached = (read_keyed_table(session, paths["state_table"])
                       .where(F.col("published_batch") < batch_id).withColumnRenamed("LAST_UPDATE", "later_day"))
            # Both sides hold one row per calendar day at most.
            published = (batch.select("LAST_UPDATE").distinct()
                         .join(reached, F.col("later_day") > F.col("LAST_UPDATE"))
                         .groupBy("LAST_UPDATE").agg(F.min("published_batch").alias("published_batch")))
            late = (batch.join(published, "LAST_UPDATE")
                    .select(*RECOMMENDATION_COLUMNS, "published_batch",
                            F.lit(batch_id).cast("long").alias("arrival_batch")))
            overwrite_partitions(late, paths["table"], ["arrival_batch"])
        latest = (batch.agg(F.max("LAST_UPDATE").alias("LAST_UPDATE")).where("LAST_UPDATE IS NOT NULL")
                  .withColumn("published_batch", F.lit(batch_id).cast("long")))
        upsert_keyed_table(session, latest, paths["state_table"], ["LAST_UPDATE"], [F.col("published_batch").asc()])

    run(rows.writeStream.foreachBatch(merge), paths["checkpoint"], trigger)
    schema = T.StructType(list(RECOMMENDATION_SCHEMA.fields) + [T.StructField("published_batch", T.LongType()),
                                                                T.StructField("arrival_batch", T.LongType())])
    if not path_exists(spark, paths["table"]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths["table"])


STREAM_RECOMMENDATION_FRESHNESS_SQL = """
SELECT LAST_UPDATE, COUNT(*) AS "rows", COUNT(DISTINCT poc_code) AS distinct_pocs
FROM recommendations WHERE LAST_UPDATE IS NOT NULL GROUP BY LAST_UPDATE
"""

STREAM_HOURLY_SCORING_VOLUME_SQL = """
SELECT date_trunc('hour', recommendation_ts) AS hour_start,
       lower(regexp_replace(model_type, '^\\s+|\\s+$', '', 'g')) AS model_label,
       COUNT(*) AS "rows", COUNT(CASE WHEN NOT isnan(rating) THEN 1 END) AS rated_rows
FROM recommendations GROUP BY 1, 2
"""
