"""Publishing: partition overwrite, CSV export, keyed upserts and the outlet history table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F, types as T

from recoflow import jobs
from recoflow.plans import core
from recoflow.sources.keyed import read_keyed_table, upsert_keyed_table
from recoflow.sources.sinks import export_violations, overwrite_partitions, read_partitioned, read_violations
from tests.conftest import same_rows

SCHEMA = T.StructType([T.StructField("i", T.LongType()), T.StructField("d", T.DateType()),
                       T.StructField("b", T.StringType())])


def _rows(spark, rows):
    return spark.createDataFrame(rows, "d date, b string, i bigint").select("i", "d", "b")


def test_partition_overwrite_sequence(spark, workdir):
    path = os.path.join(workdir, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    overwrite_partitions(_rows(spark, [(d1, "A", 1), (d2, None, 2), (d2, "", 3), (d2, "A", 4)]), path, ["d", "b"])
    leaves = {(p, q) for p in os.listdir(path) if p.startswith("d=") for q in os.listdir(os.path.join(path, p))
              if q.startswith("b=")}
    assert len(leaves) == 3
    table = read_partitioned(spark, path, SCHEMA)
    assert sorted(r.i for r in table.where(F.col("b").isNull()).collect()) == [2, 3]
    overwrite_partitions(_rows(spark, [(d2, "B", 2), (d2, "A", 5)]), path, ["d", "b"])
    assert sorted(r.i for r in read_partitioned(spark, path, SCHEMA).collect()) == [1, 2, 2, 3, 5]
    overwrite_partitions(_rows(spark, [(d1, "A", 1)]).where("false"), path, ["d", "b"])
    assert sorted(r.i for r in read_partitioned(spark, path, SCHEMA).collect()) == [1, 2, 2, 3, 5]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_min_rating_publish_and_rerun_is_stable(spark, sf001, workdir):
    path = os.path.join(workdir, "min_rating")
    first = jobs.min_rating_per_poc(spark, sf001, since=dt.date(2024, 6, 1), output_path=path).collect()
    again = jobs.min_rating_per_poc(spark, sf001, since=dt.date(2024, 6, 1), output_path=path).collect()
    assert same_rows(first, again)
    days = {r.LAST_UPDATE for r in first}
    assert len(first) > 0 and min(days) >= dt.date(2024, 6, 1)


def test_csv_export_round_trip_keeps_order_and_text(spark, workdir):
    path = os.path.join(workdir, "csv")
    # Made-up text with separators, quotes, a line break and padding.
    rows = [(1, 'a,b', ' padded '), (2, 'say "hi"', 'line\nbreak'), (3, None, 'x')]
    df = spark.createDataFrame(rows, "k bigint, s string, t string").orderBy("k")
    export_violations(df, path)
    back = read_violations(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [(1, 'a,b', ' padded '), (2, 'say "hi"', 'line\nbreak'), (3, None, 'x')]
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "k,s,t"


def test_daily_checks_store_alerts_and_exports(spark, sf001, workdir):
    alerts, exports = os.path.join(workdir, "alerts"), os.path.join(workdir, "exports")
    day = dt.date(2024, 6, 30)
    failing = jobs.run_data_quality_checks(spark, sf001, alerts, exports, as_of=day)
    assert set(failing) >= {"duplicate_products", "brand_pack_conflicts"}
    stored = jobs.read_alerts(spark, alerts).collect()
    assert {r.check_name for r in stored} == set(failing)
    dup_rows = core.duplicate_products(spark.read.parquet(os.path.join(sf001, "product_slim.parquet"))).count()
    exported = read_violations(spark, os.path.join(exports, day.isoformat(), "duplicate_products"),
                               T.StructType([T.StructField("pid", T.LongType()), T.StructField("count", T.LongType())]))
    assert exported.count() == dup_rows
    jobs.run_data_quality_checks(spark, sf001, alerts, exports, as_of=day)
    assert jobs.read_alerts(spark, alerts).count() == len(stored)


def test_keyed_upsert_newest_wins_and_is_idempotent(spark, workdir):
    path = os.path.join(workdir, "keyed")
    order = [F.col("v").desc()]
    upsert_keyed_table(spark, spark.createDataFrame([(1, 5), (2, 1), (3, 3)], "k bigint, v bigint"), path, ["k"], order)
    upsert_keyed_table(spark, spark.createDataFrame([(1, 4), (2, 9), (4, 0)], "k bigint, v bigint"), path, ["k"], order)
    upsert_keyed_table(spark, spark.createDataFrame([(2, 9)], "k bigint, v bigint"), path, ["k"], order)
    got = sorted(tuple(r) for r in read_keyed_table(spark, path).collect())
    assert got == [(1, 5), (2, 9), (3, 3), (4, 0)]


def test_pocs_current_upsert_matches_batch(spark, sf001, workdir):
    path = os.path.join(workdir, "pocs_current")
    published = jobs.pocs_current(spark, sf001, output_path=path)
    batch = jobs.pocs_current(spark, sf001)
    assert published.count() == batch.count() == batch.select("poc_code").distinct().count()
    assert published.exceptAll(batch).count() == 0


def test_freshness_backfill_stores_one_alert_per_stale_day(spark, workdir):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tests.stream_files import RECOMMENDATION_ARROW, rec
    data_dir = os.path.join(workdir, "data")
    os.makedirs(data_dir)
    rows = [rec(1, 10, 0.5, 1), rec(2, 10, 0.5, 3), rec(1, 11, 0.5, 6)]
    columns = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, RECOMMENDATION_ARROW)],
                                 schema=RECOMMENDATION_ARROW)
    pq.write_table(table, os.path.join(data_dir, "recommendations.parquet"))
    alerts = os.path.join(workdir, "alerts")
    assert jobs.run_freshness_backfill(spark, data_dir, alerts) == 3
    stored = sorted(r.check_date.day for r in jobs.read_alerts(spark, alerts).collect())
    assert stored == [2, 4, 5]
    assert jobs.run_freshness_backfill(spark, data_dir, alerts, dt.date(2024, 3, 1), dt.date(2024, 3, 8)) == 5
    assert jobs.read_alerts(spark, alerts).count() == 5


def _files_per_partition(path: str) -> dict[str, int]:
    return {d: sum(1 for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
            for d in os.listdir(path) if "=" in d}


def test_keyed_rewrite_writes_one_file_per_bucket_with_and_without_adaptive(spark, workdir):
    rows = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v")).repartition(8)
    for adaptive in ("true", "false"):
        path = os.path.join(workdir, f"keyed-{adaptive}")
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            upsert_keyed_table(spark, rows, path, ["k"], [F.col("v").desc()], buckets=16)
            upsert_keyed_table(spark, rows.where("k < 500"), path, ["k"], [F.col("v").desc()], buckets=16)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        counts = _files_per_partition(path)
        assert len(counts) == 16 and set(counts.values()) == {1}
        assert read_keyed_table(spark, path).count() == 2000


def test_keyed_table_whose_first_update_is_empty_reads_by_schema(spark, workdir):
    path = os.path.join(workdir, "keyed-empty")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    upsert_keyed_table(spark, spark.createDataFrame([], schema), path, ["k"], [F.col("v").desc()])
    assert read_keyed_table(spark, path, schema).count() == 0
    upsert_keyed_table(spark, spark.createDataFrame([(1, 2)], schema), path, ["k"], [F.col("v").desc()])
    assert [tuple(r) for r in read_keyed_table(spark, path, schema).collect()] == [(1, 2)]


def test_an_update_stopped_midway_is_finished_by_the_next(spark, workdir):
    path = os.path.join(workdir, "table")
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    upsert_keyed_table(spark, rows, path, ["k"], [F.col("v").desc()], buckets=4)
    # As if the job had been stopped after the old partition was deleted: its rows are only pending.
    bucket = spark.read.parquet(path).where("key_bucket = 2")
    bucket.write.parquet(os.path.join(path, "_pending-stopped"))
    os.rename(os.path.join(path, "key_bucket=2"), os.path.join(workdir, "lost"))
    newer = spark.createDataFrame([(7, 2)], "k long, v int")
    upsert_keyed_table(spark, newer, path, ["k"], [F.col("v").desc()], buckets=9)  # the table keeps its 4
    stored = {r.k: r.v for r in read_keyed_table(spark, path).collect()}
    assert stored == {k: 2 if k == 7 else 1 for k in range(200)} and read_keyed_table(spark, path).count() == 200
