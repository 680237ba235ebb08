"""Streaming jobs fed one file at a time, restarted from their checkpoint between files; the
final tables must equal the batch jobs over all files, with no row counted twice."""

from __future__ import annotations

import os
import subprocess
import sys
import time

from pyspark.sql import functions as F

from recoflow import jobs
from recoflow.plans import core, quality
from recoflow.sources.incremental import (load_new_recommendation_files, processed_files,
                                          read_curated_recommendations)
from recoflow.streaming import jobs as streams
from recoflow.streaming.files import MOST_OPEN_FILES, OPEN_FILES, file_stream, run
from tests.conftest import same_rows
from tests.stream_files import RECOMMENDATION_ARROW, SLIM_ARROW, rec, write_file

PATTERN = "recs-*.parquet"
NAN = float("nan")

# Three deliveries. The third re-sends a row of day 1 (late and an exact repeat), brings a
# lower rating for an outlet-day already published, a NULL key and a NaN rating.
DELIVERIES = [
    [rec(1, 10, 0.5, 1), rec(1, 11, 0.4, 1, hour=6), rec(2, 10, 0.9, 1), rec(2, 12, None, 1)],
    [rec(1, 10, 0.3, 2), rec(3, 13, NAN, 2, model="M1"), rec(3, 13, 0.8, 2, hour=7)],
    [rec(1, 11, 0.4, 1, hour=6), rec(2, 14, 0.1, 1, hour=9), rec(None, 10, 0.2, 2), rec(4, None, 0.6, 3)],
]


def _all_rows(spark, folder):
    return spark.read.option("pathGlobFilter", PATTERN).parquet(folder)


def _deliver_and_run(spark, workdir, job, **kwargs):
    folder = os.path.join(workdir, "in")
    work = os.path.join(workdir, "work")
    result = None
    for i, rows in enumerate(DELIVERIES):
        write_file(folder, f"recs-{i}.parquet", rows, RECOMMENDATION_ARROW)
        result = job(spark, folder, work, pattern=PATTERN, **kwargs)
    return folder, work, result


def test_min_rating_stream_equals_batch(spark, workdir):
    folder, _, result = _deliver_and_run(spark, workdir, streams.stream_min_rating_per_poc)
    expected = core.min_rating_per_poc(_all_rows(spark, folder))
    assert same_rows(result.collect(), expected.collect())
    assert {r.HIGH_pid for r in result.where("poc_code = 2").collect()} == {12}


def test_freshness_stream_counts_late_rows_once(spark, workdir):
    folder, work, result = _deliver_and_run(spark, workdir, streams.stream_recommendation_freshness)
    expected = (_all_rows(spark, folder).groupBy("LAST_UPDATE")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("poc_code").alias("distinct_pocs")))
    assert same_rows(result.collect(), expected.collect())
    again = streams.stream_recommendation_freshness(spark, folder, work, pattern=PATTERN)
    assert same_rows(again.collect(), expected.collect())


def test_hourly_volume_stream_equals_batch(spark, workdir):
    folder, _, result = _deliver_and_run(spark, workdir, streams.stream_hourly_scoring_volume)
    got = {(r.hour_start.day, r.hour_start.hour, r.model_label): (r.rows, r.rated_rows) for r in result.collect()}
    assert got[(1, 6, "m1")] == (2, 2)
    assert got[(2, 7, "m1")] == (1, 1)
    assert got[(2, 5, "m1")] == (3, 2)
    assert sum(v[0] for v in got.values()) == _all_rows(spark, folder).count()


def test_dedup_stream_drops_late_repeats(spark, workdir):
    folder, _, result = _deliver_and_run(spark, workdir, streams.stream_dedup_recommendations)
    expected = quality.dedup_recommendations(_all_rows(spark, folder))
    assert result.count() == expected.count() == _all_rows(spark, folder).count() - 1
    assert same_rows(result.collect(), expected.collect())


def test_late_rows_are_reported_with_their_batches(spark, workdir):
    _, _, result = _deliver_and_run(spark, workdir, streams.stream_late_rows)
    late = sorted((r.poc_code or -1, r.HIGH_pid, r.published_batch, r.arrival_batch) for r in result.collect())
    # Day 1 was published when the second delivery brought rows of day 2; the third brings two more
    # rows of day 1. No earlier delivery went beyond day 2.
    assert late == [(1, 11, 1, 2), (2, 14, 1, 2)]


def test_deliveries_may_begin_with_an_empty_file(spark, workdir):
    folder = os.path.join(workdir, "in")
    for i, rows in enumerate([[], [rec(1, 10, 0.5, 2)], [rec(2, 11, 0.4, 1)]]):
        os.utime(write_file(folder, f"recs-{i}.parquet", rows, RECOMMENDATION_ARROW), (i, i))
    late = streams.stream_late_rows(spark, folder, os.path.join(workdir, "late"), PATTERN)
    assert [(r.poc_code, r.published_batch, r.arrival_batch) for r in late.collect()] == [(2, 1, 2)]
    for i, n in enumerate([0, 2]):
        slim = [(7, "s", "b", "c", 1, True, None)] * n
        os.utime(write_file(folder, f"slim-{i}.parquet", slim, SLIM_ARROW), (i, i))
    repeated = streams.stream_duplicate_products(spark, folder, os.path.join(workdir, "slim"), "slim-*.parquet",
                                                 max_files_per_trigger=1)
    assert [tuple(r) for r in repeated.collect()] == [(7, 2)]


def test_quarantine_stream_splits_every_row_once(spark, workdir):
    folder, work, quarantined = _deliver_and_run(spark, workdir, streams.stream_recommendation_quarantine)
    expected = quality.recommendation_quarantine(_all_rows(spark, folder))
    assert same_rows(quarantined.collect(), expected.collect())
    curated = streams.curated_recommendations(spark, work)
    assert curated.count() + quarantined.count() == _all_rows(spark, folder).count()
    assert {r.reason for r in quarantined.collect()} == {"null_rating", "nan_rating", "null_poc_code", "null_HIGH_pid"}


def test_recent_stream_equals_batch(spark, workdir):
    import datetime as dt
    dim = spark.createDataFrame([(10, "CZA"), (11, "CZA"), (11, "NAB")], "HIGH_pid bigint, business string")
    as_of = dt.date(2024, 3, 3)
    folder, _, result = _deliver_and_run(spark, workdir, streams.stream_recent_recommendations,
                                         hpid_info=dim, as_of=as_of, days=1)
    expected = core.recent_recommendations(_all_rows(spark, folder), dim, as_of, 1)
    assert same_rows(result.collect(), expected.collect())


def test_incremental_load_loads_each_file_once(spark, workdir):
    folder = os.path.join(workdir, "in")
    table, checkpoint = os.path.join(workdir, "table"), os.path.join(workdir, "ckpt")
    for i, rows in enumerate(DELIVERIES):
        write_file(folder, f"recs-{i}.parquet", rows, RECOMMENDATION_ARROW)
        load_new_recommendation_files(spark, folder, table, checkpoint, PATTERN)
    load_new_recommendation_files(spark, folder, table, checkpoint, PATTERN)
    loaded = read_curated_recommendations(spark, table)
    assert same_rows(loaded.collect(), _all_rows(spark, folder).collect())
    assert processed_files(spark, checkpoint).count() == len(DELIVERIES)


def test_duplicate_products_stream_alerts_once(spark, workdir):
    import datetime as dt
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "work")
    t = dt.datetime(2024, 3, 1)
    files = [[(1, "a", "b", "c", 1, True, t), (2, "a", "b", "c", 1, True, t)],
             [(1, "a", "b", "c", 1, True, t), (None, "a", "b", "c", 1, True, t)],
             [(1, "a", "b", "c", 1, False, t), (None, None, "b", "c", 1, True, t)]]
    for i, rows in enumerate(files):
        write_file(folder, f"slim-{i}.parquet", rows, SLIM_ARROW)
        result = streams.stream_duplicate_products(spark, folder, work, pattern="slim-*.parquet")
    assert sorted((r.pid or 0, r["count"]) for r in result.collect()) == [(0, 2), (1, 3)]
    alerts = sorted((r.pid or 0, r.alert_batch) for r in streams.duplicate_product_alerts(spark, work).collect())
    assert alerts == [(0, 2), (1, 1)]


def test_old_files_are_loaded_and_a_folder_table_streams(spark, workdir):
    folder = os.path.join(workdir, "recommendations.parquet")
    for i, rows in enumerate(DELIVERIES):
        write_file(folder, f"part-{i}.parquet", rows, RECOMMENDATION_ARROW)
    month_ago = time.time() - 30 * 86400
    os.utime(os.path.join(folder, "part-1.parquet"), (month_ago, month_ago))
    loaded = jobs.recommendations_incremental_load(spark, workdir, os.path.join(workdir, "work"))
    assert loaded.count() == sum(map(len, DELIVERIES))
    write_file(folder, "late.parquet", DELIVERIES[0], RECOMMENDATION_ARROW)
    os.utime(os.path.join(folder, "late.parquet"), (0, 0))
    loaded = jobs.recommendations_incremental_load(spark, workdir, os.path.join(workdir, "work"))
    assert loaded.count() == sum(map(len, DELIVERIES)) + len(DELIVERIES[0])


def test_partitions_are_written_without_sorting_a_task(spark, workdir):
    write_file(f"{workdir}/in", "a.parquet", [rec(1, 2, 0.5, 3)], RECOMMENDATION_ARROW)
    before, seen = spark.conf.get(OPEN_FILES, "0"), []
    run(file_stream(spark, f"{workdir}/in").writeStream.foreachBatch(lambda batch, _: seen.append(spark.conf.get(OPEN_FILES))),
        f"{workdir}/checkpoint")
    assert seen == [MOST_OPEN_FILES] and spark.conf.get(OPEN_FILES, "0") == before != MOST_OPEN_FILES


SMALL_HEAP = """
import sys
from pyspark.sql import SparkSession
from recoflow.streaming.files import file_stream, run
work = sys.argv[1]
spark = (SparkSession.builder.master("local[4]").config("spark.driver.memory", "600m").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", work + "/warehouse").getOrCreate())
spark.range(0, 1000, 1, 4).selectExpr("id", "id % 250 AS day").write.parquet(work + "/in")
run(file_stream(spark, work + "/in").writeStream.format("parquet").partitionBy("day").option("path", work + "/out"),
    work + "/checkpoint")
assert spark.read.parquet(work + "/out").distinct().count() == 1000
"""


def test_many_partitions_are_written_with_a_small_heap(workdir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # A process of its own, because a session's heap is fixed once it has started.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYTHONPATH": root}
    ended = subprocess.run([sys.executable, "-c", SMALL_HEAP, workdir], env=env, capture_output=True, text=True, timeout=300)
    assert ended.returncode == 0, ended.stderr[-2000:]
