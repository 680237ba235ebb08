"""The jobs' semantic rules on hand-sized inputs (ties, NULL and NaN ratings, bounds,
multiplying dimensions, NULL keys, scope of the conflict check)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recoflow import jobs, steps
from recoflow.functions.supplemental import REPEATED_KEYS
from recoflow.plans import business, core, quality
from recoflow.sources.keyed import read_keyed_table
from recoflow.sources.tables import RECOMMENDATION_SCHEMA
from tests import edge_data as E

SINCE = dt.date(2024, 1, 10)
AS_OF = dt.date(2024, 1, 30)


def test_min_rating_ties_nulls_and_cutoff(spark):
    got = core.min_rating_per_poc(E.recommendations(spark), SINCE).select("poc_code", "HIGH_pid").collect()
    assert sorted(got, key=lambda r: (r[0] is not None, r[0] or 0)) == [(None, None), (1, 10), (2, 12)]


def test_min_rating_nan_ranks_above_numbers_and_null_below(spark):
    rows = [(1, 1, float("nan"), E.T(2024, 1, 30), E.D(2024, 1, 30), None),
            (1, 2, 0.9, E.T(2024, 1, 30), E.D(2024, 1, 30), None),
            (2, 1, float("nan"), E.T(2024, 1, 30), E.D(2024, 1, 30), None),
            (3, 5, None, E.T(2024, 1, 30), E.D(2024, 1, 30), None),
            (3, 4, 0.0, E.T(2024, 1, 30), E.D(2024, 1, 30), None)]
    got = {r.poc_code: r.HIGH_pid for r in core.min_rating_per_poc(E.recommendations(spark, rows), SINCE).collect()}
    assert got == {1: 2, 2: 1, 3: 5}


def test_min_rating_repeats_change_nothing(spark):
    recs = E.recommendations(spark)
    once = core.min_rating_per_poc(recs, SINCE).collect()
    twice = core.min_rating_per_poc(recs.unionAll(recs), SINCE).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_recent_recommendations_bound_multiplication_and_unmatched(spark):
    got = core.recent_recommendations(E.recommendations(spark), E.hpid_info(spark), AS_OF, 14) \
        .select("HIGH_pid", "business").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(10, "CZA"), (11, "CZA"), (11, "OTHER"), (99, None), (None, None)], key=str)


def test_freshness_fresh_and_stale_day(spark):
    fresh = core.recommendation_freshness(E.recommendations(spark), AS_OF).collect()
    assert [tuple(r) for r in fresh] == [(AS_OF, 3, 1, False)]
    stale = core.recommendation_freshness(E.recommendations(spark), dt.date(2024, 1, 31)).collect()
    assert [tuple(r) for r in stale] == [(dt.date(2024, 1, 31), 0, 0, True)]


def test_freshness_reads_iso_text_and_timestamp_days(spark):
    text = spark.createDataFrame([(1, " 2024-01-30 "), (2, "2024-01-30T23:59:00"), (3, "2024-1-30"), (4, "junk")],
                                 "poc_code bigint, LAST_UPDATE string")
    assert core.recommendation_freshness(text, AS_OF).first().row_count == 2
    stamps = spark.createDataFrame([(1, E.T(2024, 1, 30, 23, 59)), (2, E.T(2024, 1, 31, 0, 0))],
                                   "poc_code bigint, LAST_UPDATE timestamp_ntz")
    assert core.recommendation_freshness(stamps, AS_OF).first().row_count == 1


def test_duplicate_products_counts_null_as_a_key(spark):
    got = {r.pid: r["count"] for r in core.duplicate_products(E.product_slim(spark)).collect()}
    assert got == {2: 3, None: 2}


def test_brand_pack_conflicts_scope_nulls_and_order(spark):
    got = [r.SKU_ID for r in core.brand_pack_conflicts(E.products(spark), "CZA").collect()]
    assert got == [4, 3, 1, 2, 5]


def test_brand_pack_business_is_exact_text(spark):
    padded = E.products(spark).withColumn("business", F.concat("business", F.lit(" ")))
    assert core.brand_pack_conflicts(padded, "CZA").count() == 0


def test_alerts_fire_only_for_failing_checks(spark):
    recs, slim, products = E.recommendations(spark), E.product_slim(spark), E.products(spark)
    alerts = {r.check_name: r.observed for r in core.data_quality_alerts(recs, slim, products, AS_OF).collect()}
    assert alerts == {"duplicate_products": 2, "brand_pack_conflicts": 5}
    stale_day = dt.date(2024, 2, 1)
    names = {r.check_name for r in core.data_quality_alerts(recs, slim, products, stale_day).collect()}
    assert "recommendation_freshness" in names
    clean = core.data_quality_alerts(recs, slim.where("pid = 1"), products.where("SKU_ID > 7"), AS_OF)
    assert clean.count() == 0


def test_stale_day_streaks_on_hand_built_loads(spark):
    from recoflow.plans import quality
    day = dt.date(2024, 3, 1)

    def d(n: int) -> dt.date:
        return day + dt.timedelta(days=n)

    recs = spark.createDataFrame([(d(0),), (d(1),), (d(4),), (None,), (d(4),)], "LAST_UPDATE date")
    # product list loaded at the very end of day 2 and at midnight of day 5 only
    slim = spark.createDataFrame([(dt.datetime(2024, 3, 3, 23, 59, 59),), (dt.datetime(2024, 3, 6, 0, 0),),
                                  (None,)], "loaded_at timestamp_ntz")
    pocs = spark.createDataFrame([], "updated_at timestamp_ntz")
    got = sorted(tuple(r) for r in quality.stale_day_streaks(recs, slim, pocs, d(0), d(5)).collect())
    expected = []
    for name, loads in (("recommendation_freshness", {0, 1, 4}), ("product_slim_freshness", {2, 5}),
                        ("pocs_freshness", set())):
        run = []
        for n in range(6):
            if n not in loads:
                run.append(n)
            if run and (n in loads or n == 5):
                expected.append((name, d(run[0]), d(run[-1]), len(run)))
                run = []
    assert got == sorted(expected)


def test_steps_with_a_run_day_accept_an_empty_table(spark, workdir):
    E.recommendations(spark).limit(0).write.parquet(f"{workdir}/recommendations.parquet")
    assert steps.recommendations_on_day(spark, workdir).count() == 0
    assert steps.recommendations_in_lookback(spark, workdir).count() == 0
    stale = steps.freshness_check(spark, workdir).collect()
    assert [tuple(r)[1:] for r in stale] == [(0, 0, True)] and stale[0].check_date == jobs.today(spark)


def test_json_text_with_a_repeated_key_is_an_object(spark):
    setting = spark.conf.get(REPEATED_KEYS, None)
    rows = E.recommendations(spark).limit(1).withColumn("supplemental", F.lit('{"reason":"a","rank":1,"rank":2}'))
    parsed = business.supplemental_parsed(rows).first()
    assert (parsed.valid_json, parsed.reason, parsed.rec_rank) == (True, "a", 2)
    assert spark.conf.get(REPEATED_KEYS, None) == setting


def test_slim_products_without_an_id_stay_aside_over_several_loads(spark, workdir):
    schema = "pid long, sku_name string, brand string, container string, volume_ml long, is_active boolean, loaded_at timestamp_ntz"
    for load, names in enumerate([["x", "x", "y"], ["z"]]):
        rows = [(None, name, None, "can", 1, True, E.T(2024, 1, 1 + load)) for name in names] + [(1, "p", "b", "can", 1, True, E.T(2024, 1, 1))]
        folder = f"{workdir}/{load}"
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/product_slim.parquet")
        jobs.product_slim_current(spark, folder, output_path=f"{workdir}/current")
    aside = read_keyed_table(spark, f"{workdir}/current_null_pid")
    assert sorted(r.sku_name for r in aside.collect()) == ["x", "y", "z"]


def test_copies_are_found_with_few_rows_in_each_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    number, zero = F.col("id"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.lit(-0.0))
    made = {"poc_code": number % 400, "rating": zero, "LAST_UPDATE": F.lit(E.D(2024, 1, 30))}
    rows = spark.range(1, 1202).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                         for f in RECOMMENDATION_SCHEMA.fields])
    rows.write.parquet(str(tmp_path / "recs"))
    recs = spark.read.parquet(str(tmp_path / "recs"))
    once = quality.dedup_recommendations(recs)
    assert once.count() == 400
    assert max(r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()) <= 50
    copies = quality.recommendation_exact_duplicates(recs).groupBy("copies").count().collect()
    assert sorted(map(tuple, copies)) == [(3, 399), (4, 1)]
