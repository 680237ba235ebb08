"""Rules of text, run days, links and alerts with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F, types as T

from recoflow import jobs
from recoflow.functions.dates import to_day
from recoflow.functions.supplemental import parse_supplemental
from recoflow.plans.alerts import alert_history
from recoflow.plans.graph import brand_pack_components


def test_only_complete_json_objects_count(spark):
    texts = ['{"reason":"a"}', '{"reason":"a"} xyz', '{"reason":"a"}{"reason":"b"}', '[1]', "", None, '{"reason":',
             ' {"reason": 5, "rank": 2} ', '{"a":1}],[{"b":2}', '{"a":1},"w":{"b":2}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, supplemental string")
    valid = {r.i for r in rows.select("i", parse_supplemental()["valid_json"].alias("v")).where("v").collect()}
    assert valid == {0, 7}


def test_days_in_text(spark):
    texts = ["2024-03-05", "\t2024-03-05 ", "2024-03-05T10:11:12.5Z", "2024-03-05 10:11", "2024-03-05 garbage",
             "2024-03-05Tuesday", "2024-02-30", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    days = {r.i: r.d for r in rows.select("i", to_day("t", T.StringType()).alias("d")).collect()}
    assert days == {i: dt.date(2024, 3, 5) if i < 4 else None for i in range(9)}


def test_a_long_chain_of_groups_is_one_family(spark):
    links = [(i, f"p{j}") for i in range(1000) for j in (i, i + 1)]
    products = spark.createDataFrame([*links, (5000, None), (None, "p1")], "HIGH_pid long, brand_pack string")
    families = brand_pack_components(products).collect()
    assert {(r.component, r["size"]) for r in families} == {(0, 1000), (5000, 1)} and len(families) == 1001


def test_alerts_know_how_long_their_check_kept_failing(spark):
    day = lambda d: dt.date(2024, 3, d)
    alerts = spark.createDataFrame(
        [("a", day(1), 1, "m"), ("a", day(2), 1, "m"), ("a", day(2), 1, "m"), ("a", day(4), 2, "m"), ("b", day(3), 1, None)],
        "check_name string, check_date date, observed long, message string")
    got = sorted((r.check_name, r.check_date.day, r.failing_since.day, r.failing_until.day)
                 for r in alert_history(alerts).collect())
    assert got == [("a", 1, 1, 2), ("a", 2, 1, 2), ("a", 2, 1, 2), ("a", 4, 4, 4), ("b", 3, 3, 3)]


def test_the_daily_run_notices_that_no_data_arrived(spark, odd_dir, workdir):
    assert "recommendation_freshness" in jobs.run_data_quality_checks(
        spark, odd_dir, f"{workdir}/alerts", f"{workdir}/exports")
    stored = jobs.read_alerts(spark, f"{workdir}/alerts").where("check_name = 'recommendation_freshness'")
    assert stored.select(F.col("check_date") == F.current_date()).first()[0]


def test_the_daily_run_reports_every_job(spark, odd_dir, workdir):
    as_of = dt.date(2024, 6, 30)
    report = {r.job: r for r in jobs.daily_run(spark, odd_dir, as_of, work_dir=workdir).collect()}
    assert len(report) == 5 and {r.run_date for r in report.values()} == {as_of}
    assert report["min_rating_per_poc"]["rows"] == jobs.min_rating_per_poc(spark, odd_dir).count()
    assert report["duplicate_products"].alert == (jobs.duplicate_products(spark, odd_dir).count() > 0)
    assert not report["recent_recommendations"].alert
    late = {r.job: r for r in jobs.daily_run(spark, odd_dir).collect()}  # today: nothing has arrived
    assert late["recommendation_freshness"].alert and late["recent_recommendations"]["rows"] == 0
