"""Physical plan properties that matter at scale: top-1 before the shuffle, one scan for the
freshness metrics, filters and column pruning reaching the Parquet scan, no Python UDFs."""

from __future__ import annotations

import datetime as dt

from recoflow import jobs, steps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_min_rating_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.min_rating_per_poc(spark, sf001, since=dt.date(2024, 5, 1)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "LAST_UPDATE" in plan.split("DataFilters:")[1].split("]")[0]


def test_freshness_is_one_scan(spark, sf001):
    plan = _plan(jobs.recommendation_freshness(spark, sf001, as_of=dt.date(2024, 6, 30)))
    assert plan.count("FileScan") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(steps.recommendation_row_count(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<>" in scan
    plan = _plan(jobs.min_rating_per_poc(spark, sf001))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("supplemental", "group_description", "model_type"):
        assert unused not in read


def test_dimension_join_is_broadcast(spark, sf001):
    plan = _plan(jobs.recent_recommendations(spark, sf001, as_of=dt.date(2024, 6, 30)))
    assert "BroadcastHashJoin" in plan


def test_no_python_udfs_in_batch_plans(spark, sf001):
    for query in (jobs.supplemental_parsed, jobs.campaign_reach, jobs.column_null_profile,
                  jobs.model_label_variants, jobs.poc_recommendation_churn, jobs.zone_segment_rollup):
        plan = _plan(query(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
