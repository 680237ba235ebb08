"""Changes of visit lists, ratings published again, and alerts on overdue deliveries."""

import datetime as dt
import os

import pyarrow as pa
import pytest

from recoflow import jobs
from recoflow.sources.sinks import read_partitioned
from recoflow.streaming.overdue import overdue_alerts, stream_overdue_snapshots
from tests.conftest import data_root
from tests.stream_files import write_file

DAYS = ("2024-06-28", "2024-06-24")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_turn_one_visit_list_into_the_other(spark, name):
    folder = os.path.join(data_root(), name)
    lists = [{(r.poc_code, r.pid): tuple(r) for r in jobs.outlet_visit_list(spark, folder, day).collect()} for day in DAYS]
    changes = jobs.visit_list_changes(spark, folder, *DAYS).collect()
    result = dict(lists[0])
    for c in changes:
        key = (c.poc_code, c.pid)
        assert (result[key][-2:] if key in result else (None, None)) == (c.old_rating, c.old_quantity)
        assert c.change == {(True, False): "removed", (False, True): "added", (True, True): "changed"}[key in lists[0], key in lists[1]]
        if c.change == "removed":
            del result[key]
        else:
            result[key] = (c.poc_code, c.poc_name, c.zone, c.pid, c.sku_name, c.rating, c.quantity)
    assert result == lists[1] and len({(c.poc_code, c.pid) for c in changes}) == len(changes) > 0
    back = {(c.poc_code, c.pid): c for c in jobs.visit_list_changes(spark, folder, *DAYS[::-1]).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {k: (swapped[c.change], c.rating, c.old_rating) for k, c in back.items()} == {
        (c.poc_code, c.pid): (c.change, c.old_rating, c.rating) for c in changes}
    assert jobs.visit_list_changes(spark, folder, DAYS[0], DAYS[0]).count() == 0


def test_only_affected_days_are_published_again(spark, workdir):
    at = lambda hour, day=2: dt.datetime(2024, 3, day, hour)
    one, two = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [(1, 10, 0.5, at(1), one, at(8)), (1, 11, 0.2, at(1), one, at(20)),      # changed by a late row
            (2, 10, 0.5, at(1), one, at(10)), (None, 10, 0.5, at(1), one, at(11)),  # in time to the minute; too late
            (1, 10, 0.5, at(1), two, at(8)), (1, 12, 0.9, at(1), two, at(23))]      # a late row that changes nothing
    spark.createDataFrame(rows, "poc_code long, HIGH_pid long, rating double, recommendation_ts timestamp_ntz, LAST_UPDATE date, "
                          "arrived_at timestamp_ntz").write.parquet(f"{workdir}/recommendation_arrivals.parquet")
    spark.createDataFrame([(one, at(9)), (one, at(10)), (one, None), (two, at(9))], "LAST_UPDATE date, published_at timestamp_ntz"
                          ).write.parquet(f"{workdir}/publications.parquet")
    stored = f"{workdir}/stored"
    spark.createDataFrame([(9, 9, 9.0, at(9), d) for d in (one, two)], "poc_code long, HIGH_pid long, rating double, "
                          "recommendation_ts timestamp_ntz, LAST_UPDATE date").write.partitionBy("LAST_UPDATE").parquet(stored)
    changes = jobs.republish_min_ratings(spark, workdir, output_path=stored).collect()
    assert {(c.poc_code, c.change, c.old_HIGH_pid, c.HIGH_pid) for c in changes} == {(1, "changed", 10, 11), (None, "added", None, 10)}
    now = {(r.LAST_UPDATE, r.poc_code, r.HIGH_pid) for r in read_partitioned(spark, stored).collect()}
    assert now == {(one, 1, 11), (one, 2, 10), (one, None, 10), (two, 9, 9)}


def test_overdue_days_do_not_depend_on_the_order_of_deliveries(spark, workdir):
    schema = pa.schema([("LAST_UPDATE", pa.date32()), ("arrived_at", pa.timestamp("us"))])
    day, at = lambda d: dt.date(2024, 3, d), lambda d, h, m=0: dt.datetime(2024, 3, d, h, m)
    rows = [(day(1), at(1, 7, 30)), (day(2), at(2, 7, 31)), (day(4), at(3, 5)), (day(1), at(5, 9)), (day(9), at(6, 7))]
    expected = {(day(2), at(2, 7, 30), at(2, 7, 31)), (day(3), at(3, 7, 30), None), (day(5), at(5, 7, 30), None)}
    for name, order in (("a", rows), ("b", rows[::-1])):
        for i, row in enumerate(order):
            write_file(f"{workdir}/{name}", f"{i}.parquet", [row, row], schema)
            if i % 2 == 0:  # stops and restarts in between
                found = stream_overdue_snapshots(spark, f"{workdir}/{name}", f"{workdir}/{name}-work")
        assert {tuple(r) for r in found.collect()} == expected and found.count() == 3
        alerted = [r.LAST_UPDATE for r in overdue_alerts(spark, f"{workdir}/{name}-work").collect()]
        assert len(alerted) == len(set(alerted)) and {d for d, *_ in expected} <= set(alerted)
    assert stream_overdue_snapshots(spark, f"{workdir}/a", f"{workdir}/late-work", deadline="09:30").count() == 2
