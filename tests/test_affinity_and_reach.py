"""Product sets, similar outlets and trailing reach against plain counts of the same rows."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations
from math import prod

import pytest

from recoflow import jobs
from recoflow.plans import affinity, reach
from recoflow.sources.sinks import read_partitioned
from tests import edge_data as E
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rows_of(spark, folder, *columns):
    return spark.read.parquet(f"{folder}/recommendations.parquet").select(*columns).collect()


def test_product_sets_equal_a_full_count(spark, folder):
    baskets = defaultdict(set)
    for poc, day, pid in rows_of(spark, folder, "poc_code", "LAST_UPDATE", "pid"):
        if None not in (poc, pid):
            baskets[poc, day].add(pid)
    share, sizes = 0.01, {}
    frequent = level = {()}
    while level:  # grow every frequent set by one product
        counts = defaultdict(int)
        products = {p for s in level for p in s} if level != {()} else set().union(*baskets.values())
        for basket in baskets.values():
            for one in level:
                if basket.issuperset(one):
                    for p in basket & products:
                        if not one or p > one[-1]:
                            counts[*one, p] += 1
        level = {s for s, n in counts.items() if n / len(baskets) >= share}
        sizes |= {s: counts[s] for s in level}
    expected = {s: n for s, n in sizes.items() if len(s) > 1}
    got = jobs.products_recommended_together(spark, folder, share).collect()
    assert {tuple(r.products): r.baskets for r in got} == expected and len(got) == len(expected) > 0
    for r in got:
        assert r.share == r.baskets / len(baskets)
        assert r.lift == pytest.approx(r.share / prod(sizes[p,] / len(baskets) for p in r.products))


def test_a_set_with_exactly_the_least_share_counts(spark):
    rows = [(i, 1, 0.1, E.T(2024, 1, 1), E.D(2024, 1, 1), None) for i in range(50)]
    recs = E.recommendations(spark, rows)
    more = recs.where("poc_code < 5").selectExpr("* EXCEPT (pid)", "8L AS pid")
    both = affinity.products_recommended_together(recs.unionByName(more), 0.1).collect()
    assert [(r.products, r.baskets, r.lift) for r in both] == [([7, 8], 5, 1.0)]
    assert affinity.products_recommended_together(recs.limit(0)).count() == 0


def test_similar_outlets_are_exact_and_nearly_complete(spark, folder):
    outlets = defaultdict(set)
    for poc, pid in rows_of(spark, folder, "poc_code", "pid"):
        if None not in (poc, pid):
            outlets[poc].add(pid)
    large = {poc: products for poc, products in outlets.items() if len(products) >= 5}
    expected = {(a, b, len(large[a] & large[b]), len(large[a] & large[b]) / len(large[a] | large[b]))
                for a, b in combinations(sorted(large), 2)}
    expected = {pair for pair in expected if pair[3] >= 0.4}
    got = [tuple(r) for r in jobs.similar_outlets(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) <= expected and len(got) >= 0.95 * len(expected) > 0


def test_few_outlets_are_compared_that_are_not_similar(spark):
    # Each outlet has 20 products of its own and 20 that all have: a similarity of 1/3, for which many share a band.
    rows = spark.range(100).selectExpr("id AS poc_code", "explode(concat(sequence(0L, 19L), sequence(100 * id + 100, 100 * id + 119))) AS pid")
    alike = rows.where("poc_code < 3").selectExpr("poc_code + 1000 AS poc_code", "pid")  # copies of three outlets
    outlets = affinity.outlet_products(rows.unionByName(alike), 5)
    pairs = {tuple(r) for r in affinity.likely_pairs(outlets, 0.4).select("poc_a", "poc_b").collect()}
    assert pairs >= {(0, 1000), (1, 1001), (2, 1002)} and len(pairs) < 100  # of 5,253


def test_reach_is_close_for_every_day_and_any_period(spark, folder, workdir):
    days = defaultdict(set)
    for kind, day, poc in rows_of(spark, folder, "type", "LAST_UPDATE", "poc_code"):
        days[kind, day].add(poc)
    reached = lambda kind, first, last: set().union(*[p for (k, d), p in days.items() if k == kind and first <= d <= last])
    got = jobs.trailing_outlet_reach(spark, folder, summary_path=f"{workdir}/sketches").collect()
    first, last = min(d for _, d in days), max(d for _, d in days)
    back = lambda day, n: day - dt.timedelta(n - 1)
    wanted = {(first + dt.timedelta(i), kind) for i in range((last - first).days + 1) for kind in {k for k, _ in days}
              if reached(kind, back(first + dt.timedelta(i), 28), first + dt.timedelta(i))}
    assert {(r.day, r.type) for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        for n, estimate in ((7, r.outlets_7d), (28, r.outlets_28d)):
            assert estimate == pytest.approx(len(reached(r.type, back(r.day, n), r.day) - {None}), rel=0.05, abs=0)
    stored = read_partitioned(spark, f"{workdir}/sketches")
    for r in reach.outlets_reached(stored, "2024-04-03", "2024-05-20").collect():
        assert r.outlets == pytest.approx(len(reached(r.type, dt.date(2024, 4, 3), dt.date(2024, 5, 20)) - {None}), rel=0.05)
