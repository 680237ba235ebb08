"""Approximate summaries against exact answers, components against a brute-force search,
segments against planted groups, the sample against its binomial bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from recoflow.functions.values import is_number
from recoflow.plans import approx, graph
from recoflow.sources.tables import read_table, table_path


def _recs(spark, data_dir):
    return read_table(spark, table_path(data_dir, "recommendations"))


def test_approx_distinct_pocs_within_five_percent(spark, sf001):
    recs = _recs(spark, sf001)
    exact = {r.LAST_UPDATE: r.n for r in recs.groupBy("LAST_UPDATE").agg(F.count_distinct("poc_code").alias("n")).collect()}
    for r in approx.approx_distinct_pocs_per_day(recs).collect():
        assert abs(r.approx_pocs - exact[r.LAST_UPDATE]) <= 0.05 * exact[r.LAST_UPDATE]


def test_approx_quantiles_are_values_within_one_percent_rank(spark, sf001):
    recs = _recs(spark, sf001)
    numbers = {}
    for r in recs.where(is_number("rating")).select("model_type", "rating").collect():
        numbers.setdefault(r.model_type, []).append(r.rating)
    for r in approx.approx_rating_quantiles_by_model(recs).collect():
        values = sorted(numbers.get(r.model_type, []))
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not values:
                assert got is None
                continue
            assert got in values
            exact_rank = math.ceil(q * len(values))
            low = sum(1 for v in values if v < got) + 1
            high = sum(1 for v in values if v <= got)
            assert low - 0.01 * len(values) - 1 <= exact_rank <= high + 0.01 * len(values) + 1


def test_approx_top_products_meets_error_bound(spark, sf001):
    recs = _recs(spark, sf001)
    counts = {r.pid: r.n for r in recs.where("pid IS NOT NULL").groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = approx.approx_top_products(recs, 20).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    nth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for r in got:
        assert counts[r.pid] - total / 1000 <= r.est_rows <= counts[r.pid]
    must = {p for p, c in counts.items() if c > nth + total / 1000}
    assert must <= {r.pid for r in got}


def test_sample_size_per_day_within_three_sigma(spark, sf001):
    recs = _recs(spark, sf001)
    per_day = {r.LAST_UPDATE: r.n for r in recs.groupBy("LAST_UPDATE").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = approx.sample_recommendations_per_day(recs, 0.01, 5)
    for r in sample.groupBy("LAST_UPDATE").agg(F.count(F.lit(1)).alias("k")).collect():
        n = per_day[r.LAST_UPDATE]
        assert abs(r.k - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.columns == recs.columns


def _components_by_search(pairs):
    packs = {}
    for h, p in pairs:
        packs.setdefault(p, set()).add(h)
    nodes = {h for h, _ in pairs}
    neighbours = {n: set() for n in nodes}
    for members in packs.values():
        for a in members:
            neighbours[a] |= members
    component = {}
    for start in sorted(nodes):
        if start in component:
            continue
        stack, seen = [start], {start}
        while stack:
            for nxt in neighbours[stack.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        for n in seen:
            component[n] = min(seen)
    return component


def test_brand_pack_components_match_search(spark):
    rows = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (4, "C"), (5, None), (6, "D"), (7, "D"), (8, "E"),
            (7, "E"), (9, "F"), (None, "A"), (1, "a")]
    products = spark.createDataFrame(rows, "HIGH_pid bigint, brand_pack string")
    got = {r.HIGH_pid: (r.component, r.size) for r in graph.brand_pack_components(products).collect()}
    expected = _components_by_search([(h, p) for h, p in rows if h is not None and p is not None])
    expected[5] = 5
    sizes = {c: sum(1 for v in expected.values() if v == c) for c in set(expected.values())}
    assert got == {h: (c, sizes[c]) for h, c in expected.items()}
