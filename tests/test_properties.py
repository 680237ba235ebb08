"""Properties of the building blocks on generated inputs, checked against plain Python."""

from __future__ import annotations

import math

from hypothesis import given, settings, strategies as st

from recoflow.operators.checks import duplicate_keys
from recoflow.operators.joins import enrich
from recoflow.operators.ranking import first_per_group, top_k_per_group

ratings = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.1, 0.25, 0.5, 1.0]))
rows = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 3), ratings), max_size=30)


def _rank_key(r):
    rating = r[2]
    return (0, 0.0) if rating is None else (2, 0.0) if math.isnan(rating) else (1, rating)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 4))
def test_first_per_group_is_one_row_per_group(spark, data, partitions):
    df = spark.createDataFrame(data, "g bigint, h bigint, r double").repartition(partitions)
    got = first_per_group(df, ["g"], ["r", "h"]).collect()
    groups = {r[0] for r in data}
    assert sorted((r.g is None, r.g or 0) for r in got) == sorted((g is None, g or 0) for g in groups)
    for g in groups:
        members = [r for r in data if r[0] == g]
        best = min(members, key=lambda r: (_rank_key(r), r[1]))
        chosen = [r for r in got if r.g == g][0]
        assert chosen.h == best[1] and _rank_key((None, None, chosen.r)) == _rank_key(best)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 3))
def test_top_k_keeps_k_rows_or_the_whole_group(spark, data, k):
    df = spark.createDataFrame(data, "g bigint, h bigint, r double")
    got = top_k_per_group(df, ["g"], ["r", "h"], k).collect()
    for g in {r[0] for r in data}:
        size = sum(1 for r in data if r[0] == g)
        positions = sorted(r.pos for r in got if r.g == g)
        assert positions == list(range(1, min(k, size) + 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 4, None]), max_size=20))
def test_duplicate_keys_empty_exactly_when_unique(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r["count"] for r in duplicate_keys(df, ["k"]).collect()}
    expected = {k: keys.count(k) for k in set(keys) if keys.count(k) > 1}
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, None]), max_size=20),
       st.lists(st.sampled_from([1, 2, 5]), max_size=6))
def test_enrich_keeps_facts_and_multiplies_by_dimension_rows(spark, fact_keys, dim_keys):
    fact = spark.createDataFrame([(k,) for k in fact_keys], "k bigint")
    dim = spark.createDataFrame([(k, f"v{k}") for k in dim_keys], "k bigint, v string")
    got = enrich(fact, dim, ["k"], ["v"]).count()
    expected = sum(max(1, dim_keys.count(k)) if k is not None else 1 for k in fact_keys)
    assert got == expected
