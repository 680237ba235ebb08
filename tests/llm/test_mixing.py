"""Source mixes; the documents are made up for the tests."""

import random
from itertools import product

import pandas as pd
import pytest

from recoflow.llm import mixing
from recoflow.llm.mixing import fit_budget, knapsack, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "kept", 1) for i, t, s in rows], SCHEMA).repartition(3)


def test_knapsack_comes_as_near_as_any_choice():
    chance = random.Random(1)
    for _ in range(400):
        sizes = chance.sample(range(12), chance.randrange(1, 5))
        counts, budget = [chance.randrange(4) for _ in sizes], chance.randrange(30)
        words = lambda taken: sum(s * t for s, t in zip(sizes, taken))
        taken = knapsack(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert abs(budget - words(taken)) == min(abs(budget - words(t)) for t in product(*[range(c + 1) for c in counts]))


@pytest.mark.parametrize("budget", [0, 7, 12_345, 400_000, 10**9])
def test_large_budgets_are_met_exactly(budget):
    sizes = [0, 1, 3, 50, 777, 20_000]
    counts = [9, 40, 100, 300, 200, 30]
    taken = fit_budget(sizes, counts, budget)
    assert all(0 <= t <= c for t, c in zip(taken, counts))
    assert sum(s * t for s, t in zip(sizes, taken)) == min(budget, sum(s * c for s, c in zip(sizes, counts)))


def expected_targets(sizes):
    """Shares by weight, dealt again until no source is above twice its size."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total >= 2 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 2.0 * sizes[s] if full else left * weights[s] / total
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def test_mix_meets_its_targets(spark):
    chance = random.Random(4)
    rows = [(i, "word " * chance.choice([0, 3, 3, 3, chance.randrange(300)]), chance.choice(["hot"] * 6 + ["b", "a", "Z", "é", None, ""]))
            for i in range(900)] + [(5, None, "hot"), (5, None, "hot"), (None, "x y", "a"), (7, "long " * 50_000, "b"), (8, None, "empty")]
    docs = documents(spark, rows)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = expected_targets(sizes)
    for source, size in sizes.items():
        part = [r for r in mixed if r.source == source]
        assert {r.source_size for r in part} == {size} and part[0].target == pytest.approx(targets[source])
        largest_miss = 25_000 if source == "b" else 1  # one document there is half of the source
        assert abs(sum(r.size * r.copies for r in part) - part[0].target) <= largest_miss
        assert all(0 <= r.copies <= 2 for r in part)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, mixed))


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, []).limit(0)).count() == 0
    assert [r.target for r in mix_sources(documents(spark, [(1, None, "a"), (2, " ", None)])).collect()] == [0.0, 0.0]
    assert mixing.word_count.func(pd.Series(["a\x1cb \x0b c d", None])).tolist() == [2, 0]
