"""Lexical search against scoring every document for every query; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from recoflow.llm import lexical_search
from recoflow.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs, queries, most=10):
    bags = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    total, found = sum(sum(bag.values()) for _, bag in bags), set()
    held = Counter(term for _, bag in bags for term in bag)
    for query, text in queries:
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                        * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            scores += [(-score, doc)] if score > 0 else []
        found |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("block,scored", [(100_000, 2_000), (9, 30)])
def test_results_equal_scoring_everything(spark, monkeypatch, block, scored):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "SCORED_ROWS", scored)
    chance = random.Random(8)
    words = ["The", "cat", "día", "x9", "owl's", "中文", "sea_side", "q"]
    line = lambda most: " ".join(chance.choice(words) for _ in range(chance.randrange(most)))
    docs = [(i - 40, line(30)) for i in range(300)] + [(i, "The cat, the OWL") for i in range(1000, 1060)]
    docs += [(2000, None), (2001, ""), (2002, "cat " * 20_000 + "q")]
    queries = [("a", "the owl"), ("b", "nowhere"), ("c", None), ("d", "cat cat día"), ("e", "x9 q sea"), ("f", "中文 s side")]
    table = spark.createDataFrame([(*row, 0, "kept") for row in docs], "doc_id long, text string, n long, bag string").repartition(4)
    items = spark.createDataFrame([(*row, 1) for row in queries], "item_id string, text string, rank int")
    assert {tuple(r) for r in search(table, items).collect()} == every_score(docs, queries)


def test_odd_queries_and_documents(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("a", "blue"), (None, "fox")], "item_id string, text string")
    found = {(r.query_id, r.rank): r.id for r in search(docs, items).collect()}
    assert found == {("a", 1): 2, ("a", 2): 1, ("a", 3): 1, ("a", 4): None, (None, 1): 1, (None, 2): 1, (None, 3): None}
    assert search(docs, items.limit(0)).count() == 0 and search(docs.limit(0), items).count() == 0
