"""Phrase mining against a plain count of all word sequences; the texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from recoflow.llm import phrases
from recoflow.llm.phrases import best_phrases, build_trie, mine_phrases

SCHEMA = "lang string, text string, n long, phrase string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def every_phrase(rows, min_count, most):
    """(lang, rank, phrase, a, l, r, n, score) by brute force."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    candidates = {k: a for k, a in f.items() if a >= min_count and len(k[1]) > 1}
    inner = {(lang, p[i:j]) for (lang, p), a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) and candidates[lang, p[i:j]] <= a}
    rows = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in inner:
            parts = lambda k: (f[lang, p[:k]], f[lang, p[k:]])
            score, k = min((1000 * a * n[lang] // (parts(k)[0] * parts(k)[1]), k) for k in range(1, len(p)))
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *parts(k)))
    return {(lang, rank, p.decode(), -a, l, r, n[lang], -s) for lang, found in rows.items()
            for rank, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)}


def texts():
    chance = random.Random(5)
    words = ["New", "york", "CITY", "é", " ", "\x1c", "i", "in", "İn", "a-b", "x" * 400]
    joins = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "?!"]
    rows = [(chance.choice(["en", "fr", None, "und"]), "".join(chance.choice(words[:chance.choice([4, 11])]) + chance.choice(joins)
             for _ in range(chance.randrange(60)))) for _ in range(120)]
    return rows + [rows[0]] * 5 + [("en", None), ("en", ""), ("de", "rare words"), ("en", "new york " * 3000)]


@pytest.mark.parametrize("trie_bytes", [1 << 20, 4_000])
def test_phrases_equal_a_full_count(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(phrases, "TRIE_BYTES", trie_bytes)  # the small one is soon full
    monkeypatch.setattr(phrases, "TEXT_BYTES", 5_000)
    rows = texts()
    docs = spark.createDataFrame([(*row, 1, "kept") for row in rows], SCHEMA).repartition(3)
    got = best_phrases(mine_phrases(docs, min_count=25), 40)
    assert {tuple(r) for r in got.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()} == every_phrase(rows, 25, 40)


def test_texts_are_read_once_a_length_however_many_phrases(spark, monkeypatch):
    reads = []
    monkeypatch.setattr(phrases, "TRIE_BYTES", 500)
    for name in ("count_longer", "count_spelled"):
        count = getattr(phrases, name)
        monkeypatch.setattr(phrases, name, lambda *args, count=count: reads.append(1) or count(*args))
    docs = spark.createDataFrame([(*row, 1, "") for row in texts()], SCHEMA)
    assert mine_phrases(docs, min_count=25).count() > 0
    assert len(reads) == phrases.MAX_WORDS - 1


def test_no_frequent_words_give_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three", 1, "")], SCHEMA)
    assert mine_phrases(docs).count() == 0 and mine_phrases(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_stay_exact(spark):
    assert spark.sql(f"SELECT {phrases.SCORE_SQL} FROM VALUES (3000000000L, 90000000000000L, 3000000001L, 5000000000L) "
                     "AS t(f, n, l, r)").first()[0] == 1000 * 3000000000 * 90000000000000 // (3000000001 * 5000000000)


def test_trie_finds_its_phrases_and_no_others():
    chance = random.Random(2)
    rows = sorted({(chance.choice("ab"), b" ".join(b"%d" % chance.randrange(40) for _ in range(2))) for _ in range(400)})
    trie = build_trie([(*row, True, False) for row in rows])
    known = {row: number for number, row in enumerate(rows)}
    words = [b"%d" % chance.randrange(45) for _ in range(3000)]
    for lang in "abc":
        expected = [known.get((lang, b" ".join(words[i:i + 2])), -1) for i in range(len(words))]
        assert phrases.phrases_at(trie, lang, words).tolist() == expected
