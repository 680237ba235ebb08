"""Accuracy of the learned parts on labels that they never saw, and secrets and windows by brute force."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoflow.llm import queries, quality_rules, url_filter
from recoflow.llm.decontamination import mark_contaminated
from recoflow.llm.language_id import SEGMENT, CrossParser
from recoflow.llm.packing import END_OF_DOCUMENT, pack_documents
from recoflow.llm.secret_scan import find_secrets
from recoflow.llm.text import word_numbers
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def ranked_right(scores, truth):
    """Share of (good, bad) pairs in which the good one scores higher."""
    good, bad = ([s for s, t in zip(scores, truth) if t == label] for label in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_quality_scores_rank_unseen_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and ranked_right([r.score for r in rows], [r.quality for r in rows]) > 0.95
    assert sum(r.predicted == r.quality for r in rows) > 0.9 * len(rows)


def test_rules_classifier_ranks_unseen_documents(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = quality_rules.fit_classifier(quality_rules.labelled_sample(docs, labels.where(~unseen), quality_rules.SAMPLE_PER_LABEL))
    rows = quality_rules.apply_quality_rules(docs, model).join(labels.where(unseen), "doc_id").collect()
    assert len(rows) > 50 and ranked_right([r.probability for r in rows], [r.quality for r in rows]) > 0.93


def test_languages_of_unseen_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 100


def test_url_models_agree_with_rules_on_unseen_addresses(spark):
    pages = spark.read.parquet(os.path.join(data_root(), "sf0.1", "pages.parquet")).select("url")
    unseen = F.pmod(F.xxhash64(F.concat("host", "path")), F.lit(url_filter.FOLDS)) == 0
    rows = url_filter.filter_urls(pages, queries.URL_RULES).where(F.col("rule").isNotNull() & unseen).collect()
    assert len(rows) > 20 and ranked_right([r.score for r in rows], [int(r.verdict == "allow") for r in rows]) > 0.9


PATTERNS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def test_fixed_secret_patterns_equal_a_plain_search(spark):
    chance = random.Random(6)  # invented credentials
    parts = ["password", "Token", "api_key", ":", "= ", '"', "'", "AKIA", "Q7" * 9, "0af" * 7, "deadbeef", "short", "é🙂", " ", "\n", "=="]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(40))) for _ in range(400)] + [None, "", "token=abcdef " * 3000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] * 2, "doc_id long, text string, source string")
    for row in find_secrets(docs.repartition(5)).collect():
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
                          for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least)
        assert [(s.start, s.end, s.kind) for s in row.secrets if s.kind != "owned"] == [(a, b, kind) for a, _, b, kind in expected]


def test_a_token_is_found_however_late_its_digit_comes(spark):
    token = "Zy" * 150 + "7"  # an invented credential
    found = find_secrets(spark.createDataFrame([(1, f"see {token}.", "s")], "doc_id long, text string, source string")).first()
    assert [(s.start, s.end, s.kind) for s in found.secrets] == [(4, 305, "owned")]


def test_contaminated_words_equal_a_plain_search(spark):
    chance = random.Random(7)
    line = lambda n: [chance.choice("abcdé") + chance.choice("12") for _ in range(n)]
    items = [(f"i{k}", line(chance.choice([3, 13, 14, 40]))) for k in range(12)] + [("i0b", []), ("same", ["a1"] * 15)]
    docs = []
    for _ in range(150):
        words = line(chance.randrange(80))
        if chance.random() < 0.7:
            item, at = chance.choice(items)[1], chance.randrange(len(words) + 1)
            words[at:at] = item[chance.randrange(4):]
        docs.append(words)
    table = spark.createDataFrame([(i, " - ".join(w).upper()) for i, w in enumerate(docs)] + [(999, None)], "doc_id long, text string")
    marked = {r.doc_id: r for r in mark_contaminated(table.union(table.where("doc_id < 9")), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items], "item_id string, text string")).collect()}
    lower = lambda words: ["".join(c.lower() if c.isascii() else c for c in w.upper()) for w in words]
    for i, words in enumerate(map(lower, docs)):
        hit, found = set(), set()
        for item, target in items:
            target = ["".join(w) for w in target]
            size = min(13, len(target))
            windows = {tuple(target[k:k + size]) for k in range(len(target) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        assert (marked[i].n_words, marked[i].n_hit, sorted(marked[i]["items"])) == (len(words), len(hit), sorted(found)), i


def phrase_count(text, example):
    """Each phrase is the longest string from its start on that the example holds."""
    count, phrase = 1, ""
    for character in text:
        phrase += character
        if phrase not in example:
            count, phrase = count + 1, character if character in example else ""
    return count


def test_phrase_counts_equal_plain_parsing():
    chance = random.Random(7)
    examples = {lang: "".join(chance.choices(letters, k=400)) for lang, letters in
                {"one": "aaabcd ", "two": "abbbce ", "three": "xyzéü "}.items()}
    texts = ["", "a", "?", *["".join(chance.choices("abcdexyzéü ?", k=chance.randrange(1, 1_500))) for _ in range(40)]]
    expected = [[sum(phrase_count(text[at:at + SEGMENT], examples[lang]) for at in range(0, max(1, len(text)), SEGMENT))
                 * np.log2(400) / max(1, len(text)) for lang in sorted(examples)] for text in texts]
    assert np.allclose(CrossParser(examples).phrases(texts), expected)


def test_rule_counts_equal_plain_counting():
    chance = random.Random(8)
    for _ in range(500):
        text = "".join(chance.choices(["a", "b ", "é", "中 ", "\n", "# ", "\t", "a b a b ", "\x0b", "\u00a0", "&|"],
                                      k=chance.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))
        numbers, _ = word_numbers(text.encode().split())
        assert quality_rules.rule_counts(text.encode(), numbers) == expected, repr(text)


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "Straße 中文 🙂", *[" ".join(f"word{i * j % 991}" for j in range(i * 97)) for i in range(40)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT] for text in texts]
    pieces = pack_documents(docs).collect()
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], dtype="<u4")
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[p.doc_id])) == (p.length, p.ids_crc32, p.doc_tokens)
    assert sum(p.length for p in pieces) == sum(map(len, ids)) and len(pieces) > len(texts)
