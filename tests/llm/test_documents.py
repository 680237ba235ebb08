"""Corpus operators on small tables built here; all texts, ids and credentials are made up for the tests."""

import os
import random
import re

import pytest
import xxhash

from recoflow.llm import language_id, simhash
from recoflow.llm.decontamination import mark_contaminated
from recoflow.llm.language_id import CrossParser, identify_languages, labelled_examples
from recoflow.llm.packing import END_OF_DOCUMENT, WordTokens, pack_documents
from recoflow.llm.quality_classifier import document_statistics, fit_quality_model, isotonic
from recoflow.llm.quality_rules import apply_quality_rules, fit_classifier
from recoflow.llm.repeated_spans import kept_bytes, mark_repeated_spans
from recoflow.llm.secret_scan import find_secrets, mask_secrets
from recoflow.llm.simhash import allocate_thresholds, drop_near_duplicates, near_duplicate_groups
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, secrets string"
PASSAGE = " ".join(f"benchword{i}" for i in range(20))


def table(spark, *texts, ids=None, sources=None):
    n = range(len(texts))
    return spark.createDataFrame(
        [(ids[i] if ids else i, texts[i], sources[i] if sources else "s", "extra") for i in n], SCHEMA).repartition(3)


def by_id(df, column):
    return {r.doc_id: r[column] for r in df.select("doc_id", column).collect()}


def test_contamination_needs_a_whole_window(spark):
    items = spark.createDataFrame([("a", PASSAGE), ("b", "short Item here"), ("c", None), (None, PASSAGE)],
                                  "item_id string, text string")
    words = PASSAGE.split()
    docs = table(spark, f"x y, {PASSAGE.upper()}! z", " ".join(words[:12]), " ".join(["p"] * 30 + words[3:16]),
                 "A SHORT item, here", None, "", f"{PASSAGE} q {PASSAGE}")
    marked = mark_contaminated(docs, items)
    assert by_id(marked, "n_hit") == {0: 20, 1: 0, 2: 13, 3: 3, 4: 0, 5: 0, 6: 40}
    assert by_id(marked, "items")[3] == ["b"] and by_id(marked, "items")[6] == ["a"]
    assert by_id(marked, "contaminated") == {0: True, 1: False, 2: True, 3: True, 4: False, 5: False, 6: True}
    assert mark_contaminated(docs, items.limit(0)).where("contaminated OR n_hit > 0").count() == 0
    assert mark_contaminated(docs.limit(0), items).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_keep_one_row_per_group(spark):
    long = " ".join(f"w{i * i % 997}" for i in range(400))
    docs = table(spark, long, long + " tail", "quite another text with words of its own", None, "", long,
                 ids=[5, 3, 7, 9, 8, 5])
    grouped = near_duplicate_groups(docs)
    assert by_id(grouped, "component") == {5: 3, 3: 3, 7: 7, 9: 8, 8: 8}
    assert grouped.count() == 6 and by_id(grouped, "fingerprint")[9] == 0
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [3, 7, 8]
    without_ids = table(spark, long, "other words that say other things", ids=[None, None])
    assert drop_near_duplicates(without_ids.union(without_ids)).count() == 2
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common_share", [1, 20, 1000])  # no, some and all fingerprints are common
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, common_share):
    monkeypatch.setattr(simhash, "COMMON_SHARE", common_share)
    chance = random.Random(5)
    texts = [None, "", " \n", "one", "one two three", *["the same text in many documents"] * 20]
    for _ in range(12):
        words = [f"w{chance.randrange(500)}" for _ in range(300)]
        texts += [" ".join(words[:n] + ["x"] * (n < 300) + words[n:]) for n in (300, 10, 150, 290)]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    while True:
        linked = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if linked == component:
            break
        component = linked
    grouped = near_duplicate_groups(table(spark, *texts))
    assert {i: f % 2 ** 64 for i, f in by_id(grouped, "fingerprint").items()} == prints
    assert by_id(grouped, "component") == component and 15 < len(set(component.values())) < len(texts) - 25


@pytest.mark.parametrize("distance", [0, 2, 4, 6])
def test_thresholds_leave_no_pair_out(distance):
    import numpy as np
    bits = np.random.default_rng(1).random((500, 64)) < np.linspace(0.1, 0.9, 64)
    parts = allocate_thresholds(500, bits.T.astype(float) @ bits, distance)
    assert sum(t + 1 for _, t in parts) == distance + 1
    used = [b for part, _ in parts for b in part]
    assert len(used) == len(set(used))


def test_secrets_by_pattern_and_by_ownership(spark):
    owned, copied = "Zq8Lm2Xc7Vb1Nh4Kj9Pd6Rt3", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"  # invented tokens
    docs = table(spark, f"é api_key: 'abcdef12' {owned}", f"see {copied}", f"{copied} again", None, "token=abc",
                 "AKIA" + "Q" * 16 + " " + "0af" * 10, sources=["a", "a", "b", None, "b", "c"])
    found = find_secrets(docs)
    spans = {i: [(s.start, s.end, s.kind) for s in v] for i, v in by_id(found, "secrets").items()}
    assert spans == {0: [(2, 20, "assign"), (22, 46, "owned")], 1: [], 2: [], 3: [], 4: [],
                     5: [(0, 20, "access"), (21, 51, "hex")]}
    masked = by_id(found.withColumn("text", mask_secrets(F.col("text"), F.col("secrets"))), "text")
    assert masked[0] == "é [secret]' [secret]" and masked[1] == f"see {copied}" and masked[3] is None


def test_ownership_judges_every_candidate_and_counts_copies_once(spark):
    live, example = "Zq8Lm2Xc7Vb1Nh4Kj9Pd6Rt3", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"  # invented tokens
    texts = [f"copied {live}", f"copied {live}", "password=sample99", "my password: sample99", "password=only1here",
             *[f"page {i} shows {example}" for i in range(11)]]
    docs = table(spark, *texts, sources=["a", "b", "a", "b", "a", *["hot"] * 11])
    found = {i: [(s.kind, s.live) for s in v] for i, v in by_id(find_secrets(docs), "secrets").items()}
    assert found == {0: [("owned", True)], 1: [("owned", True)], 2: [("assign", False)], 3: [("assign", False)],
                     4: [("assign", True)], **{i: [] for i in range(5, 16)}}


def test_repeated_spans_match_brute_force(spark):
    shared = "".join(chr(97 + i * i * 7 % 26) for i in range(90)) + "ü"
    texts = [f"one {shared} ends", f"{shared[:60]} two", f"three {shared}{shared}", None, "", "a" * 120, "b" + "a" * 99,
             shared[:49]]
    got = mark_repeated_spans(table(spark, *texts), length=50)
    first, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone.update(range(at, at + 50))
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r.doc_id: kept_bytes(r.text, [s.asDict() for s in r.repeated]) for r in got.collect()} == expected
    assert mark_repeated_spans(table(spark, "x").limit(0)).count() == 0


def test_texts_whose_hashes_half_agree_are_told_apart(spark):
    # Texts made up so that the upper halves of their hashes are equal; they share no 50 bytes.
    texts = [f"{n} the same passage stands in many documents {n}" for n in ("045064", "074452")]
    assert by_id(mark_repeated_spans(table(spark, *texts)), "repeated") == {0: [], 1: []}


def test_rules_count_lines_symbols_and_repeats(spark):
    text = "a b c\na b c\n\n é# <x>\na b c"
    docs = table(spark, text, None, "", " ".join(f"w{i}" for i in range(60)))
    rows = {r.doc_id: r for r in apply_quality_rules(docs, None).collect()}
    assert (rows[0].n_words, rows[0].word_chars, rows[0].n_symbols, rows[0].n_dup_lines, rows[0].n_repeat_words) == (
        11, 14, 3, 2, 9)
    assert [rows[i].kept for i in range(4)] == [False, False, False, True]
    assert fit_classifier([]) is None and fit_classifier([(b"x", 1, 1)]) is None


def test_quality_model_needs_labels_and_is_monotone(spark):
    assert fit_quality_model(spark.createDataFrame([], "stats array<double>, label int, part int")) is None
    assert not document_statistics(None).any() and not document_statistics(" \n").any()
    fitted = isotonic([0, 1, 2, 3], [3, 1, 4, 5], [5, 5, 5, 5])
    assert list(fitted) == [0.4, 0.4, 0.8, 1.0]


def test_languages_are_told_apart(spark):
    learned = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog were with the other animals in the house", "en"),
         ("der Hund und die Katze waren mit den anderen Tieren im Haus", "de")] * 3)], "doc_id long, text string, lang string")
    examples = labelled_examples(learned, "lang", "text", "doc_id")
    found = by_id(identify_languages(table(spark, "the dog and the cat", "die Katze und der Hund", None, "123 !"), examples),
                  "lang_pred")
    assert found == {0: "en", 1: "de", 2: "und", 3: "und"}


def test_languages_with_only_long_texts_are_learned(spark):
    rows = [(1, "the cat and the dog were in the house " * 3, "en"), (2, "der Hund und die Katze im Haus " * 400, "de")]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    examples = labelled_examples(learned, "lang", "text", "doc_id", characters=20_000)
    assert sorted(examples) == ["de", "en"] and len(examples["de"]) >= 10_000
    assert by_id(identify_languages(table(spark, "die Katze und der Hund"), examples), "lang_pred") == {0: "de"}


def test_every_learned_character_counts(monkeypatch):
    # Two made-up languages of 300 characters each.
    one, two = ("".join(chr(first + i * 7 % 300) for i in range(900)) for first in (0x4E00, 0x6E00))
    counts = CrossParser({"one": one, "two": two}).phrases([one[200:210], two[200:210], "x"])
    assert counts.argmin(axis=1)[:2].tolist() == [0, 1] and counts[2, 0] == counts[2, 1]
    examples = {"en": "the cat and the dog were in the house ", "de": "der hund und die katze waren im haus "}
    texts = ["the dog and the cat", "die katze und xyz der hund " * 50, "q", one]
    dense = CrossParser(examples).phrases(texts)
    monkeypatch.setattr(language_id, "ALPHABET", 5)
    assert (CrossParser(examples).phrases(texts) == dense).all()


def test_packing_places_every_token_once(spark):
    texts = ["word " * 9000, None, "", *[f"text number {i} " * (i % 70) for i in range(300)]]
    pieces = pack_documents(table(spark, *texts)).toPandas()
    for _, group in pieces.sort_values("start").groupby("doc_id"):
        ends = (group.start + group.length).tolist()
        assert group.start.tolist() == [0, *ends[:-1]] and ends[-1] == group.doc_tokens.iloc[0]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (group.offset + group.length).tolist()
        assert group.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 4096
        assert ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0
    assert pieces[pieces.doc_id == 1].length.tolist() == [1] and END_OF_DOCUMENT == 2


def test_word_tokens_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words, chance = Tokenizer.from_file(file), WordTokens(file), random.Random(1)
    parts = [*"aAbZ 's09\t\n\x1c\x85\xa0\u3000\u0301ÀÉß×éİſµª.,!<|>_-中🙂", "'re", "'LL", "<|endoftext|>", "Straße"]
    for text in ["", *["".join(chance.choices(parts, k=chance.randrange(12))) for _ in range(3000)]]:
        ids = [*whole.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        assert words.document(text) == b"".join(i.to_bytes(4, "little") for i in ids), text
