"""Every document operator on a table with NULLs, repeated rows, a very long text and extra columns.

Texts, ids and credentials are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from recoflow.llm.decontamination import mark_contaminated
from recoflow.llm.language_id import identify_languages
from recoflow.llm.lexical_search import search
from recoflow.llm.mixing import mix_sources
from recoflow.llm.packing import pack_documents
from recoflow.llm.phrases import mine_phrases
from recoflow.llm.quality_classifier import fit_quality_model, quality_score, statistics_of
from recoflow.llm.quality_rules import apply_quality_rules, fit_classifier
from recoflow.llm.repeated_spans import mark_repeated_spans
from recoflow.llm.secret_scan import find_secrets
from recoflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from recoflow.llm.url_filter import Rule, filter_urls

# Names that the operators use on the way; a user's columns may have them too.
EXTRA = ["_key", "_id", "_body", "_judged", "_language", "_host", "_path", "_address", "_decided", "key", "id", "body",
         "value", "document", "matches", "print", "words", "window", "shared", "spans", "runs", "mark", "size", "start",
         "first", "group", "copies", "address", "difference", "lang_", "a.b", "two words", "match", "owner"]
PASSAGE = " ".join(f"benchword{i}" for i in range(20))
LONG = " ".join(f"w{i * i % 9973}" for i in range(150_000)) + " password=hunter2secret"
ROWS = [(1, f"{PASSAGE} and so on", "en", "a"), (1, f"{PASSAGE} and so on", "en", "a"), (1, "another text, same id", "en", "b"),
        (None, "a text without an id", None, None), (None, None, None, None), (2, None, "en", "a"), (3, "", "de", "b"),
        (4, " \n\t", "de", "b"), (5, LONG, "en", "a"), (6, LONG, "en", "a"), (-7, "née 中文 🙂 http://x", "fr", "c")]


def items(spark):
    return spark.createDataFrame([("a", PASSAGE), ("b", None), (None, "same id")], "item_id string, text string")


def scored_quality(docs):
    stats = docs.select(statistics_of("text").alias("stats"), (F.col("lang") == "en").cast("int").alias("label"),
                        F.pmod(F.xxhash64("text"), F.lit(2)).alias("part")).where("label IS NOT NULL")
    return docs.withColumn("score", F.round(quality_score(fit_quality_model(stats), statistics_of("text")), 6))


CLASSIFIER = fit_classifier([(b"good text here", 1, 2), (b"bad words there", 0, 2)] * 5)
EXAMPLES = {"en": "the text without an id and so on", "de": "der text ohne eine nummer und so weiter"}
# Operators that return their input's rows, with the columns they add.
ROW_BY_ROW = {
    "contamination": (lambda d: mark_contaminated(d, items(d.sparkSession)), ["n_words", "n_hit", "items", "contaminated"]),
    "near duplicates": (near_duplicate_groups, ["fingerprint", "component"]),
    "quality rules": (lambda d: apply_quality_rules(d, CLASSIFIER), ["n_repeat_words", "base_failed", "kept"]),
    "secrets": (find_secrets, ["secrets"]),
    "quality scores": (scored_quality, ["score"]),
    "repeated spans": (mark_repeated_spans, ["repeated"]),
    "languages": (lambda d: identify_languages(d, EXAMPLES), ["lang_pred", "score"]),
    "addresses": (lambda d: filter_urls(d, [Rule("allow", "x", "/")], "text"), ["host", "path", "rule", "verdict"]),
}
# Operators with rows of their own.
OTHERS = {
    "kept documents": lambda d: drop_near_duplicates(d).select("doc_id", "text"),
    "packing": lambda d: pack_documents(d).select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
    "phrases": lambda d: mine_phrases(d, min_count=2),
    "source mix": lambda d: mix_sources(d).select("id", "size", "source_size", "target"),
    "search": lambda d: search(d, items(d.sparkSession)),
}


@pytest.fixture(scope="module")
def plain(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").repartition(3).cache()


@pytest.fixture(scope="module")
def wide(plain):
    return plain.select("*", *[F.lit(name).alias(name) for name in EXTRA])


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_every_row_comes_back_with_its_other_columns(plain, wide, name):
    operator, added = ROW_BY_ROW[name]
    text = F.xxhash64("text").alias("hashed")
    expected = rows(operator(plain).select("doc_id", text, "source", *added))
    assert len(expected) == len(ROWS)
    got = operator(wide)
    assert rows(got.select("doc_id", text, "source", *added)) == expected
    assert set(got.columns) == {*wide.columns, *operator(plain).columns}
    unchanged = [F.col(f"`{c}`") == c for c in EXTRA]
    assert got.where(~F.forall(F.array(*unchanged), lambda same: same)).count() == 0
    assert operator(wide.limit(0)).count() == 0


@pytest.mark.parametrize("name", OTHERS)
def test_other_columns_change_no_result(plain, wide, name):
    assert rows(OTHERS[name](wide)) == rows(OTHERS[name](plain))
    assert OTHERS[name](wide.limit(0)).count() == 0
