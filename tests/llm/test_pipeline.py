"""The corpus pipeline on a small corpus; texts, labels and credentials are made up for the test."""


import pytest

import corpus_pipeline

PASSAGE = " ".join(f"benchword{i}" for i in range(20))
EXTRA = {"n_words": -1, "secrets": "text", "items": 2.5, "_key": "k", "stats": "s", "a.b": True, "contaminated": "no"}


def sentence(i, words=80):
    return " ".join(f"word{(i * 37 + j * j) % 5000}" for j in range(words))


@pytest.fixture()
def corpus(spark, workdir):
    rows = [(i, sentence(i), "en", "s") for i in range(40)]
    rows += [(100, sentence(3), "en", "t"), (101, PASSAGE + " and more", "en", "s"), (102, None, None, None),
             (103, sentence(500) + " password=hunter2secret", "en", "s")]
    docs = spark.createDataFrame([(*row, len(row[1] or ""), *EXTRA.values()) for row in rows], ", ".join(
        ["doc_id long", "text string", "lang string", "source string", "n_chars long", "n_words long", "secrets string",
         "items double", "_key string", "stats string", "`a.b` boolean", "contaminated string"]))
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_every_stage_keeps_the_columns_and_does_its_work(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.dtypes, {r.doc_id for r in docs.collect()}
    gone = {"quality_classifier": set(), "near_duplicates": {100}, "decontamination": {101}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        kept -= gone[name]
        rows = {r.doc_id: r.asDict() for r in docs.collect()}
        assert docs.dtypes == columns and set(rows) == kept, name
        assert all(row[c] == value for row in rows.values() for c, value in EXTRA.items()), name
    assert rows[103]["text"] == sentence(500) + " [secret]" and rows[103]["n_chars"] == len(rows[103]["text"])
    assert rows[5]["text"] == sentence(5) and rows[102]["text"] is None
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_stages_accept_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0, name
