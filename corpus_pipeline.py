"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and applies one corpus operator. All but
the last return the columns of the documents table, so stages can be left out or added. Operators add
columns of their own; columns of the documents that happen to have such a name come out unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recoflow.llm.decontamination import mark_contaminated
from recoflow.llm.packing import pack_documents
from recoflow.llm.quality_classifier import fit_quality_model, quality_score, statistics_of
from recoflow.llm.queries import ACCEPTED_SCORE, labelled_statistics
from recoflow.llm.secret_scan import find_secrets, mask_secrets
from recoflow.llm.simhash import drop_near_duplicates
from recoflow.llm.text import corpus_table
from recoflow.sources.scratch import ScratchTable, materialise

OTHERS = "other_columns"


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all others packed into one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias(OTHERS)).alias(OTHERS))


def bring_back(docs: DataFrame, used: list[str], columns: list[str]) -> DataFrame:
    """The documents with their ``columns`` as they were before :func:`set_aside`."""
    return docs.select(*[F.col(c if c in used else f"{OTHERS}.`{c}`") for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, accepts."""
    labelled = labelled_statistics(docs.select("doc_id", "text"), corpus_table(spark, data_dir, "labels"))
    model = fit_quality_model(materialise(labelled, "labelled-statistics"))
    return docs.where(quality_score(model, statistics_of("text")) >= ACCEPTED_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    used = ["doc_id", "text"]
    marked = mark_contaminated(set_aside(docs, used), corpus_table(spark, data_dir, "benchmark"))
    return bring_back(marked.where("NOT contaminated"), used, docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their text masked."""
    used = [c for c in ("doc_id", "text", "source", "n_chars") if c in docs.columns]
    found = find_secrets(set_aside(docs, used))
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    if "n_chars" in used:
        masked = masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return bring_back(masked, used, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each writes its rows before the next one starts, and what it
    read is deleted once it has."""
    docs, before = corpus_table(spark, data_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        written = ScratchTable(stage(spark, docs, data_dir), name)
        if before:
            before.drop()
        docs, before = written.rows, written
    return STAGES[-1][1](spark, docs, data_dir)
