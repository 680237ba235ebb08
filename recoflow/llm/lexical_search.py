"""Ranked lexical search of all documents for a set of query texts.

Documents score by how often they hold a query's terms, rare terms counting more and long documents
less. Of a document only its bag matters: the counts of the terms that any query has, and its length
class m. So documents are cut down to their bags, equal bags form a class (grouped by hash, compared
in full), every class is scored once, and a class that wins is expanded to its documents by ascending
id. Copies and short texts cost next to nothing that way, and of each class only as many ids are
kept as a result can hold.

Queries are taken in blocks of bounded size, each block against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import floor, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from recoflow.llm.text import utf8
from recoflow.operators.ranking import top_k_per_group
from recoflow.sources.scratch import materialise

RESULTS = 10
BLOCK_TERMS = 100_000           # terms of all queries of a block, so that scores stay exact in doubles
SCORED_ROWS = 2_000             # classes scored at once
LENGTH_PERCENT = 90             # how much of the length class follows a document's length
SATURATION = 8                  # tenths; higher: further repeats of a term count for longer

# ASCII letters (lower-cased) and digits and all bytes beyond ASCII make terms, the rest is blank.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return utf8(text).translate(TERM_BYTES).split()


class QueryBlock(NamedTuple):
    """Some queries with the numbers of their terms: ``places[starts[t]:starts[t + 1]]`` hold term t."""
    ids: list
    vocabulary: dict[bytes, int]
    starts: np.ndarray
    places: np.ndarray


def query_block(queries: list[tuple[object, set[bytes]]]) -> QueryBlock:
    vocabulary: dict[bytes, int] = {}
    pairs = np.array([(vocabulary.setdefault(term, len(vocabulary)), place)
                      for place, (_, terms) in enumerate(queries) for term in sorted(terms)], dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))
    return QueryBlock([query for query, _ in queries], vocabulary, starts, pairs[:, 1])


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[QueryBlock]:
    """Blocks of queries. Rows with the same id are one query, with the terms of all their texts."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).orderBy("id")
    block, size = [], 0
    for query, texts in groupby(rows.toLocalIterator(), key=lambda r: r.id):
        terms = set().union(*[terms_of(r.text) for r in texts])
        if block and size + len(terms) > BLOCK_TERMS:
            yield query_block(block)
            block, size = [], 0
        block.append((query, terms))
        size += len(terms)
    if block:
        yield query_block(block)


def bags_of(docs: DataFrame, id_col: str, text_col: str, block: QueryBlock) -> DataFrame:
    """``id``, number of terms ``n`` and ``bag`` of every document with a term.

    A bag is a row of 32-bit numbers: the vocabulary's terms in the document, ascending, then how
    often each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(block.vocabulary)

    @F.pandas_udf("n long, bag binary")
    def restrict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                words = terms_of(text)
                known = sorted((vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary)
                rows.append((len(words), np.array(known, dtype="<i4").reshape(-1, 2).T.tobytes()))
            yield pd.DataFrame(rows, columns=["n", "bag"])

    return (docs.select(F.col(id_col).alias("id"), restrict(F.col(text_col).cast("string")).alias("r"))
            .select("id", "r.*").where("n > 0"))


def bag_entries(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of every entry of the bags."""
    parts = [np.frombuffer(bag, dtype="<i4").reshape(2, -1) for bag in bags]
    rows = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    terms, counts = np.concatenate(parts, axis=1).astype(np.int64) if parts else np.zeros((2, 0), dtype=np.int64)
    return rows, terms, counts


def class_scores(classes: pd.DataFrame, block: QueryBlock, weights: np.ndarray) -> np.ndarray:
    """Score of every class (rows) for every query (columns)."""
    rows, terms, counts = bag_entries(classes["bag"])
    length = classes["m"].to_numpy(np.int64)[rows]
    gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * length))
    # Every entry counts for all queries that hold its term.
    queries = block.starts[terms + 1] - block.starts[terms]
    first = np.repeat(block.starts[terms] - np.cumsum(queries) + queries, queries)
    cells = np.repeat(rows, queries) * len(block.ids) + block.places[first + np.arange(len(first))]
    sums = np.bincount(cells, np.repeat(gains, queries).astype(float), len(classes) * len(block.ids))
    return sums.astype(np.int64).reshape(len(classes), len(block.ids))


def search_block(docs: DataFrame, id_col: str, text_col: str, block: QueryBlock, results: int) -> DataFrame:
    """``query`` (its place in the block), ``rank``, ``id`` and ``score`` of every query's best documents."""
    spark = docs.sparkSession
    bags = materialise(bags_of(docs, id_col, text_col, block), "bags")
    number, total = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(block.vocabulary), dtype=np.int64)
        for batch in batches:
            held += np.bincount(bag_entries(batch["bag"])[1], minlength=len(held))
        yield pd.DataFrame({"term": np.flatnonzero(held), "documents": held[held > 0]})

    documents = np.zeros(len(block.vocabulary), dtype=np.int64)
    for row in (bags.select("bag").mapInPandas(count_terms, "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator()):
        documents[row.term] = row.documents
    weights = np.array([floor(1000 * log((2 * number + 2) / (2 * int(df) + 1))) for df in documents], dtype=np.int64)

    # Decimals, because the product may pass 64 bits.
    share = F.expr(f"(CAST({LENGTH_PERCENT} AS DECIMAL(3,0)) * CAST(n AS DECIMAL(15,0)) * "
                   f"CAST({number} AS DECIMAL(20,0))) div CAST({max(1, total)} AS DECIMAL(20,0))")
    classed = bags.where(F.length("bag") > 0).select(
        "id", "bag", (100 - LENGTH_PERCENT + share).alias("m")).withColumn("hash", F.xxhash64("m", "bag"))
    members = top_k_per_group(classed, ["hash", "m", "bag"], [F.col("id").asc_nulls_last()], results, "place")
    classes = members.groupBy("hash", "m", "bag").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("members"))
    shared = spark.sparkContext.broadcast((block, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, weights = shared.value
        least = np.ones(len(block.ids), dtype=np.int64)  # what this task's best classes reach
        for batch in batches:
            for at in range(0, len(batch), SCORED_ROWS):
                # By first id, so that a stable sort leaves equal scores in the right order.
                part = batch.iloc[at:at + SCORED_ROWS].sort_values("first", na_position="last")
                scores = class_scores(part, block, weights)
                if len(part) >= results:
                    least = np.maximum(least, np.partition(scores, -results, axis=0)[-results])
                for query in np.flatnonzero((scores >= least).any(axis=0)):
                    column = scores[:, query]
                    good = np.flatnonzero(column >= least[query])
                    best = good[np.argsort(-column[good], kind="stable")[:results]]
                    yield part.iloc[best][["first", "members"]].assign(query=query, score=column[best])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = f"first {kind}, members array<struct<place:int,id:{kind}>>, query int, score long"
    scored = classes.withColumn("first", F.col("members")[0]["id"]).mapInPandas(score, schema)
    best = top_k_per_group(scored, ["query"], [F.col("score").desc(), F.col("first").asc_nulls_last()], results, "place")
    found = best.select("query", "score", F.explode("members.id").alias("id"))
    ranked = top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("id").asc_nulls_last()], results, "rank")
    return ranked.select("query", F.col("rank").cast("int"), "id", "score")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents of every query: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    Equal scores come by ascending id, NULL last. Only scores above 0 count, so a query may have fewer
    results or none, as queries and documents without a term do. Repeated rows of ``docs`` are documents
    of their own; rows of ``queries`` with the same id, NULL included, are one query. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    query_type = queries.select(F.col(query_id_col)).schema[0].dataType.simpleString()
    found = None
    for block in query_blocks(queries, query_id_col, query_text_col):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, query_id {query_type}")
        part = search_block(docs, id_col, text_col, block, results).join(names, "query")
        found = part if found is None else found.union(part)
    if found is None:
        id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {query_type}, rank int, id {id_type}, score long")
    return found.select("query_id", "rank", "id", "score")
