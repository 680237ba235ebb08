"""Removal of byte strings that an earlier document already holds.

Every byte covered by a string of 50 bytes that also starts in a document with a smaller id is
removed. Comparing all 50-byte strings would move many times the corpus, so neighbouring ones are
handled together: of the 24-byte grams in a string the smallest hash is its mark, and a run is a
stretch of neighbouring strings with the same mark. Equal strings have equal marks, which makes
the search exact in two steps.

1. Runs are grouped by mark. A run whose whole text an earlier document has is removed at once.
2. Where a mark comes with different texts, at the edges of a repeated passage, the runs' single
   strings are compared.

Only hashes and positions are shuffled, about one row for every 14 bytes of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from recoflow.llm.text import unused_name, utf8
from recoflow.sources.scratch import materialise

STRING_BYTES = 50
GRAM_BYTES = 24
SEED = 11
SMALLEST_ID = -(1 << 63)
SPANS = "array<struct<start:bigint,end:bigint>>"


class SubstringHashes:
    """Hashes of all substrings of a text from one running sum (polynomial, modulo 2^64)."""
    _values = np.random.default_rng(SEED).integers(0, 1 << 64, 256, dtype=np.uint64)
    _base, _inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    _powers = _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        self._grow(len(data) + 1)
        raw = np.frombuffer(data, dtype=np.uint8)
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self._values[raw] * self._powers[:len(raw)], out=self._sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            steps = np.ones(2 * size, dtype=np.uint64)
            steps[1:] = cls._base
            cls._powers = np.cumprod(steps)
            steps[1:] = cls._inverse
            cls._inverses = np.cumprod(steps)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._inverses[start]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def all_of_length(self, length: int) -> np.ndarray:
        count = len(self._sums) - length
        mixed = (self._sums[length:] - self._sums[:count]) * self._inverses[:count]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def string_runs(data: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Mark, hash of the text, and place of every run.

    The place holds where the run starts (upper half) and its number of strings (lower half): rows
    of few bytes matter here, as every document sends out hundreds. The hash keeps all its bits,
    as runs are removed on it without comparing their text.
    """
    hashes = SubstringHashes(data)
    marks = sliding_minimum(hashes.all_of_length(gram), length - gram + 1)
    starts = np.concatenate([[0], np.flatnonzero(marks[1:] != marks[:-1]) + 1])
    ends = np.append(starts[1:], len(marks))
    contents = hashes(starts, ends + length - 1)
    return marks[starts].view(np.int64), contents.view(np.int64), starts << 32 | ends - starts


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id (NULL first), a hash of the text that tells rows with one id apart, and the text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST_ID)).alias("id"),
                       F.xxhash64(text).alias("body"), text.alias("text"))


def _arrow_rows(names: list[str], parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) if c else np.zeros(0) for c in parts]
    return pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=names)


def find_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    names = ["id", "body", "mark", "content", "place"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in names]
            for id_, body, text in zip(batch["id"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
                data = utf8(text.as_py())
                if len(data) < length:
                    continue
                marks, contents, places = string_runs(data, length, gram)
                for part, column in zip(parts, (np.full(len(marks), id_), np.full(len(marks), body), marks, contents,
                                                places)):
                    part.append(column)
            yield _arrow_rows(names, parts)

    return docs.mapInArrow(runs, ", ".join(f"{n} long" for n in names))


def find_strings(docs: DataFrame, length: int) -> DataFrame:
    """Every single string of the runs listed in ``runs``: its hash and where it starts."""
    names = ["id", "body", "string", "start"]

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in names]
            for id_, body, text, runs in zip(*(batch[c].to_pylist() for c in ("id", "body", "text", "runs"))):
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["strings"]) for r in runs])
                found = SubstringHashes(utf8(text))(starts, starts + length)
                for part, column in zip(parts, (np.full(len(starts), id_), np.full(len(starts), body),
                                                found.view(np.int64), starts)):
                    part.append(column)
            yield _arrow_rows(names, parts)

    return docs.mapInArrow(strings, ", ".join(f"{n} long" for n in names))


def mark_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``docs`` with ``repeated``: the byte spans (start, end) to remove, merged and in order.

    Positions count bytes of the text in UTF-8. NULL and short texts have no spans. Rows with the
    same id do not remove each other's text; rows without an id come before all others. A column
    of ``docs`` named ``repeated`` is replaced.
    """
    texts = _documents(docs, id_col, text_col)
    # The runs are shuffled once, by mark; sorted by text within a mark, they serve both windows.
    runs = find_runs(texts, length, gram).repartition("mark").select(
        "id", "body", "mark", "content", F.shiftright("place", 32).alias("start"),
        F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("strings"))
    same_mark, same_text = Window.partitionBy("mark"), Window.partitionBy("mark", "content")
    judged = (runs.withColumn("whole", F.col("id") > F.min("id").over(same_text))
              .withColumns({"shared": F.min("id").over(same_mark) < F.max("id").over(same_mark),
                            "mixed": F.min("content").over(same_mark) != F.max("content").over(same_mark)})
              .where(F.col("shared") & (F.col("whole") | F.col("mixed")))
              .select("id", "body", "start", "strings", "whole"))
    judged = materialise(judged, "repeated-runs")

    edges = (judged.where("NOT whole").groupBy("id", "body")
             .agg(F.collect_set(F.struct("start", "strings")).alias("runs")))
    strings = find_strings(texts.join(edges, ["id", "body"]), length)
    single = (strings.withColumn("first", F.min("id").over(Window.partitionBy("string"))).where("id > first")
              .select("id", "body", "start", F.lit(1).alias("strings")))
    single = materialise(single, "repeated-strings")

    removed = (judged.where("whole").select("id", "body", "start", "strings").union(single).groupBy("id", "body")
               .agg(merged_spans(F.array_sort(F.collect_set(F.struct(
                   "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))))).alias("repeated")))
    own_id, own_body = unused_name(docs, "_id"), unused_name(docs, "_body")
    keyed = docs.drop("repeated").withColumns({
        own_id: F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST_ID)),
        own_body: F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))})
    return (keyed.join(removed.withColumnsRenamed({"id": own_id, "body": own_body}), [own_id, own_body], "left")
            .drop(own_id, own_body).withColumn("repeated", F.coalesce("repeated", F.array().cast(SPANS))))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))
def merged_spans(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans joined; the spans come in order."""
    def merge(rows: np.ndarray) -> list[tuple[int, int]]:
        merged: list[list[int]] = []
        for row in rows:
            if merged and row["start"] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], row["end"])
            else:
                merged.append([row["start"], row["end"]])
        return [{"start": a, "end": b} for a, b in merged]
    return spans.map(merge)


def kept_bytes(text: str | None, spans: np.ndarray) -> bytes:
    """The text's bytes outside the spans."""
    data, at, parts = utf8(text), 0, []
    for span in spans:
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


@F.pandas_udf(T.StringType())
def kept_sha256(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([hashlib.sha256(kept_bytes(t, s)).hexdigest() for t, s in zip(texts, spans)], dtype=object)
