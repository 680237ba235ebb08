"""Benchmark decontamination by winnowing.

A document is contaminated if it repeats passages of a benchmark's items: windows of 13 words, or
a whole item that is shorter. Of the word 7-grams in a window only the smallest hash counts as its
fingerprint, so neighbouring windows mostly share one, and equal windows have equal ones: every
shared window is found. Fingerprints that training and test text share are then extended to the
windows around them, which are compared word by word.

Everything is a DataFrame expression. One pass over the documents sends out fingerprints only;
texts are read again just for documents that share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from recoflow.llm.text import ascii_lower, row_key, unused_name
from recoflow.sources.scratch import materialise

WINDOW_WORDS = 13
GRAM_WORDS = 7
MIN_HIT_SHARE = 0.05
# Everything in ASCII but letters and digits; A-Z only occurs before lower-casing.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: letters and digits of ASCII, and everything beyond ASCII."""
    return split_words(ascii_lower(text.cast("string")))


def split_words(text: Column) -> Column:
    # Only the first and the last part can be empty.
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS, -1), "")


def window_starts(words: Column, length: int) -> Column:
    """First word (from 1) of every window of ``length`` words; empty if there are fewer."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(
        F.array().cast("array<int>"))


def with_array(values: Column, use) -> Column:
    """``use(values)`` with the array computed once, however often ``use`` reads it."""
    return F.flatten(F.transform(F.array(values), use))


def window_fingerprints(words: Column, length: int) -> Column:
    """The fingerprint of every window of ``length`` words, in order."""
    gram = min(GRAM_WORDS, length)
    # Single elements are cheap to read; a slice would copy the whole array every time.
    grams = with_array(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        window_starts(words, gram), lambda at: F.xxhash64(F.lit(length), *[F.get(h, at + i) for i in range(-1, gram - 1)])))
    if gram == length:
        return grams
    return with_array(grams, lambda g: F.transform(
        window_starts(words, length), lambda at: F.least(*[F.get(g, at + i) for i in range(-1, length - gram)])))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every distinct window of the items: length, fingerprint, its words and the items that hold it."""
    tokens = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    windows = None
    for length in range(1, WINDOW_WORDS + 1):
        whole = F.size("words") == length if length < WINDOW_WORDS else F.size("words") >= length
        some = tokens.where(whole).select("item", F.explode(F.arrays_zip(
            window_fingerprints(F.col("words"), length).alias("print"),
            F.transform(window_starts(F.col("words"), length),
                        lambda at: F.array_join(F.slice("words", at, length), " ")).alias("window"))).alias("w"))
        some = some.select(F.lit(length).alias("length"), "w.print", "w.window", "item")
        windows = some if windows is None else windows.union(some)
    return windows.groupBy("length", "print", "window").agg(F.collect_set("item").alias("items"))


def covered_words(spans: Column) -> Column:
    """Words in at least one of the spans (start, length)."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(1).alias("next"), F.lit(0).alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["next"], s["start"] + s["length"]).alias("next"),
            (done["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(done["next"], s["start"]))).alias("n")),
        lambda done: done["n"])


def mark_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      min_share: float = MIN_HIT_SHARE) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside a benchmark window, ``items`` lists the ids of the items
    whose windows occur, and a document is contaminated if at least ``min_share`` of its words are
    hit. NULL and empty texts have no words and are clean, as is everything if there are no items.
    Items without an id hit words but are not listed. Repeated rows are judged alike; columns of
    ``docs`` named like a new column are replaced.
    """
    windows = materialise(benchmark_windows(items, item_id_col, item_text_col), "benchmark-windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    keyed = docs.select(row_key(id_col, text_col).alias("_key"), words_of(F.col(text_col)).alias("words"))
    empty = F.array().cast("array<bigint>")
    prints = F.concat(*[F.array_distinct(window_fingerprints(F.col("words"), n)) for n in lengths], empty)
    shared = (keyed.select("_key", F.explode(prints).alias("print"))
              .join(windows.select("print").distinct(), "print")
              .groupBy("_key").agg(F.collect_set("print").alias("shared")))

    suspects = keyed.join(materialise(shared, "shared-fingerprints"), "_key")
    spans = None
    for length in lengths:
        placed = F.filter(F.arrays_zip(window_starts(F.col("words"), length).alias("start"),
                                       window_fingerprints(F.col("words"), length).alias("print")),
                          lambda w: F.array_contains("shared", w["print"]))
        some = suspects.select("_key", F.explode(F.transform(placed, lambda w: F.struct(
            w["start"], F.lit(length).alias("length"), w["print"],
            F.array_join(F.slice("words", w["start"], length), " ").alias("window")))).alias("w")).select("_key", "w.*")
        spans = some if spans is None else spans.union(some)
    key = unused_name(docs, "_key")
    plain = (docs.drop("n_words", "n_hit", "items", "contaminated")
             .withColumns({key: row_key(id_col, text_col),
                           "n_words": F.size(split_words(F.col(text_col))).cast("long")}))
    none = F.array().cast("array<string>")
    if spans is None:
        return plain.drop(key).withColumns({"n_hit": F.lit(0).cast("long"), "items": none, "contaminated": F.lit(False)})
    hits = (spans.join(windows, ["length", "print", "window"]).groupBy("_key")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
            .select(F.col("_key").alias(key), covered_words(F.col("spans")).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    marked = plain.join(hits, key, "left").drop(key).withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", none)})
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= min_share * F.col("n_words")))
