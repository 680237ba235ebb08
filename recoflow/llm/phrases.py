"""Mining of phrases whose words occur together more often than their parts would by chance.

Phrases are counted length by length. A phrase can only be frequent if the two phrases it holds
without its last and without its first word are, so only places where both are get counted. The
frequent phrases of one length are broadcast as a double-array trie; numpy advances the states of
all text positions through it at once, one word per step, and counts the pairs of neighbouring
accepting states. Partial counts of all tasks are summed by Spark.

A trie holds a bounded number of bytes. If there are more frequent phrases, a bit filter of bounded size
tells which places may hold one, and what lies there is counted by its spelling. The filter may let
rare phrases through, but their counts are exact too, so they go afterwards. Either way the texts are
read once for each length, however many phrases are frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from recoflow.llm.text import LOWER_BYTES, utf8
from recoflow.operators.ranking import top_k_per_group
from recoflow.sources.scratch import materialise

MAX_WORDS = 5
MIN_COUNT = 100
ABSORBED_PERCENT = 100          # of a phrase's occurrences that lie in one longer phrase
TRIE_BYTES = 32 << 20
FILTER_BITS = 28                # as a power of two: 32 MB
COUNTED_WORDS = 1 << 18         # different words counted in memory before they are passed on
TEXT_BYTES = 2 << 20            # text whose states advance together
NO_LANGUAGE = "und"

# How far a phrase occurs above chance. Decimals, because the products may pass 64 bits.
SCORE_SQL = ("(CAST(1000 AS DECIMAL(4,0)) * CAST(f AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0))) "
             "div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")

# Phrases end at these characters; the mark that stands for them is one of them, so no word equals it.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PIECE_BYTES = LOWER_BYTES.translate(bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS)))


def words_and_ends(text: bytes) -> list[bytes]:
    """The words in order, with a mark wherever a piece ends."""
    return text.translate(PIECE_BYTES).replace(b".", b" . ").split()


def words_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of whole texts of one language, several texts at a time if they are short."""
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            texts, held = [], 0
            for text in map(utf8, group["text"]):
                texts.append(text)
                held += len(text)
                if held >= TEXT_BYTES:
                    yield lang, words_and_ends(b"\n".join(texts))
                    texts, held = [], 0
            yield lang, words_and_ends(b"\n".join(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``f``: occurrences of every single word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: defaultdict[str, Counter] = defaultdict(Counter)
        for lang, words in words_by_language(batches):
            seen[lang].update(words)
            if len(seen[lang]) >= COUNTED_WORDS:
                yield table(lang, seen.pop(lang))
        for lang, words in seen.items():
            yield table(lang, words)

    def table(lang: str, words: Counter) -> pd.DataFrame:
        words.pop(b".", None)
        return pd.DataFrame({"lang": lang, "phrase": list(words), "f": list(words.values())})

    return (texts.mapInPandas(count, "lang string, phrase binary, f long")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f")))


class Trie(NamedTuple):
    """Double array: a state's successor by code c is ``base[state] + c`` if ``check`` there is the state.

    A phrase is reached from state 0 by the code of its language, then those of its words. ``number``
    is its place in ``phrases`` at the last state and -1 elsewhere.
    """
    codes: dict[object, int]
    base: np.ndarray
    check: np.ndarray
    number: np.ndarray
    phrases: list[tuple[str, bytes]]
    opens: np.ndarray            # whether a phrase may be the first part of a longer one
    closes: np.ndarray           # the same for the second part


def build_trie(rows: list[tuple[str, bytes, bool, bool]]) -> Trie:
    """The trie of (language, phrase, opens, closes); all phrases have the same number of words."""
    codes: dict[object, int] = {}
    # Languages are text and words are bytes, so they never share a code. 0 is no word.
    paths = np.array([[codes.setdefault(part, len(codes) + 1) for part in (lang, *phrase.split(b" "))]
                      for lang, phrase, *_ in rows], dtype=np.int64)
    width, used = len(codes) + 1, 1
    base, check = {0: 0}, {0: -1}
    states = np.zeros(len(rows), dtype=np.int64)
    for column in paths.T:
        edges, place = np.unique(states * width + column, return_inverse=True)
        parents, first, fan_out = np.unique(edges // width, return_index=True, return_counts=True)
        slots = np.empty(len(edges), dtype=np.int64)
        for k in np.argsort(-fan_out, kind="stable"):
            children = edges[first[k]:first[k] + fan_out[k]] % width
            # Bit b of ``taken`` tells that some child would meet a used slot if the base were b.
            taken = 0
            for code in children.tolist():
                taken |= used >> code
            start = (~taken & taken + 1).bit_length() - 1
            base[int(parents[k])] = start
            for slot in (start + children).tolist():
                used |= 1 << slot
                check[slot] = int(parents[k])
            slots[first[k]:first[k] + fan_out[k]] = start + children
        states = slots[place]
    size = max(check) + width + 1
    arrays = [np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32), np.full(size, -1, dtype=np.int32)]
    for array, values in zip(arrays, (base, check)):
        array[list(values)] = list(values.values())
    arrays[2][states] = np.arange(len(rows))
    return Trie(codes, *arrays, [row[:2] for row in rows], *np.array([row[2:] for row in rows], dtype=bool).T)


def phrases_at(trie: Trie, lang: str, words: list[bytes]) -> np.ndarray:
    """For every place in ``words`` the number of the phrase that starts there, or -1."""
    numbers = np.full(len(words), -1, dtype=np.int64)
    start = trie.base[0] + trie.codes.get(lang, 0)
    if trie.check[start] != 0:  # a language without frequent phrases
        return numbers
    length = trie.phrases[0][1].count(b" ") + 1
    codes = np.zeros(len(words) + length, dtype=np.int32)
    codes[:len(words)] = np.fromiter(map(trie.codes.get, words, repeat(0)), dtype=np.int32, count=len(words))
    places = np.flatnonzero(codes)
    state = np.full(len(places), start, dtype=np.int32)
    for step in range(length):
        following = trie.base[state] + codes[places + step]
        known = trie.check[following] == state
        places, state = places[known], following[known]
    numbers[places] = trie.number[state]
    return numbers


def count_longer(texts: DataFrame, trie: Trie, min_count: int) -> DataFrame:
    """Phrases one word longer than the trie's, that open and close with its phrases, if frequent."""
    shared, size = texts.sparkSession.sparkContext.broadcast(trie), len(trie.phrases)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for lang, words in words_by_language(batches):
            numbers = phrases_at(trie, lang, words)
            one, two = numbers[:-1], numbers[1:]
            both = (one >= 0) & (two >= 0) & trie.opens[one] & trie.closes[two]
            pairs, n = np.unique(one[both] * size + two[both], return_counts=True)
            yield pd.DataFrame({"pair": pairs, "f": n})

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value.phrases
        for batch in batches:
            parts = [(phrases[pair // size], phrases[pair % size][1]) for pair in batch["pair"]]
            yield pd.DataFrame({"lang": [one[0] for one, _ in parts],
                                "phrase": [one[1] + b" " + two.rpartition(b" ")[2] for one, two in parts], "f": batch["f"]})

    frequent = texts.mapInPandas(count, "pair long, f long").groupBy("pair").agg(F.sum("f").alias("f")).where(
        F.col("f") >= min_count)
    return (frequent.mapInPandas(spell, "lang string, phrase binary, f long")
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "f"))


def number_words(words: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The number of every word among the different ones, and these."""
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def filter_slots(lang: str, numbers: np.ndarray, words: pa.Array, length: int, bits: int) -> np.ndarray:
    """For every place the slot, below 2 ** ``bits``, of the ``length`` words that start there."""
    hashes = pd.util.hash_array(np.array([lang.encode(), *words.to_pylist()], dtype=object), categorize=False)
    places = max(0, len(numbers) - length + 1)
    slots = np.full(places, hashes[0])
    for step in range(length):
        slots = (slots ^ hashes[1:][numbers[step:step + places]]) * np.uint64(0x9E3779B97F4A7C15)
    return (slots >> np.uint64(64 - bits)).astype(np.int64)


def build_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """One bit for each slot, set if a phrase of ``length`` words falls into it."""
    bits = min(FILTER_BITS, max(15, (16 * phrases.count()).bit_length()))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                words = number_words(b" ".join(map(bytes, group["phrase"])).split(b" "))
                yield pd.DataFrame({"slot": filter_slots(lang, *words, length, bits)[::length] + 1})

    parts = (phrases.select("lang", F.col("phrase").cast("binary").alias("phrase")).mapInPandas(slots, "slot long")
             .groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    found = np.zeros((1 << bits - 15, 4096), dtype=np.uint8)
    for part, held in parts.toLocalIterator():
        found[part - 1] = np.frombuffer(held, dtype=np.uint8)
    return found.reshape(-1)


def count_spelled(texts: DataFrame, shorter: DataFrame, length: int, min_count: int) -> DataFrame:
    """The same phrases of ``length`` words as by a trie of the ``shorter`` ones, however many these are."""
    shared = texts.sparkSession.sparkContext.broadcast(build_filter(shorter, length - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        bits = 8 * len(held)
        for lang, spelled in words_by_language(batch.to_pandas() for batch in batches):
            numbers, words = number_words(spelled)
            slots = filter_slots(lang, numbers, words, length - 1, bits.bit_length() - 1)
            known = (held[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            both = known[:-1] & known[1:]
            inside = numbers != words.index(b".").as_py()
            for step in range(length):
                both &= inside[step:step + len(both)]
            places = np.flatnonzero(both)
            phrase = numbers[places]
            for step in range(1, length):
                phrase = pd.factorize(phrase * len(words) + numbers[places + step])[0]
            first = np.empty(phrase.max(initial=-1) + 1, dtype=np.int64)
            first[phrase] = places
            parts = [words.take(pa.array(numbers[first + step])) for step in range(length)]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(first), pa.string()),
                                              "phrase": pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())),
                                              "f": np.bincount(phrase, minlength=len(first))})

    return (texts.mapInArrow(count, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
            .where(F.col("f") >= min_count).select("lang", F.col("phrase").cast("string").alias("phrase"), "f"))


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, phrase, f, words) with at least ``min_count`` occurrences, and words per language."""
    words = materialise(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    longest = materialise(words.where(F.col("f") >= min_count), "phrases")
    found = longest.withColumn("words", F.lit(1))
    for length in range(2, max_words + 1):
        space = longest.agg(F.sum(F.octet_length("phrase") + 64)).first()[0]
        if not space:
            break
        if space <= TRIE_BYTES:
            trie = build_trie([(r.lang, r.phrase.encode(), True, True) for r in longest.toLocalIterator()])
            longer = count_longer(texts, trie, min_count)
        else:
            longer = count_spelled(texts, longest, length, min_count)
        longest = materialise(longer, "phrases")
        found = found.union(longest.withColumn("words", F.lit(length)))
    return found, totals


def cut(phrase: str, start: str, words: str) -> Column:
    """SQL expression for ``words`` words of the phrase from word ``start`` (from 0) on."""
    return F.expr(f"substring_index(substring_index({phrase}, ' ', {start} + {words}), ' ', -({words}))")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases of 2 to ``max_words`` words with ``a`` >= ``min_count`` occurrences: ``lang``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``.

    Of all cuts in two parts with ``l`` and ``r`` occurrences, the one with the lowest score
    floor(1000 a n / (l r)) counts, the first of equal ones; ``n`` is the number of words of the
    language. Phrases are dropped if at least ``absorbed_percent`` of their occurrences lie in one
    longer phrase. NULL languages count as ``und``, NULL and empty texts have no words, repeated rows
    count every time, and an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    phrases, totals = frequent_phrases(texts, max_words, min_count)
    longer = phrases.where("words > 1")

    cuts = (longer.join(totals, "lang").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumns({"first": cut("phrase", "0", "k"), "rest": cut("phrase", "k", "words - k")}))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", F.col("f").alias("a"), "n")
              .agg(F.min(F.struct(F.expr(SCORE_SQL).alias("score"), "k", "l", "r")).alias("best")))

    inner = (longer.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(0, words - size)")))
             .groupBy("lang", cut("phrase", "start", "size").alias("phrase")).agg(F.max("f").alias("within")))
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("within") < absorbed_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def best_phrases(mined: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language with their ``rank``; ties by occurrences, then spelling."""
    return top_k_per_group(mined, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], most, "rank")
