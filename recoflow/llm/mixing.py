"""Mixing sources to target weights.

Every source gets a target number of words from its weight. Its documents are counted by exact
length, so choosing some that add up to the target is a subset-sum problem over a short table of
lengths: most of the budget is dealt to all lengths in proportion, and a bounded knapsack fills the
rest exactly, or as nearly as whole documents can. Which documents of a length are taken is decided
by a seeded hash, so reruns agree.

Only ids, sources and lengths are shuffled. The table of lengths is solved per source in the
executors; a source of S words has at most about sqrt(2 S) different lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from recoflow.llm.text import utf8
from recoflow.operators.numbering import number_rows
from recoflow.sources.scratch import materialise

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
KNAPSACK_WORDS = 10_000         # of a source's budget, left for the exact search
SEED = 42


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between white space; NULL has none."""
    return pd.Series([len(utf8(t).split()) for t in texts], dtype="int64")


def knapsack(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each size to take, so that their words come as near ``budget`` as possible.

    Bit s of ``reachable`` says whether some choice adds up to s. Sums up to twice the budget are
    looked at, as none beyond is nearer than taking nothing.
    """
    taken, reachable, steps = [0] * len(sizes), 1, []
    within = (1 << 2 * budget + 1) - 1
    for place in sorted(range(len(sizes)), key=lambda i: sizes[i]):
        left, copies = min(counts[place], 2 * budget // max(1, sizes[place])), 1
        while left > 0 and sizes[place] > 0 and not reachable >> budget & 1:
            copies = min(copies, left)
            new = (reachable << copies * sizes[place]) & within & ~reachable
            if new:
                steps.append((new, place, copies))
                reachable |= new
            left, copies = left - copies, 2 * copies
    below = (reachable & (1 << budget + 1) - 1).bit_length() - 1
    over = reachable >> budget
    above = budget + (over & -over).bit_length() - 1 if over else None
    total = below if above is None or budget - below <= above - budget else above
    # A sum was first reached by one step, from a sum that earlier steps had reached.
    for new, place, copies in reversed(steps):
        if new >> total & 1:
            taken[place] += copies
            total -= copies * sizes[place]
    return taken


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """Documents to take of each size, at most ``counts``, with words near ``budget``."""
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget <= 0 or total <= budget:
        return list(counts) if budget > 0 else [0] * len(counts)
    taken = [c * budget // total if s else 0 for s, c in zip(sizes, counts)]
    rest = budget - sum(s * t for s, t in zip(sizes, taken))
    for place in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if taken[place] < counts[place] and 0 < sizes[place] <= rest - KNAPSACK_WORDS:
            taken[place] += 1
            rest -= sizes[place]
    more = knapsack(sizes, [c - t for c, t in zip(counts, taken)], rest)
    return [t + m for t, m in zip(taken, more)]


def source_targets(sources: DataFrame, weights: Sequence[int], total_share: float, max_copies: int) -> DataFrame:
    """``sources`` (source_key, source_size) with ``target``: shares by weight that stop at ``max_copies``
    times the source's size, the excess going to the others by weight."""
    ranked = number_rows(sources.withColumn("everything", F.lit(0)), ["everything"], ["source_key"], "place")
    weight = F.element_at(F.lit(list(weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    limited = materialise(ranked.select("source_key", "source_size", weight.cast("long").alias("weight"),
                                        (F.col("source_size") * max_copies).alias("most")), "source-weights")
    # The level (words per unit of weight) rises as sources reach their limit and drop out.
    budget = total_share * (limited.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        is_full = F.col("most") <= level * F.col("weight")
        found = limited.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("most"))).alias("words"),
                            F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if found.full == full or not found.weight:
            break
        full, level = found.full, (budget - (found.words or 0)) / found.weight
    target = F.least(F.col("most").cast("double"), level * F.col("weight")) if found.weight else F.col("most").cast("double")
    return limited.select("source_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and the ``copies`` of the document that the mix takes (0 to ``max_copies``).

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``total_share`` times
    all words. NULL and empty texts have size 0 and come along as often as whole copies of their source
    do. Rows with equal ids count one by one. An empty table gives no rows; other columns are ignored.
    """
    source = F.col(source_col).cast("string")
    # NULL sorts last and is a source of its own.
    key = F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))
    sized = materialise(docs.select(F.col(id_col).alias("id"), key.alias("source_key"), source.alias("source"),
                                    word_count(F.col(text_col).cast("string")).alias("size")), "document-sizes")
    lengths = materialise(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    sources = lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialise(source_targets(sources, weights, total_share, max_copies), "source-targets")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        words, target = int(rows["source_size"].iloc[0]), round(rows["target"].iloc[0])
        whole = target // words if words else 0
        extra = fit_budget(rows["size"].tolist(), rows["documents"].tolist(), target - whole * words)
        return rows[["source_key", "size", "source_size", "target"]].assign(whole=whole, extra=extra)

    chosen = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(
        choose, "source_key string, size long, source_size long, target double, whole int, extra long")
    return number_rows(sized, ["source_key", "size"], [seeded_order("id", seed), F.col("id")], "place").join(
        chosen, ["source_key", "size"]).select(
        "id", "source", "size", "source_size", "target",
        (F.col("whole") + (F.col("place") <= F.col("extra")).cast("int")).alias("copies"))


def seeded_order(column: str, seed: int) -> Column:
    """A fixed order of the values that looks random."""
    return F.xxhash64(F.lit(seed), F.col(column))
