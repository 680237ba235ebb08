"""Near-duplicate groups by SimHash.

A document's fingerprint has 64 bits; similar documents differ in few of them. Fingerprints within
a maximum distance d are found by the general pigeonhole principle: if the bits are split into
parts and part i may differ in t_i bits, no pair is missed as long as the sum of (t_i + 1) is
d + 1. Correlated bits share a part, and the t_i are chosen by dynamic programming so that the
estimated number of probes and candidates is smallest. Each fingerprint then looks up all values
within t_i bits of its own part i, and every candidate's full distance is checked in the join.

Equal fingerprints are searched once, so thousands of copies cost no more than one document. Rows
with a common fingerprint learn their group where they are and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from recoflow.llm.text import LOWER_BYTES, row_key, unused_name, utf8
from recoflow.operators.components import connected_components
from recoflow.sources.scratch import materialise

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PART_COUNTS = (2, 3, 4, 5)
CANDIDATE_COST = 0.2        # of checking a candidate, relative to one probe
COMMON_SHARE = 1_000        # a fingerprint of more than one row in this many is common


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text as a signed 64-bit number: each bit by majority over the shingles' hashes."""
    words = utf8(text).translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:first].tolist(), ends[-first:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds memory for very long texts
        votes += bit_matrix(hashes[at:at + 65_536]).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """One row of BITS zeros and ones per 64-bit value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for every two bits, how many have both set."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = bit_matrix(batch["fingerprint"].to_numpy(np.int64)).astype(np.float32)
            together, n = together + bits.T @ bits, n + len(bits)
        yield pd.DataFrame({"bit": np.arange(BITS), "n": n} | {f"b{i}": together[:, i] for i in range(BITS)})

    columns = ["n", *[f"b{i}" for i in range(BITS)]]
    sums = (prints.mapInPandas(count, "bit int, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bit").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("bit").toPandas())
    return (int(sums["n"].iloc[0]), sums[columns[1:]].to_numpy()) if len(sums) else (0, np.zeros((BITS, BITS)))


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, each with bits that are correlated."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < BITS // parts and free or left == 1 and free:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].mean(axis=1)))))
        groups.append(sorted(group))
    return groups


def close_share(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return np.cumsum(chance)


def allocate_thresholds(n: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts with the number of bits each may differ in, at the least estimated cost.

    Parts that need no search (threshold -1) are left out.
    """
    share = np.diag(together) / n
    differ = 2 * share * (1 - share)
    best, choice = np.inf, []
    for parts in PART_COUNTS:
        groups = correlated_parts(n, together, parts)
        # plans[s]: least cost of the parts so far with thresholds adding up to s, counting t + 1 each.
        plans = {0: (0.0, [])}
        for bits in groups:
            close = close_share(differ[bits], max_distance)
            cost = [0.0] + [n * sum(comb(len(bits), k) for k in range(t + 1)) + CANDIDATE_COST * n * n * close[t]
                            for t in range(max_distance + 1)]
            following: dict[int, tuple[float, list]] = {}
            for used, (so_far, plan) in plans.items():
                for more in range(max_distance + 2 - used):
                    total = so_far + cost[more]
                    if total < following.get(used + more, (np.inf,))[0]:
                        following[used + more] = (total, plan + [(bits, more - 1)])
            plans = following
        if plans[max_distance + 1][0] < best:
            best, choice = plans[max_distance + 1]
    return [(bits, t) for bits, t in choice if t >= 0]


def as_signed(bits: tuple[int, ...] | list[int]) -> int:
    """The 64-bit number with these bits set, as Spark's signed long."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most ``max_distance`` bits."""
    n, together = bit_statistics(prints)
    index = probes = None
    for number, (bits, threshold) in enumerate(allocate_thresholds(max(1, n), together, max_distance)):
        own = F.col("fingerprint").bitwiseAND(F.lit(as_signed(bits)))
        flips = [as_signed(c) for k in range(threshold + 1) for c in combinations(bits, k)]
        entry = prints.select(F.lit(number).alias("part"), own.alias("value"), F.col("fingerprint").alias("b"))
        probe = (prints.select("fingerprint", own.alias("own"), F.explode(F.lit(flips).cast("array<bigint>")).alias("flip"))
                 .select(F.lit(number).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("value"),
                         F.col("fingerprint").alias("a")))
        index, probes = (entry, probe) if index is None else (index.union(entry), probes.union(probe))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return (probes.alias("p").join(index.alias("i"), (F.col("p.part") == F.col("i.part"))
                                   & (F.col("p.value") == F.col("i.value")) & near)
            .select("a", "b").distinct())


def group_keys(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Per distinct row: its ``_key``, how many ``copies`` the table has, its ``fingerprint``, ``group``
    (named by one of its fingerprints) and ``component``."""
    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = materialise(docs.select(row_key(id_col, text_col).alias("_key"),
                                     fingerprints(F.col(text_col).cast("string")).alias("fingerprint")), "simhash")
    distinct = materialise(marked.groupBy("fingerprint").agg(
        F.min("_key.id").alias("first"), F.count(F.lit(1)).alias("n")), "simhash-distinct")
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_distance), "a", "b")
    # Only linked fingerprints need their group's smallest id looked up.
    members = linked.join(distinct, F.col("node") == F.col("fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = members.select("fingerprint", "component").join(smallest, "component")
    named = materialise(distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("component", "fingerprint").alias("group"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component")),
        "simhash-groups")
    rows = marked.groupBy("_key", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    # At most COMMON_SHARE fingerprints can be common, so these may be broadcast.
    is_common = F.col("n") > marked.count() / COMMON_SHARE
    common, others = F.broadcast(named.where(is_common).drop("n")), named.where(~is_common).drop("n")
    spread = rows.join(common.select("fingerprint"), "fingerprint", "left_anti").join(others, "fingerprint")
    return rows.join(common, "fingerprint").unionByName(spread)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with ``fingerprint`` (signed 64-bit) and ``component``, the group's smallest id.

    Texts without a word, NULL included, have fingerprint 0 and are compared like any other. Rows
    without an id belong to groups but never name one, so a group of such rows alone has the
    component NULL. Columns of ``docs`` named like a new column are replaced.
    """
    keys = group_keys(docs, id_col, text_col, shingle_words, max_distance).drop("group", "copies")
    key = unused_name(docs, "_key")
    return (docs.drop("fingerprint", "component").withColumn(key, row_key(id_col, text_col))
            .join(keys.withColumnRenamed("_key", key), key).drop(key))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The row with the smallest id of every near-duplicate group; of repeated rows one stays."""
    keys = group_keys(docs, id_col, text_col, shingle_words, max_distance)
    first = F.min(F.struct("_key", "copies")).alias("first")
    named = keys.where("_key.id IS NOT NULL").groupBy("group").agg(first)
    # Groups without any id keep a row all the same.
    nameless = keys.where("component IS NULL").groupBy("group").agg(first)
    chosen = materialise(named.union(nameless).select("first.*"), "simhash-kept")
    key = unused_name(docs, "_key")
    keyed, chosen = docs.withColumn(key, row_key(id_col, text_col)), chosen.withColumnRenamed("_key", key)
    # Only repeated rows need a look at each other; both joins read one shuffle of the documents.
    unique = keyed.join(chosen.where("copies = 1").select(key), key)
    repeated = keyed.join(chosen.where("copies > 1").select(key), key).dropDuplicates([key])
    return unique.union(repeated).drop(key)
