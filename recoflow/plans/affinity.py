"""Products recommended together and outlets that are recommended the same products."""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from recoflow.sources.scratch import materialise

MIN_SHARE = 0.002
MIN_SIMILARITY = 0.4
MIN_PRODUCTS = 5
MISSED_PAIRS = 0.02             # of the pairs that are only just similar enough
MAX_BANDS = 200
FEW_WORDS, MANY_WORDS = 2, 16    # of marks: sent with every band, and with the pairs that these let pass


def products_recommended_together(recs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all baskets hold.

    A basket is what one outlet is recommended on one day. MLlib's FP-growth mines the sets: it deals
    the baskets to tasks by their frequent products, so no task sees all of them.
    """
    known = F.col("poc_code").isNotNull() & F.col("pid").isNotNull() & F.col("LAST_UPDATE").isNotNull()
    baskets = materialise(recs.where(known).groupBy("poc_code", "LAST_UPDATE").agg(F.collect_set("pid").alias("products"))
                          .select("products"), "baskets")
    total = baskets.count()
    least = max(1, ceil(min_share * total) - 1)
    least += least / max(1, total) < min_share  # the product above may be rounded up
    mined = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(1, total))).fit(baskets).freqItemsets
    sets = materialise(mined.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets")), "product-sets")
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("pid"), (F.col("baskets") / total).alias("own"))
    by_chance = (sets.where(F.size("products") > 1).withColumn("pid", F.explode("products")).join(single, "pid")
                 .groupBy("products", "baskets").agg(F.array_sort(F.collect_list("own")).alias("own")))
    chance = F.aggregate("own", F.lit(1.0), lambda product, share: product * share)
    return by_chance.select("products", "baskets", (F.col("baskets") / total).alias("share"),
                            (F.col("baskets") / total / chance).alias("lift"))


def band_layout(min_similarity: float) -> tuple[int, int]:
    """Hashes per band and number of bands, so that a pair with ``min_similarity`` shares a band but for
    MISSED_PAIRS; the longer the bands, the fewer other pairs do."""
    bands = lambda size: ceil(log(MISSED_PAIRS) / log(1 - min(min_similarity, 0.99) ** size))
    size = max(s for s in range(1, 9) if s == 1 or bands(s) <= MAX_BANDS)
    return size, bands(size)


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def product_marks(words: int):
    """A function that gives a set of products as marks: bits of ``words`` 64-bit numbers, one set by each product."""
    @F.pandas_udf("array<bigint>")
    def marks(products: pd.Series) -> pd.Series:
        result = np.zeros((len(products), words * 64), dtype=bool)
        for row, ids in zip(result, products):
            row[mix(np.asarray(ids, dtype=np.int64).view(np.uint64)) % np.uint64(words * 64)] = True
        return pd.Series(list(np.packbits(result, axis=1).view(np.int64)))
    return marks


def jaccard(shared: Column, both: Column) -> Column:
    """Similarity of two sets that have ``both`` members in all, the shared ones counted twice."""
    return shared / (both - shared)


def may_reach(min_similarity: float, marks_a: list[Column], marks_b: list[Column]) -> Column:
    """Whether outlets a and b can be similar enough. Each mark that only one of them has stands for at
    least one product that the other lacks, so no similar pair is turned away."""
    alone = lambda x, y: sum(F.bit_count(p.bitwiseAND(F.bitwise_not(q))) for p, q in zip(x, y))
    shared = F.least(F.col("n_a") - alone(marks_a, marks_b), F.col("n_b") - alone(marks_b, marks_a))
    return jaccard(shared, F.col("n_a") + F.col("n_b")) >= min_similarity


def outlet_products(recs: DataFrame, min_products: int) -> DataFrame:
    """The outlets with at least ``min_products`` products, each with these, their number ``n`` and their marks."""
    products = F.array_sort(F.collect_set("pid")).alias("products")
    outlets = (recs.where(F.col("poc_code").isNotNull() & F.col("pid").isNotNull()).groupBy("poc_code").agg(products)
               .where(F.size("products") >= min_products))
    return materialise(outlets.select("*", F.size("products").alias("n"), product_marks(FEW_WORDS)("products").alias("few"),
                                      product_marks(MANY_WORDS)("products").alias("many")), "outlet-products")


def of_outlet(outlets: DataFrame, name: str, *columns: str) -> DataFrame:
    """``columns`` of the outlets, named for the outlet ``name`` of a pair."""
    return outlets.select(F.col("poc_code").alias(f"poc_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def likely_pairs(outlets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of outlets that share a band of MinHash values and aren't too different by their marks."""
    size, bands = band_layout(min_similarity)

    @F.pandas_udf("array<bigint>")
    def band_keys(products: pd.Series) -> pd.Series:
        seeds = mix(np.arange(1, size * bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys = []
        for ids in products:
            least = mix(mix(np.asarray(ids, dtype=np.int64).view(np.uint64))[:, None] ^ seeds).min(axis=0)
            key = np.zeros(bands, dtype=np.uint64)
            for column in least.reshape(bands, size).T:
                key = mix(key ^ column)
            keys.append(key.view(np.int64))
        return pd.Series(keys)

    few = [f"few{i}" for i in range(FEW_WORDS)]
    # Every band has hash functions of its own, so its keys need no band number.
    entries = materialise(outlets.select("poc_code", "n", *[F.col("few")[i].alias(name) for i, name in enumerate(few)],
                                         F.explode(band_keys("products")).alias("key")), "outlet-bands")
    side = lambda name: of_outlet(entries, name, "key", "n", *few).withColumnRenamed(f"key_{name}", "key")
    pairs = (side("a").join(side("b"), "key").where("poc_a < poc_b")
             .where(may_reach(min_similarity, *[[F.col(f"{word}_{name}") for word in few] for name in "ab"]))
             .select("poc_a", "poc_b").distinct())
    return (pairs.join(of_outlet(outlets, "a", "n", "many"), "poc_a").join(of_outlet(outlets, "b", "n", "many"), "poc_b")
            .where(may_reach(min_similarity, *[[F.col(f"many_{name}")[i] for i in range(MANY_WORDS)] for name in "ab"]))
            .select("poc_a", "poc_b"))


def similar_outlets(recs: DataFrame, min_similarity: float = MIN_SIMILARITY, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Pairs of outlets whose recommended products overlap by at least ``min_similarity`` (Jaccard).

    Likely pairs are compared exactly, so a pair may be missed, but none is listed wrongly. Only they
    are sent to where both outlets' products meet.
    """
    outlets = outlet_products(recs, min_products)
    shared = F.size(F.array_intersect("products_a", "products_b")).cast("long")
    return (likely_pairs(outlets, min_similarity).join(of_outlet(outlets, "b", "n", "products"), "poc_b")
            .join(of_outlet(outlets, "a", "n", "products"), "poc_a")
            .select("poc_a", "poc_b", shared.alias("shared"), (F.col("n_a") + F.col("n_b")).alias("_both"))
            .withColumn("similarity", jaccard(F.col("shared"), F.col("_both")))
            .where(F.col("similarity") >= min_similarity).drop("_both"))
