"""Cheap approximate summaries and sampling over the whole history.

Each runs as one aggregation with map-side combining (HyperLogLog++ sketches, quantile
summaries), so the shuffle carries a small sketch per group and task, not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recoflow.functions.values import number_or_null, row_total
from recoflow.operators.ranking import top_n
from recoflow.sources.tables import RECOMMENDATION_COLUMNS

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_pocs_per_day(recs: DataFrame) -> DataFrame:
    """Per update day: exact rows and an estimate of distinct outlets."""
    return (recs.where(F.col("LAST_UPDATE").isNotNull())
            .groupBy("LAST_UPDATE")
            .agg(row_total().alias("rows"), F.approx_count_distinct("poc_code", DISTINCT_RSD).alias("approx_pocs")))


def approx_rating_quantiles_by_model(recs: DataFrame) -> DataFrame:
    """Per raw model label: numeric ratings and their approximate 50th, 90th, 99th percentiles."""
    q = F.percentile_approx(number_or_null("rating"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (recs.groupBy("model_type")
            .agg(F.count(number_or_null("rating")).alias("n"), q.alias("_q"))
            .select("model_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_products(recs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recommended products with their row counts, ranked.

    Products are a bounded catalogue, so the per-product count, combined map-side, costs one
    small shuffle and the counts are exact, which satisfies any error bound. The global top
    ``n`` keeps at most ``n`` rows per partition before its merge.
    """
    counts = recs.where(F.col("pid").isNotNull()).groupBy("pid").agg(row_total().alias("est_rows"))
    return top_n(counts, [F.col("est_rows").desc(), F.col("pid").asc()], n).select("rank", "pid", "est_rows")


APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY est_rows DESC, pid) AS INTEGER) AS rank, pid, est_rows
FROM (SELECT pid, COUNT(*) AS est_rows FROM recommendations WHERE pid IS NOT NULL GROUP BY pid) c
QUALIFY rank <= 20
"""


def sample_recommendations_per_day(recs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return recs.select(*RECOMMENDATION_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)
