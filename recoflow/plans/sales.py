"""Reports for the sales force and for comparing models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from recoflow.functions.dates import as_date
from recoflow.functions.labels import normalise_label
from recoflow.functions.values import number_or_null


def active_entries(master: DataFrame, key: str, version: str, names: list[str]) -> DataFrame:
    """Active keys of a master table with names from their latest rows (the smallest, if they differ)."""
    latest = F.max(version).over(Window.partitionBy(key))
    return (master.where(F.col(key).isNotNull()).withColumn("_latest", latest).where(F.col(version) == F.col("_latest"))
            .groupBy(key).agg(F.max(F.coalesce("is_active", F.lit(False))).alias("_active"),
                              *[F.min(name).alias(name) for name in names])
            .where("_active").drop("_active"))


def outlet_visit_list(recs: DataFrame, pocs: DataFrame, product_slim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active products recommended to active outlets on the run day, with readable names."""
    pairs = (recs.where((F.col("LAST_UPDATE") == F.lit(as_date(as_of))) & F.col("poc_code").isNotNull()
                        & F.col("pid").isNotNull())
             .groupBy("poc_code", "pid").agg(F.min(number_or_null("rating")).alias("rating"),
                                             F.max("quantity").alias("quantity")))
    return (pairs.join(active_entries(pocs, "poc_code", "updated_at", ["poc_name", "zone"]), "poc_code")
            .join(active_entries(product_slim, "pid", "loaded_at", ["sku_name"]), "pid")
            .select("poc_code", "poc_name", "zone", "pid", "sku_name", "rating", "quantity"))


OUTLET_VISIT_LIST_SQL = """
WITH p AS (SELECT poc_code, MIN(poc_name) AS poc_name, MIN(zone) AS zone
           FROM (SELECT *, MAX(updated_at) OVER (PARTITION BY poc_code) AS m FROM pocs)
           WHERE updated_at = m GROUP BY poc_code HAVING bool_or(COALESCE(is_active, false))),
s AS (SELECT pid, MIN(sku_name) AS sku_name
      FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY pid) AS m FROM product_slim)
      WHERE loaded_at = m GROUP BY pid HAVING bool_or(COALESCE(is_active, false)))
SELECT r.poc_code, p.poc_name, p.zone, r.pid, s.sku_name,
       MIN(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS rating, MAX(r.quantity) AS quantity
FROM recommendations r JOIN p ON r.poc_code = p.poc_code JOIN s ON r.pid = s.pid
WHERE r.LAST_UPDATE = (SELECT MAX(LAST_UPDATE) FROM recommendations)
GROUP BY r.poc_code, p.poc_name, p.zone, r.pid, s.sku_name
"""


def visit_list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the visit list ``before`` into ``after``: pairs of outlet and product to add, remove or change."""
    old = before.select("poc_code", "pid", F.struct("*").alias("old"))
    new = after.select("poc_code", "pid", F.struct("*").alias("new"))
    either = lambda name: F.coalesce(f"new.{name}", f"old.{name}").alias(name)
    differ = ~(F.col("old.rating").eqNullSafe(F.col("new.rating")) & F.col("old.quantity").eqNullSafe(F.col("new.quantity")))
    only = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differ, "changed")
    return (old.join(new, ["poc_code", "pid"], "full").withColumn("change", only).where(F.col("change").isNotNull())
            .select("poc_code", "pid", "change", either("poc_name"), either("zone"), either("sku_name"),
                    F.col("old.rating").alias("old_rating"), F.col("old.quantity").alias("old_quantity"),
                    "new.rating", "new.quantity"))


def model_head_to_head(recs: DataFrame) -> DataFrame:
    """Per pair of models: how they rate the same products for the same outlets on the same day."""
    case = ["poc_code", "pid", "LAST_UPDATE"]
    rated = recs.withColumn("_rating", number_or_null("rating"))
    for column in [*case, "model_type", "_rating"]:
        rated = rated.where(F.col(column).isNotNull())
    # The latest rating counts; of several at that time the smallest.
    latest = F.max(F.struct(F.coalesce("recommendation_ts", F.lit("0001-01-01").cast("timestamp_ntz")), -F.col("_rating")))
    ratings = rated.groupBy(*case, normalise_label("model_type").alias("model")).agg((-latest["col2"]).alias("rating"))
    renamed = lambda side: ratings.select(*case, F.col("model").alias(f"model_{side}"), F.col("rating").alias(side))
    both = renamed("a").join(renamed("b"), case).where("model_a < model_b")
    total = lambda condition: F.count_if(condition).cast("long")
    return both.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"),
        total(F.col("a") > F.col("b")).alias("a_higher"), total(F.col("b") > F.col("a")).alias("b_higher"))


MODEL_HEAD_TO_HEAD_SQL = """
WITH r AS (SELECT DISTINCT ON (poc_code, pid, LAST_UPDATE, model) poc_code, pid, LAST_UPDATE,
                  lower(regexp_replace(model_type, '^\\s+|\\s+$', '', 'g')) AS model, rating
           FROM recommendations
           WHERE poc_code IS NOT NULL AND pid IS NOT NULL AND LAST_UPDATE IS NOT NULL AND model_type IS NOT NULL
             AND rating IS NOT NULL AND NOT isnan(rating)
           ORDER BY poc_code, pid, LAST_UPDATE, model, recommendation_ts DESC NULLS LAST, rating)
SELECT a.model AS model_a, b.model AS model_b, COUNT(*) AS cases, AVG(a.rating) AS mean_a, AVG(b.rating) AS mean_b,
       COUNT(*) FILTER (a.rating > b.rating) AS a_higher, COUNT(*) FILTER (b.rating > a.rating) AS b_higher
FROM r a JOIN r b USING (poc_code, pid, LAST_UPDATE) WHERE a.model < b.model GROUP BY 1, 2
"""
