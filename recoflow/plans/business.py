"""Business-line views of recommendations, JSON-derived campaign reports, ranking variants of
the minimum-rating job and product-level reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from recoflow.functions.supplemental import with_supplemental
from recoflow.functions.values import number_or_null, row_total
from recoflow.operators.filters import since as since_filter
from recoflow.operators.ranking import first_per_group, top_k_per_group
from recoflow.plans import core
from recoflow.sources.tables import PRODUCT_SLIM_COLUMNS, RECOMMENDATION_COLUMNS



def business_daily_summary(recs: DataFrame, hpid_info: DataFrame, as_of: dt.date | str,
                           days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Per creation day and business over the recent window: rows, outlets, groups, mean rating."""
    recent = core.recent_recommendations(recs, hpid_info, as_of, days)
    return (recent.groupBy("CREATED_DATE", "business")
            .agg(row_total().alias("rows"), F.count_distinct("poc_code").alias("outlets"),
                 F.count_distinct("HIGH_pid").alias("groups"),
                 F.avg(number_or_null("rating")).alias("mean_rating")))


BUSINESS_DAILY_SUMMARY_SQL = """
SELECT r.CREATED_DATE, h.business, COUNT(*) AS "rows", COUNT(DISTINCT r.poc_code) AS outlets,
       COUNT(DISTINCT r.HIGH_pid) AS "groups", AVG(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS mean_rating
FROM recommendations r LEFT JOIN hpid_info h ON r.HIGH_pid = h.HIGH_pid
WHERE r.CREATED_DATE >= (SELECT max(LAST_UPDATE) FROM recommendations) - 14
GROUP BY 1, 2
"""


def top_groups_per_business(recs: DataFrame, hpid_info: DataFrame, as_of: dt.date | str,
                            days: int = core.DEFAULT_DAYS, n: int = 5) -> DataFrame:
    """The ``n`` product groups reaching most outlets in each business over the recent window."""
    recent = core.recent_recommendations(recs, hpid_info, as_of, days)
    per_group = (recent.where(F.col("HIGH_pid").isNotNull())
                 .groupBy("business", "HIGH_pid")
                 .agg(F.count_distinct("poc_code").alias("outlets"), row_total().alias("rows")))
    ranked = top_k_per_group(per_group, ["business"], [F.col("outlets").desc(), F.col("HIGH_pid").asc()],
                             n, "rank")
    return ranked.select("business", F.col("rank").cast("int"), "HIGH_pid", "outlets", "rows")


TOP_GROUPS_PER_BUSINESS_SQL = """
WITH g AS (SELECT h.business, r.HIGH_pid, COUNT(DISTINCT r.poc_code) AS outlets, COUNT(*) AS "rows"
           FROM recommendations r LEFT JOIN hpid_info h ON r.HIGH_pid = h.HIGH_pid
           WHERE r.CREATED_DATE >= (SELECT max(LAST_UPDATE) FROM recommendations) - 14 AND r.HIGH_pid IS NOT NULL
           GROUP BY 1, 2)
SELECT business, CAST(rank AS INTEGER) AS rank, HIGH_pid, outlets, "rows"
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY business ORDER BY outlets DESC, HIGH_pid) AS rank FROM g) x
WHERE rank <= 5
"""


def min_rating_per_poc_for_business(recs: DataFrame, hpid_info: DataFrame,
                                    business: str = core.DEFAULT_BUSINESS,
                                    since: dt.date | str = core.DEFAULT_SINCE) -> DataFrame:
    """The minimum-rating job restricted to product groups the dimension assigns to ``business``.

    The groups of the business are a semi-join, so a group listed twice keeps each row once.
    """
    groups = (hpid_info.where((F.col("business") == F.lit(business)) & F.col("HIGH_pid").isNotNull())
              .select("HIGH_pid").distinct())
    kept = since_filter(recs, "LAST_UPDATE", since).join(groups, "HIGH_pid", "left_semi")
    return first_per_group(kept, ["poc_code", "LAST_UPDATE"], core.MIN_RATING_ORDER).select(
        *core.MIN_RATING_COLUMNS)


MIN_RATING_PER_POC_FOR_BUSINESS_SQL = """
SELECT poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE
FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) AS pos
      FROM recommendations
      WHERE LAST_UPDATE >= DATE '2023-05-12'
        AND HIGH_pid IN (SELECT HIGH_pid FROM hpid_info WHERE business = 'CZA')) r
WHERE pos = 1
"""


def lowest_k_per_poc(recs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest-rated distinct recommendations per outlet and update day, ranked.

    Exact repeats are removed first (a hash over all columns, immune to a hot outlet); the
    ranking then keeps at most ``k`` rows per group in each task before its shuffle.
    """
    distinct = recs.select(*RECOMMENDATION_COLUMNS).distinct().where(F.col("LAST_UPDATE").isNotNull())
    ranked = top_k_per_group(distinct, ["poc_code", "LAST_UPDATE"],
                             ["rating", "HIGH_pid", "recommendation_ts", "pid"], k, "pos")
    return ranked.select("poc_code", "LAST_UPDATE", F.col("pos").cast("int"), "HIGH_pid", "rating",
                         "recommendation_ts", "pid")


LOWEST_K_PER_POC_SQL = """
SELECT poc_code, LAST_UPDATE, CAST(pos AS INTEGER) AS pos, HIGH_pid, rating, recommendation_ts, pid
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY poc_code, LAST_UPDATE
        ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST, pid NULLS FIRST) AS pos
      FROM (SELECT DISTINCT * FROM recommendations WHERE LAST_UPDATE IS NOT NULL) d) r
WHERE pos <= 3
"""


def supplemental_parsed(recs: DataFrame) -> DataFrame:
    """reason, campaign and rank read from each row's JSON text; invalid text gives NULLs."""
    return with_supplemental(recs).select("poc_code", "pid", "LAST_UPDATE", "reason", "campaign", "rec_rank", "valid_json")


_SUPPLEMENTAL_SQL_FIELDS = """
  CASE WHEN json_type(js, '$.reason') = 'VARCHAR' THEN json_extract_string(js, '$.reason') END AS reason,
  CASE WHEN json_type(js, '$.campaign') = 'VARCHAR' THEN json_extract_string(js, '$.campaign') END AS campaign,
  CASE WHEN json_type(js, '$.rank') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(js, '$.rank') AS INTEGER) END AS rec_rank,
  js IS NOT NULL AS valid_json"""
# Text that is a complete JSON object, else NULL, so the JSON functions never see bad text.
_VALID_OBJECT_SQL = "CASE WHEN json_valid(supplemental) AND json_type(supplemental) = 'OBJECT' THEN supplemental END AS js"

SUPPLEMENTAL_PARSED_SQL = f"""
SELECT poc_code, pid, LAST_UPDATE, {_SUPPLEMENTAL_SQL_FIELDS}
FROM (SELECT *, {_VALID_OBJECT_SQL} FROM recommendations) r
"""


def campaign_reach(recs: DataFrame) -> DataFrame:
    """Per update day and campaign (NULL for rows without a readable one): rows, outlets, reasons."""
    return (with_supplemental(recs.where(F.col("LAST_UPDATE").isNotNull()))
            .groupBy("LAST_UPDATE", "campaign")
            .agg(row_total().alias("rows"), F.count_distinct("poc_code").alias("outlets"),
                 F.count_distinct("reason").alias("reasons")))


CAMPAIGN_REACH_SQL = f"""
SELECT LAST_UPDATE, campaign, COUNT(*) AS "rows", COUNT(DISTINCT poc_code) AS outlets,
       COUNT(DISTINCT reason) AS reasons
FROM (SELECT LAST_UPDATE, poc_code, {_SUPPLEMENTAL_SQL_FIELDS}
      FROM (SELECT *, {_VALID_OBJECT_SQL} FROM recommendations WHERE LAST_UPDATE IS NOT NULL) r) p
GROUP BY 1, 2
"""


def product_reach(recs: DataFrame, product_slim: DataFrame) -> DataFrame:
    """Per recommended product: rows, outlets, days, mean rating, and whether it is listed."""
    per_pid = (recs.where(F.col("pid").isNotNull())
               .groupBy("pid")
               .agg(row_total().alias("rows"), F.count_distinct("poc_code").alias("outlets"),
                    F.count_distinct("LAST_UPDATE").alias("days"),
                    F.avg(number_or_null("rating")).alias("mean_rating")))
    listed = (product_slim.where(F.col("pid").isNotNull()).select("pid").distinct()
              .withColumn("listed", F.lit(True)))
    return (per_pid.join(listed, "pid", "left")
            .select("pid", "rows", "outlets", "days", "mean_rating",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


PRODUCT_REACH_SQL = """
SELECT pid, COUNT(*) AS "rows", COUNT(DISTINCT poc_code) AS outlets, COUNT(DISTINCT LAST_UPDATE) AS days,
       AVG(CASE WHEN NOT isnan(rating) THEN rating END) AS mean_rating,
       EXISTS (SELECT 1 FROM product_slim s WHERE s.pid = r.pid) AS listed
FROM recommendations r WHERE pid IS NOT NULL GROUP BY pid
"""

def latest_load_order() -> list:
    """Latest load first; a fixed order on the other columns makes ties repeatable."""
    return [F.col("loaded_at").desc_nulls_last()] + [
        c for c in PRODUCT_SLIM_COLUMNS if c not in ("pid", "loaded_at")]


def product_slim_current(product_slim: DataFrame) -> DataFrame:
    """The latest load of each product id (NULL pids left out); no pid twice."""
    return first_per_group(product_slim.where(F.col("pid").isNotNull()), ["pid"],
                           latest_load_order()).select(*PRODUCT_SLIM_COLUMNS)


PRODUCT_SLIM_CURRENT_SQL = """
SELECT pid, sku_name, brand, container, volume_ml, is_active, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pid ORDER BY loaded_at DESC NULLS LAST, sku_name NULLS FIRST,
        brand NULLS FIRST, container NULLS FIRST, volume_ml NULLS FIRST, is_active NULLS FIRST) AS pos
      FROM product_slim WHERE pid IS NOT NULL) p
WHERE pos = 1
"""
