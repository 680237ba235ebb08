"""The recommendation publishing jobs and their daily data-quality checks.

* lowest-rated recommendation per outlet and update day (stored by day);
* recent recommendations enriched with the business line (stored by creation day, business);
* freshness of the recommendations on the run day;
* repeated product ids in the slim product list;
* product groups with several brand-packs inside one business;
* the alert rows of the three checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from recoflow.operators.checks import (alert_when_rows, alert_when_stale, dependency_violations,
                                       duplicate_keys, freshness)
from recoflow.operators.filters import lookback, since as since_filter
from recoflow.operators.joins import enrich
from recoflow.operators.ranking import first_per_group, sort_report
from recoflow.sources.tables import RECOMMENDATION_COLUMNS

DEFAULT_SINCE = dt.date(2023, 5, 12)
DEFAULT_DAYS = 14
DEFAULT_BUSINESS = "CZA"

MIN_RATING_COLUMNS = ["poc_code", "HIGH_pid", "rating", "recommendation_ts", "LAST_UPDATE"]
# Lowest rating first (NULL below every number, NaN above), then the smaller group, then the
# earlier scoring time; rows still tied are equal in every output column.
MIN_RATING_ORDER = ["rating", "HIGH_pid", "recommendation_ts"]
BRAND_PACK_COLUMNS = ["SKU_ID", "HIGH_pid", "product_desc", "brand_family", "brand_pack"]


def min_rating_per_poc(recs: DataFrame, since: dt.date | str = DEFAULT_SINCE) -> DataFrame:
    """The lowest-rated recommendation for each (poc_code, LAST_UPDATE) on or after ``since``."""
    kept = since_filter(recs, "LAST_UPDATE", since)
    return first_per_group(kept, ["poc_code", "LAST_UPDATE"], MIN_RATING_ORDER).select(*MIN_RATING_COLUMNS)


MIN_RATING_PER_POC_SQL = """
SELECT poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE
FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) AS pos
      FROM recommendations WHERE LAST_UPDATE >= DATE '2023-05-12') r
WHERE pos = 1
"""


def recent_recommendations(recs: DataFrame, hpid_info: DataFrame, as_of: dt.date | str,
                           days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows created on or after ``as_of - days`` (no upper bound), with their business line.

    A row appears once per dimension row of its group, or once with a NULL business.
    """
    kept = lookback(recs, "CREATED_DATE", as_of, days)
    return enrich(kept, hpid_info, ["HIGH_pid"], ["business"]).select(*RECOMMENDATION_COLUMNS, "business")


RECENT_RECOMMENDATIONS_SQL = """
SELECT r.*, h.business
FROM recommendations r LEFT JOIN hpid_info h ON r.HIGH_pid = h.HIGH_pid
WHERE r.CREATED_DATE >= (SELECT max(LAST_UPDATE) FROM recommendations) - 14
"""


def recommendation_freshness(recs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row: rows and distinct outlets updated on ``as_of``, stale when there are none."""
    return freshness(recs, "LAST_UPDATE", "poc_code", as_of, "distinct_pocs")


RECOMMENDATION_FRESHNESS_SQL = """
WITH d AS (SELECT max(LAST_UPDATE) AS as_of FROM recommendations)
SELECT (SELECT as_of FROM d) AS check_date, COUNT(*) AS row_count,
       COUNT(DISTINCT poc_code) AS distinct_pocs, COUNT(*) = 0 AS is_stale
FROM recommendations WHERE LAST_UPDATE = (SELECT as_of FROM d)
"""


def duplicate_products(product_slim: DataFrame) -> DataFrame:
    """Every pid (NULL included) occurring in two or more rows, with its row count."""
    return duplicate_keys(product_slim, ["pid"])


DUPLICATE_PRODUCTS_SQL = """
SELECT pid, COUNT(*) AS count FROM product_slim GROUP BY pid HAVING COUNT(*) > 1
"""


def brand_pack_conflicts(products: DataFrame, business: str = DEFAULT_BUSINESS) -> DataFrame:
    """All product rows of the groups that carry several brand-packs within ``business``.

    Conflicts are found among the rows of the business (NULL brand_pack is a value) and then
    reported for the whole table, sorted by brand_family then SKU_ID, NULLs first.
    """
    rows = dependency_violations(products, ["HIGH_pid"], ["brand_pack"],
                                 scope=F.col("business") == F.lit(business))
    return sort_report(rows.select(*BRAND_PACK_COLUMNS), "brand_family", "SKU_ID")


BRAND_PACK_CONFLICTS_SQL = """
SELECT SKU_ID, HIGH_pid, product_desc, brand_family, brand_pack
FROM products
WHERE HIGH_pid IN (
    SELECT HIGH_pid
    FROM (SELECT DISTINCT HIGH_pid, brand_pack FROM products WHERE business = 'CZA') d
    GROUP BY HIGH_pid HAVING COUNT(*) > 1)
ORDER BY brand_family NULLS FIRST, SKU_ID NULLS FIRST
"""


def data_quality_violations(recs: DataFrame, product_slim: DataFrame, products: DataFrame,
                            as_of: dt.date | str) -> dict[str, DataFrame]:
    """The result of each daily check, by check name."""
    return {
        "recommendation_freshness": recommendation_freshness(recs, as_of),
        "duplicate_products": duplicate_products(product_slim),
        "brand_pack_conflicts": brand_pack_conflicts(products, DEFAULT_BUSINESS),
    }


def data_quality_alerts(recs: DataFrame, product_slim: DataFrame, products: DataFrame,
                        as_of: dt.date | str) -> DataFrame:
    """One alert row per failing daily check for ``as_of``; none for a passing check."""
    checks = data_quality_violations(recs, product_slim, products, as_of)
    return (alert_when_stale(checks["recommendation_freshness"], "recommendation_freshness", as_of)
            .unionByName(alert_when_rows(checks["duplicate_products"], "duplicate_products", as_of))
            .unionByName(alert_when_rows(checks["brand_pack_conflicts"], "brand_pack_conflicts", as_of)))


DATA_QUALITY_ALERTS_SQL = """
WITH d AS (SELECT max(LAST_UPDATE) AS as_of FROM recommendations),
fresh AS (SELECT COUNT(*) AS n FROM recommendations WHERE LAST_UPDATE = (SELECT as_of FROM d)),
dup AS (SELECT COUNT(*) AS n FROM (SELECT pid FROM product_slim GROUP BY pid HAVING COUNT(*) > 1) x),
bp AS (SELECT COUNT(*) AS n FROM products WHERE HIGH_pid IN (
         SELECT HIGH_pid FROM (SELECT DISTINCT HIGH_pid, brand_pack FROM products WHERE business = 'CZA') q
         GROUP BY HIGH_pid HAVING COUNT(*) > 1)),
failing AS (
  SELECT 'recommendation_freshness' AS check_name, CAST(0 AS BIGINT) AS observed FROM fresh WHERE n = 0
  UNION ALL SELECT 'duplicate_products', n FROM dup WHERE n > 0
  UNION ALL SELECT 'brand_pack_conflicts', n FROM bp WHERE n > 0)
SELECT check_name, (SELECT as_of FROM d) AS check_date, observed,
       check_name || ' failed for ' || strftime((SELECT as_of FROM d), '%Y-%m-%d')
         || ': observed ' || CAST(observed AS VARCHAR) AS message
FROM failing
"""
