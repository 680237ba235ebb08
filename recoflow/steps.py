"""Single steps of the jobs, each runnable on its own over a data folder.

Every function takes ``(spark, data_dir)`` plus optional parameters and applies one building
block (a scan, a sink, a filter, a join, an aggregate, a ranking, a scalar function or a
check) to the real tables, so each block can be run, timed and checked in isolation.
Steps that write take an ``output_path``; without one they write to a new folder under the
shared checkpoint root and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recoflow import jobs
from recoflow.functions.alerts import alert_message
from recoflow.functions.dates import days_before, to_day
from recoflow.functions.values import is_number
from recoflow.operators.checks import count_distinct, dependency_violations, duplicate_keys, freshness, group_count, row_count
from recoflow.operators.filters import equals, lookback, on_day, since
from recoflow.operators.joins import enrich, rows_for_keys
from recoflow.operators.numbering import number_rows
from recoflow.operators.ranking import first_per_group, sort_report
from recoflow.plans import core
from recoflow.session import scratch_path
from recoflow.sources.sinks import export_violations, overwrite_partitions, read_partitioned, read_violations
from recoflow.sources.tables import RECOMMENDATION_COLUMNS, Tables, read_table, table_path


def _out(spark: SparkSession, name: str, output_path: str | None) -> str:
    return output_path or scratch_path(spark, name)


def scan_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recommendations table (schema from the Parquet footers)."""
    return read_table(spark, table_path(data_dir, "recommendations"))


def publish_by_day(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the minimum-rating rows by LAST_UPDATE, replacing only the days present."""
    path = _out(spark, "publish_by_day", output_path)
    result = core.min_rating_per_poc(Tables(spark, data_dir).recommendations)
    overwrite_partitions(result, path, ["LAST_UPDATE"])
    return read_partitioned(spark, path, result.schema).select(*result.columns)


def publish_by_day_and_business(spark: SparkSession, data_dir: str, output_path: str | None = None,
                                as_of=None, days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Write the recent enriched rows by CREATED_DATE then business (leaf partitions replaced)."""
    path = _out(spark, "publish_by_day_and_business", output_path)
    result = jobs.recent_recommendations(spark, data_dir, as_of, days)
    overwrite_partitions(result, path, ["CREATED_DATE", "business"])
    by = ["CREATED_DATE", "business"]
    schema = result.select(*[c for c in result.columns if c not in by], *by).schema
    return read_partitioned(spark, path, schema).select(*result.columns)


def export_conflicts_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Export the brand-pack conflict rows as CSV with a header and read them back."""
    path = _out(spark, "export_conflicts_csv", output_path)
    result = core.brand_pack_conflicts(Tables(spark, data_dir).products)
    export_violations(result, path)
    return read_violations(spark, path, result.schema)


def project_min_rating_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the five columns of the minimum-rating output, in that order."""
    return Tables(spark, data_dir).recommendations.select(*core.MIN_RATING_COLUMNS)


def recommendations_since(spark: SparkSession, data_dir: str, cutoff=core.DEFAULT_SINCE) -> DataFrame:
    """Rows updated on or after a fixed day."""
    return since(Tables(spark, data_dir).recommendations, "LAST_UPDATE", cutoff)


def recommendations_in_lookback(spark: SparkSession, data_dir: str, as_of=None,
                                days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Rows created from ``days`` before the run day on, with no upper bound."""
    t = Tables(spark, data_dir)
    return lookback(t.recommendations, "CREATED_DATE", jobs.run_day(t, as_of), days)


def recommendations_on_day(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows updated on the run day."""
    t = Tables(spark, data_dir)
    return on_day(t.recommendations, "LAST_UPDATE", jobs.run_day(t, as_of))


def products_of_business(spark: SparkSession, data_dir: str, business: str = core.DEFAULT_BUSINESS) -> DataFrame:
    """Products of one business line, compared exactly."""
    return equals(Tables(spark, data_dir).products, "business", business)


def repeated_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id counts filtered on the aggregate (HAVING count > 1)."""
    return group_count(Tables(spark, data_dir).product_slim, ["pid"]).where(F.col("count") > 1)


def recommendations_with_rated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations with a computed column: whether the rating is a number."""
    return Tables(spark, data_dir).recommendations.withColumn("is_rated", is_number("rating"))


def enrich_all_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation with the business of its group (left join; repeats multiply)."""
    t = Tables(spark, data_dir)
    return enrich(t.recommendations, t.hpid_info, ["HIGH_pid"], ["business"]).select(*RECOMMENDATION_COLUMNS, "business")


def conflicting_group_rows(spark: SparkSession, data_dir: str, business: str = core.DEFAULT_BUSINESS) -> DataFrame:
    """Product rows of groups found in conflict within a business, fetched with a semi-join."""
    products = Tables(spark, data_dir).products
    scoped = products.where(F.col("business") == F.lit(business))
    offenders = (scoped.select("HIGH_pid", "brand_pack").distinct()
                 .groupBy("HIGH_pid").agg(F.count(F.lit(1)).alias("packs")).where("packs > 1"))
    return rows_for_keys(products, offenders, ["HIGH_pid"]).select(*core.BRAND_PACK_COLUMNS)


def product_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per product id of the slim list (NULL a key)."""
    return group_count(Tables(spark, data_dir).product_slim, ["pid"])


def recommendation_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of recommendation rows."""
    return row_count(Tables(spark, data_dir).recommendations)


def distinct_outlet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the exact number of distinct outlets with recommendations."""
    return count_distinct(Tables(spark, data_dir).recommendations, "poc_code", "distinct_pocs")


def brand_pack_pairs(spark: SparkSession, data_dir: str, business: str = core.DEFAULT_BUSINESS) -> DataFrame:
    """Distinct (group, brand-pack) pairs of a business; NULL is a value."""
    return products_of_business(spark, data_dir, business).select("HIGH_pid", "brand_pack").distinct()


def ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row numbered within its outlet and update day by rating (NULL first), group, time."""
    rows = Tables(spark, data_dir).recommendations.select(*core.MIN_RATING_COLUMNS)
    return number_rows(rows, ["poc_code", "LAST_UPDATE"], core.MIN_RATING_ORDER)


def sorted_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sorted by brand family then SKU, NULLs first."""
    products = Tables(spark, data_dir).products
    return sort_report(products.select(*core.BRAND_PACK_COLUMNS), "brand_family", "SKU_ID")


def lowest_rated_per_outlet_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one whole row per outlet and update day: the first by rating, group, time."""
    recs = Tables(spark, data_dir).recommendations
    rest = [c for c in RECOMMENDATION_COLUMNS if c not in ("poc_code", "LAST_UPDATE", *core.MIN_RATING_ORDER)]
    return first_per_group(recs, ["poc_code", "LAST_UPDATE"], core.MIN_RATING_ORDER + rest)


def recommendation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update and creation days of every row, read leniently as dates."""
    recs = Tables(spark, data_dir).recommendations
    types = {f.name: f.dataType for f in recs.schema.fields}
    return recs.select(to_day("LAST_UPDATE", types["LAST_UPDATE"]).alias("LAST_UPDATE"),
                       to_day("CREATED_DATE", types["CREATED_DATE"]).alias("CREATED_DATE"))


def lookback_starts(spark: SparkSession, data_dir: str, days: int = core.DEFAULT_DAYS) -> DataFrame:
    """For every update day, the first creation day its lookback window keeps."""
    recs = Tables(spark, data_dir).recommendations
    return (recs.where(F.col("LAST_UPDATE").isNotNull()).select("LAST_UPDATE").distinct()
            .select("LAST_UPDATE", days_before(F.col("LAST_UPDATE"), days).alias("window_start")))


def freshness_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert text for the freshness check of every update day, with the observed row count."""
    recs = Tables(spark, data_dir).recommendations
    daily = (recs.where(F.col("LAST_UPDATE").isNotNull())
             .groupBy(F.col("LAST_UPDATE").alias("check_date")).agg(F.count(F.lit(1)).alias("observed")))
    return daily.select("check_date", "observed",
                        alert_message(F.lit("recommendation_freshness"), F.col("check_date"),
                                      F.col("observed")).alias("message"))


def freshness_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The generic freshness check: rows and distinct outlets on the run day, staleness.

    An empty table is stale today."""
    t = Tables(spark, data_dir)
    return freshness(t.recommendations, "LAST_UPDATE", "poc_code", jobs.run_day(t, as_of))


def group_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uniqueness check on the group dimension key: each HIGH_pid listed more than once."""
    return duplicate_keys(Tables(spark, data_dir).hpid_info, ["HIGH_pid"])


def sku_group_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dependency check SKU_ID -> HIGH_pid: all product rows of SKUs with several groups."""
    return dependency_violations(Tables(spark, data_dir).products, ["SKU_ID"], ["HIGH_pid"])


SCAN_RECOMMENDATIONS_SQL = "SELECT * FROM recommendations\n"
PROJECT_MIN_RATING_COLUMNS_SQL = "SELECT poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE FROM recommendations\n"
RECOMMENDATIONS_SINCE_SQL = "SELECT * FROM recommendations WHERE LAST_UPDATE >= DATE '2023-05-12'\n"
RECOMMENDATIONS_IN_LOOKBACK_SQL = """
SELECT * FROM recommendations WHERE CREATED_DATE >= (SELECT max(LAST_UPDATE) FROM recommendations) - 14
"""
RECOMMENDATIONS_ON_DAY_SQL = """
SELECT * FROM recommendations WHERE LAST_UPDATE = (SELECT max(LAST_UPDATE) FROM recommendations)
"""
PRODUCTS_OF_BUSINESS_SQL = "SELECT * FROM products WHERE business = 'CZA'\n"
REPEATED_PRODUCT_IDS_SQL = "SELECT pid, COUNT(*) AS count FROM product_slim GROUP BY pid HAVING COUNT(*) > 1\n"
RECOMMENDATIONS_WITH_RATED_FLAG_SQL = """
SELECT *, rating IS NOT NULL AND NOT isnan(rating) AS is_rated FROM recommendations
"""
ENRICH_ALL_RECOMMENDATIONS_SQL = """
SELECT r.*, h.business FROM recommendations r LEFT JOIN hpid_info h ON r.HIGH_pid = h.HIGH_pid
"""
CONFLICTING_GROUP_ROWS_SQL = """
SELECT SKU_ID, HIGH_pid, product_desc, brand_family, brand_pack FROM products
WHERE HIGH_pid IN (SELECT HIGH_pid FROM (SELECT DISTINCT HIGH_pid, brand_pack FROM products WHERE business = 'CZA') d
                   GROUP BY HIGH_pid HAVING COUNT(*) > 1)
"""
PRODUCT_ID_COUNTS_SQL = "SELECT pid, COUNT(*) AS count FROM product_slim GROUP BY pid\n"
RECOMMENDATION_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM recommendations\n"
DISTINCT_OUTLET_COUNT_SQL = "SELECT COUNT(DISTINCT poc_code) AS distinct_pocs FROM recommendations\n"
BRAND_PACK_PAIRS_SQL = "SELECT DISTINCT HIGH_pid, brand_pack FROM products WHERE business = 'CZA'\n"
RANKED_RECOMMENDATIONS_SQL = """
SELECT poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE,
       ROW_NUMBER() OVER (PARTITION BY poc_code, LAST_UPDATE
                          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) AS pos
FROM recommendations
"""
SORTED_PRODUCT_REPORT_SQL = """
SELECT SKU_ID, HIGH_pid, product_desc, brand_family, brand_pack FROM products
ORDER BY brand_family NULLS FIRST, SKU_ID NULLS FIRST
"""
RECOMMENDATION_DAYS_SQL = "SELECT LAST_UPDATE, CREATED_DATE FROM recommendations\n"
LOOKBACK_STARTS_SQL = """
SELECT DISTINCT LAST_UPDATE, LAST_UPDATE - 14 AS window_start FROM recommendations WHERE LAST_UPDATE IS NOT NULL
"""
FRESHNESS_MESSAGES_SQL = """
SELECT LAST_UPDATE AS check_date, COUNT(*) AS observed,
       'recommendation_freshness failed for ' || strftime(LAST_UPDATE, '%Y-%m-%d') || ': observed '
         || CAST(COUNT(*) AS VARCHAR) AS message
FROM recommendations WHERE LAST_UPDATE IS NOT NULL GROUP BY LAST_UPDATE
"""
FRESHNESS_CHECK_SQL = """
WITH d AS (SELECT max(LAST_UPDATE) AS as_of FROM recommendations)
SELECT (SELECT as_of FROM d) AS check_date, COUNT(*) AS row_count,
       COUNT(DISTINCT poc_code) AS distinct_entities, COUNT(*) = 0 AS is_stale
FROM recommendations WHERE LAST_UPDATE = (SELECT as_of FROM d)
"""
GROUP_KEY_UNIQUENESS_SQL = "SELECT HIGH_pid, COUNT(*) AS count FROM hpid_info GROUP BY HIGH_pid HAVING COUNT(*) > 1\n"
SKU_GROUP_DEPENDENCY_SQL = """
SELECT * FROM products
WHERE SKU_ID IN (SELECT SKU_ID FROM (SELECT DISTINCT SKU_ID, HIGH_pid FROM products) d
                 GROUP BY SKU_ID HAVING COUNT(*) > 1)
"""
PUBLISH_BY_DAY_SQL = """
SELECT poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE
FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) AS pos
      FROM recommendations WHERE LAST_UPDATE >= DATE '2023-05-12') r
WHERE pos = 1
"""
LOWEST_RATED_PER_OUTLET_DAY_SQL = """
SELECT * EXCLUDE (pos)
FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST,
                   quantity NULLS FIRST, recommendation_id_type NULLS FIRST, type NULLS FIRST,
                   model_type NULLS FIRST, supplemental NULLS FIRST, pid NULLS FIRST, group_name NULLS FIRST,
                   group_description NULLS FIRST, CREATED_DATE NULLS FIRST) AS pos
      FROM recommendations) r
WHERE pos = 1
"""
