"""Data-quality checks over the recommendation, product and outlet tables.

A check returns its violation rows (empty means it passes) or a one-row metric. The alert
rows of a set of checks are built by ``all_checks_alerts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F, types as T

from recoflow.functions.values import row_total
from recoflow.functions.dates import as_date, to_day
from recoflow.operators.checks import (alert_when_rows, alert_when_stale, dependency_violations,
                                       duplicate_keys, freshness)
from recoflow.operators.filters import lookback
from recoflow.operators.joins import rows_for_keys
from recoflow.plans import core
from recoflow.plans.outlets import pocs_freshness
from recoflow.sources.tables import RECOMMENDATION_COLUMNS, RECOMMENDATION_SCHEMA

ROWS_PER_TASK = 250_000         # whole recommendation rows grouped at once

def hpid_business_conflicts(hpid_info: DataFrame) -> DataFrame:
    """Every dimension row of product groups listed under two or more business values."""
    return dependency_violations(hpid_info, ["HIGH_pid"], ["business"]).select(
        "HIGH_pid", "business", "hpid_desc", "category")


HPID_BUSINESS_CONFLICTS_SQL = """
SELECT HIGH_pid, business, hpid_desc, category FROM hpid_info
WHERE HIGH_pid IN (SELECT HIGH_pid FROM (SELECT DISTINCT HIGH_pid, business FROM hpid_info) d
                   GROUP BY HIGH_pid HAVING COUNT(*) > 1)
"""


def sku_group_dependency_violations(products: DataFrame) -> DataFrame:
    """Every product row of SKUs listed under two or more product groups (NULL a group)."""
    return dependency_violations(products, ["SKU_ID"], ["HIGH_pid"]).select(
        "SKU_ID", "HIGH_pid", "product_desc", "brand_pack", "business")


SKU_GROUP_DEPENDENCY_VIOLATIONS_SQL = """
SELECT SKU_ID, HIGH_pid, product_desc, brand_pack, business FROM products
WHERE SKU_ID IN (SELECT SKU_ID FROM (SELECT DISTINCT SKU_ID, HIGH_pid FROM products) d
                 GROUP BY SKU_ID HAVING COUNT(*) > 1)
"""


def group_description_conflicts(recs: DataFrame) -> DataFrame:
    """Every (group_name, description) pair of group names carrying several descriptions.

    Pairs are counted first (map-side combined), so only distinct pairs are shuffled again.
    """
    pairs = recs.groupBy("group_name", "group_description").agg(row_total().alias("rows"))
    names = (pairs.where(F.col("group_name").isNotNull())
             .groupBy("group_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return rows_for_keys(pairs, names, ["group_name"]).select("group_name", "group_description", "rows")


GROUP_DESCRIPTION_CONFLICTS_SQL = """
SELECT group_name, group_description, COUNT(*) AS "rows" FROM recommendations
WHERE group_name IN (SELECT group_name FROM (SELECT DISTINCT group_name, group_description FROM recommendations) d
                     GROUP BY group_name HAVING COUNT(*) > 1)
GROUP BY group_name, group_description
"""


def hpid_info_duplicate_keys(hpid_info: DataFrame) -> DataFrame:
    """Product groups listed more than once, with their rows and distinct business values."""
    return (hpid_info.groupBy("HIGH_pid")
            .agg(row_total().alias("count"), F.count_distinct(F.struct("business")).alias("n_business"))
            .where(F.col("count") > 1))


HPID_INFO_DUPLICATE_KEYS_SQL = """
SELECT HIGH_pid, COUNT(*) AS count, COUNT(DISTINCT ROW(business)) AS n_business
FROM hpid_info GROUP BY HIGH_pid HAVING COUNT(*) > 1
"""


def products_duplicate_skus(products: DataFrame) -> DataFrame:
    """SKUs with more than one row, and how many distinct versions those rows hold."""
    return (products.groupBy("SKU_ID")
            .agg(row_total().alias("count"), F.count_distinct(F.struct(*products.columns)).alias("n_versions"))
            .where(F.col("count") > 1))


PRODUCTS_DUPLICATE_SKUS_SQL = """
SELECT SKU_ID, COUNT(*) AS count,
       COUNT(DISTINCT ROW(SKU_ID, HIGH_pid, product_desc, brand_family, brand_pack, business, container,
                          volume_ml, pack_units, is_returnable)) AS n_versions
FROM products GROUP BY SKU_ID HAVING COUNT(*) > 1
"""


def brand_pack_conflicts_by_business(products: DataFrame) -> DataFrame:
    """Per business (exact text) and product group: groups with several brand-packs."""
    return (products.where(F.col("business").isNotNull() & F.col("HIGH_pid").isNotNull())
            .groupBy("business", "HIGH_pid")
            .agg(F.count_distinct(F.struct("brand_pack")).alias("n_packs"), row_total().alias("sku_rows"))
            .where(F.col("n_packs") > 1))


BRAND_PACK_CONFLICTS_BY_BUSINESS_SQL = """
SELECT business, HIGH_pid, COUNT(DISTINCT ROW(brand_pack)) AS n_packs, COUNT(*) AS sku_rows
FROM products WHERE business IS NOT NULL AND HIGH_pid IS NOT NULL
GROUP BY business, HIGH_pid HAVING COUNT(DISTINCT ROW(brand_pack)) > 1
"""


def products_business_disagreement(products: DataFrame, hpid_info: DataFrame) -> DataFrame:
    """Product groups whose business in the product master differs from the dimension's."""
    master = (products.where(F.col("HIGH_pid").isNotNull())
              .groupBy("HIGH_pid", F.col("business").alias("master_business"))
              .agg(row_total().alias("sku_rows")))
    dimension = (hpid_info.where(F.col("HIGH_pid").isNotNull())
                 .select("HIGH_pid", F.col("business").alias("dimension_business")).distinct())
    return (master.join(dimension, "HIGH_pid")
            .where(~F.col("master_business").eqNullSafe(F.col("dimension_business")))
            .select("HIGH_pid", "master_business", "dimension_business", "sku_rows"))


PRODUCTS_BUSINESS_DISAGREEMENT_SQL = """
WITH m AS (SELECT HIGH_pid, business AS master_business, COUNT(*) AS sku_rows FROM products
           WHERE HIGH_pid IS NOT NULL GROUP BY 1, 2),
d AS (SELECT DISTINCT HIGH_pid, business AS dimension_business FROM hpid_info WHERE HIGH_pid IS NOT NULL)
SELECT m.HIGH_pid, master_business, dimension_business, sku_rows
FROM m JOIN d ON m.HIGH_pid = d.HIGH_pid
WHERE master_business IS DISTINCT FROM dimension_business
"""


def product_slim_freshness(product_slim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row: slim product rows and distinct pids loaded on ``as_of``; stale when none."""
    return freshness(product_slim, "loaded_at", "pid", as_of, "distinct_pids")


PRODUCT_SLIM_FRESHNESS_SQL = """
WITH d AS (SELECT max(LAST_UPDATE) AS as_of FROM recommendations)
SELECT (SELECT as_of FROM d) AS check_date, COUNT(*) AS row_count,
       COUNT(DISTINCT pid) AS distinct_pids, COUNT(*) = 0 AS is_stale
FROM product_slim WHERE CAST(loaded_at AS DATE) = (SELECT as_of FROM d)
"""


def recommendation_freshness_series(recs: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The daily freshness check for every day from ``start`` to ``end``, empty days included.

    One aggregate over the rows in the range, joined to a calendar of the range (one row
    per day, generated from the two dates).
    """
    first, last = as_date(start), as_date(end)
    spark = recs.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("check_date"))
    day = F.col("LAST_UPDATE")
    daily = (recs.where((day >= F.lit(first)) & (day <= F.lit(last)))
             .groupBy(day.alias("check_date"))
             .agg(row_total().alias("row_count"), F.count_distinct("poc_code").alias("distinct_pocs")))
    return (calendar.join(daily, "check_date", "left")
            .select("check_date", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.coalesce("distinct_pocs", F.lit(0)).alias("distinct_pocs"))
            .withColumn("is_stale", F.col("row_count") == 0))


RECOMMENDATION_FRESHNESS_SERIES_SQL = """
WITH b AS (SELECT MIN(LAST_UPDATE) AS s, MAX(LAST_UPDATE) AS e FROM recommendations),
cal AS (SELECT CAST(g AS DATE) AS check_date FROM generate_series((SELECT s FROM b), (SELECT e FROM b), INTERVAL 1 DAY) t(g)),
d AS (SELECT LAST_UPDATE AS check_date, COUNT(*) AS n, COUNT(DISTINCT poc_code) AS p FROM recommendations
      WHERE LAST_UPDATE IS NOT NULL GROUP BY 1)
SELECT cal.check_date, COALESCE(d.n, 0) AS row_count, COALESCE(d.p, 0) AS distinct_pocs, COALESCE(d.n, 0) = 0 AS is_stale
FROM cal LEFT JOIN d ON cal.check_date = d.check_date
"""


def _load_days(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct calendar days in [first, last] on which ``df`` received rows.

    A timestamp column is compared with the range's bounds as timestamps, so the filter
    reaches the Parquet scan; the distinct days are combined map-side before the shuffle.
    """
    data_type = df.schema[column].dataType
    c = F.col(column)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        in_range = ((c >= F.lit(first).cast(data_type))
                    & (c < F.lit(last + dt.timedelta(days=1)).cast(data_type)))
    else:
        day = to_day(column, data_type)
        in_range = (day >= F.lit(first)) & (day <= F.lit(last))
    return df.where(in_range).select(to_day(column, data_type).alias("check_date")).distinct()


def stale_day_streaks(recs: DataFrame, product_slim: DataFrame, pocs: DataFrame,
                      start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every run of consecutive stale days of the three daily freshness checks in a range.

    A check is stale on a day when its table received no rows that day: recommendations by
    LAST_UPDATE, the slim product list by loaded_at, the outlet master by updated_at. Each
    maximal run of stale days within [start, end] gives one row with its first and last day
    and its length, so a monitor sees for how long a load has been missing, not one alert per
    day. Days are compared against a calendar generated from the two dates; runs are found
    with gaps and islands (a day minus its position among the check's stale days is constant
    within a run). The per-check window holds at most one row per calendar day.
    """
    first, last = as_date(start), as_date(end)
    sources = (("recommendation_freshness", recs, "LAST_UPDATE"),
               ("product_slim_freshness", product_slim, "loaded_at"),
               ("pocs_freshness", pocs, "updated_at"))
    loaded = None
    for name, df, column in sources:
        days = _load_days(df, column, first, last).select(F.lit(name).alias("check_name"), "check_date")
        loaded = days if loaded is None else loaded.unionByName(days)
    calendar = recs.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name, _, _ in sources])).alias("check_name"),
        F.sequence(F.lit(first), F.lit(last)).alias("_days"))
    calendar = calendar.select("check_name", F.explode("_days").alias("check_date"))
    stale = calendar.join(loaded, ["check_name", "check_date"], "left_anti")
    position = F.row_number().over(Window.partitionBy("check_name").orderBy("check_date"))
    return (stale.withColumn("_run", F.date_sub("check_date", position))
            .groupBy("check_name", "_run")
            .agg(F.min("check_date").alias("first_day"), F.max("check_date").alias("last_day"),
                 F.count(F.lit(1)).alias("days"))
            .select("check_name", "first_day", "last_day", "days"))


STALE_DAY_STREAKS_SQL = """
WITH b AS (SELECT MIN(LAST_UPDATE) AS s, MAX(LAST_UPDATE) AS e FROM recommendations),
cal AS (SELECT c.check_name, CAST(g AS DATE) AS check_date
        FROM (VALUES ('recommendation_freshness'), ('product_slim_freshness'), ('pocs_freshness')) c(check_name),
             generate_series((SELECT s FROM b), (SELECT e FROM b), INTERVAL 1 DAY) t(g)),
loaded AS (SELECT DISTINCT 'recommendation_freshness' AS check_name, LAST_UPDATE AS check_date FROM recommendations
           UNION SELECT DISTINCT 'product_slim_freshness', CAST(loaded_at AS DATE) FROM product_slim
           UNION SELECT DISTINCT 'pocs_freshness', CAST(updated_at AS DATE) FROM pocs),
stale AS (SELECT c.* FROM cal c WHERE NOT EXISTS
          (SELECT 1 FROM loaded l WHERE l.check_name = c.check_name AND l.check_date = c.check_date)),
runs AS (SELECT check_name, check_date,
                check_date - CAST(ROW_NUMBER() OVER (PARTITION BY check_name ORDER BY check_date) AS INTEGER) AS run
         FROM stale)
SELECT check_name, MIN(check_date) AS first_day, MAX(check_date) AS last_day, COUNT(*) AS days
FROM runs GROUP BY check_name, run
"""


def freshness_series_alerts(series: DataFrame) -> DataFrame:
    """One recommendation_freshness alert per stale day of a freshness series."""
    name = F.lit("recommendation_freshness")
    observed = F.lit(0).cast("long")
    return series.where("is_stale").select(
        name.alias("check_name"), "check_date", observed.alias("observed"),
        F.format_string("%s failed for %s: observed %d", name,
                        F.date_format("check_date", "yyyy-MM-dd"), observed).alias("message"))


def gather_copies(recs: DataFrame) -> DataFrame:
    """The recommendation columns, copies of a row in the same task, and a bounded number of rows in each.

    Grouping keeps whole rows in memory, so the number of tasks follows the number of rows. The rating
    doesn't deal rows out, as 0.0 and -0.0 are copies.
    """
    tasks = recs.count() // ROWS_PER_TASK + 1
    return recs.select(*RECOMMENDATION_COLUMNS).repartition(tasks, *[c for c in RECOMMENDATION_COLUMNS if c != "rating"])


def recommendation_exact_duplicates(recs: DataFrame) -> DataFrame:
    """Each distinct recommendation row delivered two or more times, with its copies.

    Grouping on all 14 columns treats NULL as equal to NULL and NaN as equal to NaN; the
    hash over all columns spreads even a hot outlet's rows across tasks.
    """
    return duplicate_keys(gather_copies(recs), RECOMMENDATION_COLUMNS, "copies")


RECOMMENDATION_EXACT_DUPLICATES_SQL = """
SELECT *, COUNT(*) AS copies FROM recommendations GROUP BY ALL HAVING COUNT(*) > 1
"""


def dedup_recommendations(recs: DataFrame) -> DataFrame:
    """One copy of each distinct recommendation row."""
    return gather_copies(recs).distinct()


DEDUP_RECOMMENDATIONS_SQL = """
SELECT DISTINCT * FROM recommendations
"""


def column_null_profile(recs: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs and distinct non-NULL values (NaN one value).

    NULLs and NaNs are plain counts. For the distinct counts the non-NULL values are unpivoted
    into (column, value-as-text) pairs, deduplicated in each task before they are shuffled.
    """
    types = {f.name: f.dataType.simpleString() for f in recs.schema.fields}
    floating = [n for n, t in types.items() if t in ("double", "float")]
    # -0.0 and 0.0 are one value.
    value = lambda c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in floating else F.col(c)
    pairs = [F.struct(F.lit(c).alias("column_name"), value(c).cast("string").alias("value")) for c in recs.columns]
    distinct = (recs.select(F.explode(F.array(*pairs)).alias("pair")).where("pair.value IS NOT NULL")
                .select("pair.column_name", "pair.value").distinct()
                .groupBy("column_name").agg(row_total().alias("distinct_count")))
    nans = lambda c: F.count_if(F.isnan(c)) if c in floating else F.lit(0)
    counts = recs.agg(row_total().alias("total_rows"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"),
                 nans(c).cast("long").alias("nan_count")) for c in recs.columns]).alias("counts"))
    return (counts.select("total_rows", F.inline("counts")).join(distinct, "column_name", "left")
            .select("column_name", "total_rows", "null_count", "nan_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")))


def _profile_sql() -> str:
    parts = []
    for f in RECOMMENDATION_SCHEMA.fields:
        c = f.name
        nan = f"COUNT(CASE WHEN isnan({c}) THEN 1 END)" if f.dataType.simpleString() == "double" else "0"
        parts.append(f"SELECT '{c}' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT({c}) AS null_count, "
                     f"CAST({nan} AS BIGINT) AS nan_count, COUNT(DISTINCT {c}) AS distinct_count FROM recommendations")
    return "\nUNION ALL\n".join(parts) + "\n"


COLUMN_NULL_PROFILE_SQL = _profile_sql()

QUARANTINE_REASONS = ["null_poc_code", "null_HIGH_pid", "null_LAST_UPDATE", "null_rating", "nan_rating"]


def quarantine_reason():
    """The first failing rule of a recommendation row, NULL for a usable row."""
    return (F.when(F.col("poc_code").isNull(), "null_poc_code")
            .when(F.col("HIGH_pid").isNull(), "null_HIGH_pid")
            .when(F.col("LAST_UPDATE").isNull(), "null_LAST_UPDATE")
            .when(F.col("rating").isNull(), "null_rating")
            .when(F.isnan("rating"), "nan_rating"))


def split_quarantine(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with reason); together exactly the input."""
    tagged = recs.select(*RECOMMENDATION_COLUMNS, quarantine_reason().alias("reason"))
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return usable, quarantined


def recommendation_quarantine(recs: DataFrame) -> DataFrame:
    """The quarantined recommendation rows, each with the first rule it fails."""
    return split_quarantine(recs)[1]


RECOMMENDATION_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN poc_code IS NULL THEN 'null_poc_code' WHEN HIGH_pid IS NULL THEN 'null_HIGH_pid'
                 WHEN LAST_UPDATE IS NULL THEN 'null_LAST_UPDATE' WHEN rating IS NULL THEN 'null_rating'
                 WHEN isnan(rating) THEN 'nan_rating' END AS reason
  FROM recommendations) q
WHERE reason IS NOT NULL
"""


def orphan_high_pid_recommendations(recs: DataFrame, hpid_info: DataFrame) -> DataFrame:
    """Per update day: rows and groups whose HIGH_pid is missing from the group dimension.

    Rows are reduced to (day, group) counts before the lookup against the dimension keys.
    """
    per_group = (recs.where(F.col("LAST_UPDATE").isNotNull())
                 .groupBy("LAST_UPDATE", "HIGH_pid").agg(row_total().alias("n")))
    known = (hpid_info.where(F.col("HIGH_pid").isNotNull()).select("HIGH_pid").distinct()
             .withColumn("_known", F.lit(True)))
    orphan = F.col("HIGH_pid").isNotNull() & F.col("_known").isNull()
    return (per_group.join(known, "HIGH_pid", "left")
            .groupBy("LAST_UPDATE")
            .agg(F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                 F.count(F.when(orphan, F.col("HIGH_pid"))).alias("orphan_groups"),
                 F.sum("n").alias("total_rows"))
            .where(F.col("orphan_rows") > 0))


ORPHAN_HIGH_PID_RECOMMENDATIONS_SQL = """
SELECT LAST_UPDATE,
       COUNT(CASE WHEN orphan THEN 1 END) AS orphan_rows,
       COUNT(DISTINCT CASE WHEN orphan THEN HIGH_pid END) AS orphan_groups,
       COUNT(*) AS total_rows
FROM (SELECT r.LAST_UPDATE, r.HIGH_pid,
             r.HIGH_pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hpid_info h WHERE h.HIGH_pid = r.HIGH_pid) AS orphan
      FROM recommendations r WHERE r.LAST_UPDATE IS NOT NULL) x
GROUP BY LAST_UPDATE HAVING COUNT(CASE WHEN orphan THEN 1 END) > 0
"""


def orphan_pid_recommendations(recs: DataFrame, product_slim: DataFrame) -> DataFrame:
    """Recommended products absent from the slim product list, with rows, outlets and days."""
    per_pid = (recs.where(F.col("pid").isNotNull())
               .groupBy("pid")
               .agg(row_total().alias("rows"), F.count_distinct("poc_code").alias("outlets"),
                    F.min("LAST_UPDATE").alias("first_day"), F.max("LAST_UPDATE").alias("last_day")))
    listed = product_slim.where(F.col("pid").isNotNull()).select("pid").distinct()
    return per_pid.join(listed, "pid", "left_anti")


ORPHAN_PID_RECOMMENDATIONS_SQL = """
SELECT pid, COUNT(*) AS "rows", COUNT(DISTINCT poc_code) AS outlets, MIN(LAST_UPDATE) AS first_day,
       MAX(LAST_UPDATE) AS last_day
FROM recommendations r
WHERE pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_slim s WHERE s.pid = r.pid)
GROUP BY pid
"""


def product_master_reconciliation(products: DataFrame, product_slim: DataFrame) -> DataFrame:
    """Every product id of the master or the slim list, with row counts on each side."""
    master = (products.where(F.col("SKU_ID").isNotNull())
              .groupBy(F.col("SKU_ID").alias("product_id")).agg(row_total().alias("master_rows")))
    slim = (product_slim.where(F.col("pid").isNotNull())
            .groupBy(F.col("pid").alias("product_id")).agg(row_total().alias("slim_rows")))
    joined = master.join(slim, "product_id", "full")
    m = F.coalesce("master_rows", F.lit(0))
    s = F.coalesce("slim_rows", F.lit(0))
    status = F.when((m > 0) & (s > 0), "both").when(m > 0, "master_only").otherwise("slim_only")
    return joined.select("product_id", m.alias("master_rows"), s.alias("slim_rows"), status.alias("status"))


PRODUCT_MASTER_RECONCILIATION_SQL = """
WITH m AS (SELECT SKU_ID AS product_id, COUNT(*) AS n FROM products WHERE SKU_ID IS NOT NULL GROUP BY 1),
s AS (SELECT pid AS product_id, COUNT(*) AS n FROM product_slim WHERE pid IS NOT NULL GROUP BY 1)
SELECT COALESCE(m.product_id, s.product_id) AS product_id, COALESCE(m.n, 0) AS master_rows,
       COALESCE(s.n, 0) AS slim_rows,
       CASE WHEN m.n > 0 AND s.n > 0 THEN 'both' WHEN m.n > 0 THEN 'master_only' ELSE 'slim_only' END AS status
FROM m FULL OUTER JOIN s ON m.product_id = s.product_id
"""


def recommendation_group_mismatch(recs: DataFrame, products: DataFrame) -> DataFrame:
    """(pid, HIGH_pid) pairs recommended under a group the product master never lists for
    the product, with their rows and the master's groups for it."""
    pairs = (recs.where(F.col("pid").isNotNull() & F.col("HIGH_pid").isNotNull())
             .groupBy("pid", "HIGH_pid").agg(row_total().alias("rows")))
    master_groups = (products.where(F.col("SKU_ID").isNotNull())
                     .groupBy(F.col("SKU_ID").alias("pid"))
                     .agg(F.sort_array(F.collect_set("HIGH_pid")).alias("master_groups")))
    master_pairs = (products.where(F.col("SKU_ID").isNotNull() & F.col("HIGH_pid").isNotNull())
                    .select(F.col("SKU_ID").alias("pid"), "HIGH_pid").distinct())
    return (pairs.join(master_pairs, ["pid", "HIGH_pid"], "left_anti")
            .join(master_groups, "pid")
            .select("pid", "HIGH_pid", "rows", "master_groups"))


RECOMMENDATION_GROUP_MISMATCH_SQL = """
SELECT r.pid, r.HIGH_pid, COUNT(*) AS "rows",
       (SELECT COALESCE(list_sort(list_distinct(list(p.HIGH_pid))), []) FROM products p WHERE p.SKU_ID = r.pid) AS master_groups
FROM recommendations r
WHERE r.pid IS NOT NULL AND r.HIGH_pid IS NOT NULL
  AND EXISTS (SELECT 1 FROM products p WHERE p.SKU_ID = r.pid)
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.SKU_ID = r.pid AND p.HIGH_pid = r.HIGH_pid)
GROUP BY r.pid, r.HIGH_pid
"""


def enrichment_coverage(recs: DataFrame, hpid_info: DataFrame, as_of: dt.date | str,
                        days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Per creation day of the recent window: rows in, rows out of the enrichment, rows
    without a business and rows multiplied by repeated dimension keys.

    Uses the dimension's row count per key instead of performing the multiplying join.
    """
    kept = lookback(recs, "CREATED_DATE", as_of, days)
    per_key = (hpid_info.where(F.col("HIGH_pid").isNotNull())
               .groupBy("HIGH_pid").agg(row_total().alias("_m")))
    m = F.coalesce(F.col("_m"), F.lit(0))
    return (kept.select("CREATED_DATE", "HIGH_pid")
            .join(per_key, "HIGH_pid", "left")
            .groupBy("CREATED_DATE")
            .agg(row_total().alias("input_rows"), F.sum(F.greatest(m, F.lit(1))).alias("output_rows"),
                 F.count(F.when(m == 0, 1)).alias("unmatched_rows"),
                 F.count(F.when(m >= 2, 1)).alias("multiplied_rows")))


ENRICHMENT_COVERAGE_SQL = """
WITH k AS (SELECT HIGH_pid, COUNT(*) AS m FROM hpid_info WHERE HIGH_pid IS NOT NULL GROUP BY 1),
r AS (SELECT r.CREATED_DATE, COALESCE(k.m, 0) AS m FROM recommendations r LEFT JOIN k ON r.HIGH_pid = k.HIGH_pid
      WHERE r.CREATED_DATE >= (SELECT max(LAST_UPDATE) FROM recommendations) - 14)
SELECT CREATED_DATE, COUNT(*) AS input_rows, CAST(SUM(GREATEST(m, 1)) AS BIGINT) AS output_rows,
       COUNT(CASE WHEN m = 0 THEN 1 END) AS unmatched_rows, COUNT(CASE WHEN m >= 2 THEN 1 END) AS multiplied_rows
FROM r GROUP BY CREATED_DATE
"""

ALL_CHECK_NAMES = ["recommendation_freshness", "product_slim_freshness", "pocs_freshness",
                   "duplicate_products", "brand_pack_conflicts", "hpid_business_conflicts",
                   "sku_group_dependency_violations", "group_description_conflicts"]
FRESHNESS_CHECKS = ("recommendation_freshness", "product_slim_freshness", "pocs_freshness")


def all_check_results(recs: DataFrame, product_slim: DataFrame, products: DataFrame, pocs: DataFrame,
                      hpid_info: DataFrame, as_of: dt.date | str) -> dict[str, DataFrame]:
    """The result of every check of the tables for ``as_of``, by check name."""
    return {
        "recommendation_freshness": core.recommendation_freshness(recs, as_of),
        "product_slim_freshness": product_slim_freshness(product_slim, as_of),
        "pocs_freshness": pocs_freshness(pocs, as_of),
        "duplicate_products": core.duplicate_products(product_slim),
        "brand_pack_conflicts": core.brand_pack_conflicts(products, core.DEFAULT_BUSINESS),
        "hpid_business_conflicts": hpid_business_conflicts(hpid_info),
        "sku_group_dependency_violations": sku_group_dependency_violations(products),
        "group_description_conflicts": group_description_conflicts(recs),
    }


def alerts_from_results(results: dict[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """One alert row per failing check: freshness checks fail on no rows, the others on any."""
    alerts = None
    for name in results:
        if name in FRESHNESS_CHECKS:
            one = alert_when_stale(results[name], name, as_of)
        else:
            one = alert_when_rows(results[name], name, as_of)
        alerts = one if alerts is None else alerts.unionByName(one)
    return alerts


def all_checks_alerts(recs: DataFrame, product_slim: DataFrame, products: DataFrame, pocs: DataFrame,
                      hpid_info: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Alert rows of every failing check of the tables for ``as_of``."""
    results = all_check_results(recs, product_slim, products, pocs, hpid_info, as_of)
    return alerts_from_results(results, as_of)


ALL_CHECKS_DAILY_SQL = """
WITH d AS (SELECT max(LAST_UPDATE) AS as_of FROM recommendations),
c AS (
  SELECT 'recommendation_freshness' AS check_name, CAST(0 AS BIGINT) AS observed
  WHERE (SELECT COUNT(*) FROM recommendations WHERE LAST_UPDATE = (SELECT as_of FROM d)) = 0
  UNION ALL SELECT 'product_slim_freshness', 0
  WHERE (SELECT COUNT(*) FROM product_slim WHERE CAST(loaded_at AS DATE) = (SELECT as_of FROM d)) = 0
  UNION ALL SELECT 'pocs_freshness', 0
  WHERE (SELECT COUNT(*) FROM pocs WHERE CAST(updated_at AS DATE) = (SELECT as_of FROM d)) = 0
  UNION ALL SELECT 'duplicate_products', COUNT(*) FROM (SELECT pid FROM product_slim GROUP BY pid HAVING COUNT(*) > 1) x
  UNION ALL SELECT 'brand_pack_conflicts', COUNT(*) FROM products WHERE HIGH_pid IN (
      SELECT HIGH_pid FROM (SELECT DISTINCT HIGH_pid, brand_pack FROM products WHERE business = 'CZA') q
      GROUP BY HIGH_pid HAVING COUNT(*) > 1)
  UNION ALL SELECT 'hpid_business_conflicts', COUNT(*) FROM hpid_info WHERE HIGH_pid IN (
      SELECT HIGH_pid FROM (SELECT DISTINCT HIGH_pid, business FROM hpid_info) q GROUP BY HIGH_pid HAVING COUNT(*) > 1)
  UNION ALL SELECT 'sku_group_dependency_violations', COUNT(*) FROM products WHERE SKU_ID IN (
      SELECT SKU_ID FROM (SELECT DISTINCT SKU_ID, HIGH_pid FROM products) q GROUP BY SKU_ID HAVING COUNT(*) > 1)
  UNION ALL SELECT 'group_description_conflicts', COUNT(*) FROM (
      SELECT DISTINCT group_name, group_description FROM recommendations WHERE group_name IN (
        SELECT group_name FROM (SELECT DISTINCT group_name, group_description FROM recommendations) q
        GROUP BY group_name HAVING COUNT(*) > 1)) x)
SELECT check_name, (SELECT as_of FROM d) AS check_date, observed,
       check_name || ' failed for ' || strftime((SELECT as_of FROM d), '%Y-%m-%d')
         || ': observed ' || CAST(observed AS VARCHAR) AS message
FROM c WHERE check_name IN ('recommendation_freshness', 'product_slim_freshness', 'pocs_freshness') OR observed > 0
"""
