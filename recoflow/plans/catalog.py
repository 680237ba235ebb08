"""One clean row per product, from the product master, the slim product list and the group dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recoflow.functions.labels import OUTER_WHITESPACE

# Each takes the most frequent value among a product's rows.
CHOSEN_COLUMNS = ["HIGH_pid", "product_desc", "brand_family", "brand_pack", "business"]


def clean_business(column: str = "business") -> Column:
    """Business line in upper case without outer white space; empty text is NULL."""
    return F.nullif(F.upper(F.regexp_replace(column, OUTER_WHITESPACE, "")), F.lit(""))


def product_catalog(products: DataFrame, product_slim: DataFrame, hpid_info: DataFrame) -> DataFrame:
    """Every product once, with its most frequent attributes, its latest slim entry and how many attributes
    its rows disagree on. Ties go to the smallest value; a product without a business takes its group's."""
    usual = lambda column: F.mode(column, True).alias(column)  # of equally frequent values the smallest
    disagree = [F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("long") for c in CHOSEN_COLUMNS]
    master = (products.withColumn("business", clean_business()).distinct().where(F.col("SKU_ID").isNotNull())
              .groupBy(F.col("SKU_ID").alias("pid"))
              .agg(*[usual(c) for c in CHOSEN_COLUMNS], sum(disagree[1:], disagree[0]).alias("conflicts")))
    groups = (hpid_info.withColumn("business", clean_business()).distinct().groupBy("HIGH_pid")
              .agg(F.mode("business", True).alias("group_business")))
    latest = F.max("loaded_at").over(Window.partitionBy("pid"))
    slim = (product_slim.where(F.col("pid").isNotNull()).withColumn("_latest", latest).where("loaded_at = _latest")
            .groupBy("pid").agg(F.min("sku_name").alias("sku_name"),
                                F.max(F.coalesce("is_active", F.lit(False))).alias("is_active")))
    return (master.join(groups, "HIGH_pid", "left").join(slim, "pid", "full")
            .select("pid", *CHOSEN_COLUMNS[:-1], F.coalesce("business", "group_business").alias("business"),
                    "sku_name", "is_active", F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts")))


def _most_frequent_sql(table: str, key: str, column: str) -> str:
    return (f"(SELECT {key} AS k, {column} AS v FROM {table} WHERE {column} IS NOT NULL GROUP BY 1, 2 "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY COUNT(*) DESC, {column}) = 1)")


_CLEAN_BUSINESS_SQL = "SELECT DISTINCT * REPLACE (NULLIF(upper(regexp_replace(business, '^\\s+|\\s+$', '', 'g')), '') AS business)"
PRODUCT_CATALOG_SQL = f"""
WITH p AS ({_CLEAN_BUSINESS_SQL} FROM products), h AS ({_CLEAN_BUSINESS_SQL} FROM hpid_info),
s AS (SELECT pid, MIN(sku_name) AS sku_name, bool_or(COALESCE(is_active, false)) AS is_active
      FROM (SELECT *, MAX(loaded_at) OVER (PARTITION BY pid) AS m FROM product_slim WHERE pid IS NOT NULL)
      WHERE loaded_at = m GROUP BY pid),
c AS (SELECT SKU_ID, {" + ".join(f"CAST(COUNT(DISTINCT {c}) > 1 AS BIGINT)" for c in CHOSEN_COLUMNS)} AS conflicts
      FROM p GROUP BY SKU_ID),
ids AS (SELECT SKU_ID AS pid FROM products WHERE SKU_ID IS NOT NULL UNION SELECT pid FROM s)
SELECT ids.pid, {", ".join(f"{c}.v AS {c}" for c in CHOSEN_COLUMNS[:-1])}, COALESCE(business.v, g.v) AS business,
       s.sku_name, s.is_active, COALESCE(c.conflicts, 0) AS conflicts
FROM ids LEFT JOIN s USING (pid) LEFT JOIN c ON c.SKU_ID = ids.pid
{" ".join(f"LEFT JOIN {_most_frequent_sql('p', 'SKU_ID', c)} {c} ON {c}.k = ids.pid" for c in CHOSEN_COLUMNS)}
LEFT JOIN {_most_frequent_sql('h', 'HIGH_pid', 'business')} g ON g.k = HIGH_pid.v
"""
