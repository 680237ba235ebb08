"""Hand-sized input tables, each row chosen to pin one rule (ties, NULLs, bounds, repeats).

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from recoflow.sources.tables import RECOMMENDATION_SCHEMA

D = dt.date
T = dt.datetime


def recommendations(spark: SparkSession, rows=None) -> DataFrame:
    """(poc_code, HIGH_pid, rating, recommendation_ts, LAST_UPDATE, CREATED_DATE), the other
    columns filled with constants."""
    rows = rows if rows is not None else [
        (1, 11, 0.2, T(2024, 1, 30, 8), D(2024, 1, 30), D(2024, 1, 30)),     # loses the tie; matches twice
        (1, 10, 0.2, T(2024, 1, 30, 9), D(2024, 1, 30), D(2024, 1, 16)),     # wins the tie; on the lookback bound
        (2, 12, None, T(2024, 1, 10, 8), D(2024, 1, 10), D(2024, 1, 15)),    # NULL rating; one day too old
        (2, 10, 0.1, T(2024, 1, 10, 9), D(2024, 1, 10), None),               # NULL creation date
        (3, 99, 0.5, T(2024, 1, 9, 8), D(2024, 1, 9), D(2024, 2, 5)),        # before cutoff; future; unmatched
        (None, None, 0.7, T(2024, 1, 30, 10), D(2024, 1, 30), D(2024, 1, 30)),  # NULL keys
    ]
    base = spark.createDataFrame(rows, "poc_code bigint, HIGH_pid bigint, rating double, "
                                       "recommendation_ts timestamp_ntz, LAST_UPDATE date, CREATED_DATE date")
    filled = base.select(
        "poc_code", "HIGH_pid", "rating", F.lit(1).cast("bigint").alias("quantity"),
        F.lit("SKU").alias("recommendation_id_type"), F.lit("UPSELL").alias("type"), "recommendation_ts",
        F.lit("m1").alias("model_type"), F.lit('{"reason":"r","campaign":"c","rank":1}').alias("supplemental"),
        F.lit(7).cast("bigint").alias("pid"), F.lit("g").alias("group_name"),
        F.lit("G").alias("group_description"), "LAST_UPDATE", "CREATED_DATE")
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in RECOMMENDATION_SCHEMA.fields])


def hpid_info(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(10, "CZA", "d", "c"), (11, "CZA", "d", "c"), (11, "OTHER", "d", "c"), (None, "CZA", "d", "c")],
        "HIGH_pid bigint, business string, hpid_desc string, category string")


def product_slim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "pid bigint")


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([
        (1, 10, "a", "F2", "X", "CZA"), (2, 10, "b", "F2", "Y", "CZA"),       # plain conflict
        (3, 10, "c", "F1", "X", "OTHER"),                                     # out of scope, still reported
        (4, 11, "d", None, "X", "CZA"), (5, 11, "e", "F3", None, "CZA"),      # NULL pack is a second value
        (6, 12, "f", "F1", "X", "CZA"), (7, 12, "g", "F1", "Y", "OTHER"),     # differs only across scopes
        (8, 13, "h", "F1", "X", "CZA"), (9, 13, "i", "F1", "X", "CZA"),       # repeated pair, no conflict
        (10, None, "j", "F1", "X", "CZA"), (11, None, "k", "F1", "Y", "CZA"),  # NULL key, lost in the join
    ], "SKU_ID bigint, HIGH_pid bigint, product_desc string, brand_family string, brand_pack string, business string")
