"""The input tables: where they live, their declared columns and typed reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from recoflow.functions.dates import to_day

# The 14 columns of a recommendation row, in delivery order, with their declared types.
RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("poc_code", T.LongType()),
    T.StructField("HIGH_pid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("recommendation_id_type", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("recommendation_ts", T.TimestampNTZType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("supplemental", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_description", T.StringType()),
    T.StructField("LAST_UPDATE", T.DateType()),
    T.StructField("CREATED_DATE", T.DateType()),
])
RECOMMENDATION_COLUMNS = [f.name for f in RECOMMENDATION_SCHEMA.fields]
DATE_COLUMNS = ("LAST_UPDATE", "CREATED_DATE")

POCS_COLUMNS = ["poc_code", "poc_name", "channel", "segment", "zone", "latitude", "longitude",
                "is_active", "opened_on", "updated_at"]
PRODUCT_SLIM_COLUMNS = ["pid", "sku_name", "brand", "container", "volume_ml", "is_active",
                        "loaded_at"]

TABLE_NAMES = ("recommendations", "pocs", "hpid_info", "products", "product_slim", "alerts",
               "recommendation_arrivals", "publications")


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; with a schema, no inference pass over the footers is needed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one data folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.data_dir, name))
        return self._cache[name]


def conform_recommendations(df: DataFrame) -> DataFrame:
    """Put recommendation rows under the declared schema.

    LAST_UPDATE and CREATED_DATE become dates whether they were written as dates, timestamps
    or ISO text (malformed text becomes NULL); the other columns are cast to their declared
    types. No row is dropped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in RECOMMENDATION_SCHEMA.fields:
        name = field.name
        if name not in types:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        elif name in DATE_COLUMNS:
            cols.append(to_day(name, types[name]).alias(name))
        elif types[name] == field.dataType:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(field.dataType).alias(name))
    return df.select(*cols)


def typed_read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read recommendation files and conform them to the declared schema."""
    return conform_recommendations(read_table(spark, path))


# The typed read keeps every row and value of well-typed files.
RECOMMENDATIONS_TYPED_READ_SQL = """
SELECT poc_code, HIGH_pid, rating, quantity, recommendation_id_type, type, recommendation_ts, model_type,
       supplemental, pid, group_name, group_description, LAST_UPDATE, CREATED_DATE
FROM recommendations
"""
