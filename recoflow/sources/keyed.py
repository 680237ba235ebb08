"""Parquet tables keyed by a column set, updated by upsert (newest version wins).

The table is partitioned by a hash bucket of the key. An update reads only the buckets its
new rows fall into, combines the stored and new rows of those buckets, and replaces just
those buckets with dynamic partition overwrite; all other buckets stay untouched. The
combined rows are checkpointed to the shared checkpoint folder before the write, so the
write never reads the files it replaces and a lost executor recomputes from the checkpoint,
not from the table being rewritten. Applying the same rows again leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from recoflow.operators.ranking import OrderKey, first_per_group

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


PENDING, APPLIED, BUCKET_COUNT = "_pending-", "_APPLIED", "_buckets-"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _entries(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, hpath = _file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(name for name in names if name.startswith(prefix))


def stored_buckets(spark: SparkSession, path: str, wanted: int) -> int:
    """The bucket count the table was created with; a new table gets the wanted one."""
    for name in _entries(spark, path, BUCKET_COUNT):
        return int(name.removeprefix(BUCKET_COUNT))
    if path_exists(spark, path):
        return DEFAULT_BUCKETS
    fs, marker = _file_system(spark, f"{path}/{BUCKET_COUNT}{wanted}")
    fs.mkdirs(marker)
    return wanted


def _replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def finish_pending(spark: SparkSession, path: str, column: str) -> None:
    """Replay the updates that a stopped run had written completely but maybe not moved in."""
    for name in _entries(spark, path, PENDING):
        folder = f"{path}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/{APPLIED}"):
            _replace_partitions(spark.read.parquet(folder), path, column)
            fs, marker = _file_system(spark, f"{folder}/{APPLIED}")
            fs.mkdirs(marker)


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def holds_table(spark: SparkSession, path: str) -> bool:
    """Whether the table has any partition yet."""
    return any("=" in name for name in _entries(spark, path, ""))


def rewrite_buckets(spark: SparkSession, updates: DataFrame, path: str, bucket_keys: Sequence[str],
                    combine: Callable[[DataFrame], DataFrame], buckets: int = DEFAULT_BUCKETS,
                    partition_by: str | None = None) -> None:
    """Replace the partitions touched by ``updates`` with ``combine(stored rows + updates)``.

    The table is partitioned by a hash bucket of ``bucket_keys``, or by ``partition_by`` when
    given: a key column such as a day, so an update rewrites only the days it carries.
    ``combine`` receives rows carrying the partition column and must keep it.
    """
    column = partition_by or BUCKET
    finish_pending(spark, path, column)
    new_rows = updates if partition_by else with_bucket(updates, bucket_keys, buckets)
    # The update rows are used twice (the partitions they touch, then the merge); keeping them
    # spares a second evaluation, e.g. of a streaming micro-batch's stateful aggregate.
    new_rows = new_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The partitions to rewrite reach the driver: at most `buckets` integers, or the
        # distinct partition values of one update (the days of a delivery).
        touched = [r[0] for r in new_rows.select(column).distinct().collect()]
        if holds_table(spark, path):
            if not touched:
                return
            # The schema is given, so a table whose writes so far held no rows still reads.
            schema = new_rows.select(*[c for c in new_rows.columns if c != column], column).schema
            values = [v for v in touched if v is not None]
            hit = F.col(column).isin(values) if values else F.lit(False)
            if len(values) < len(touched):
                hit = hit | F.col(column).isNull()
            stored = spark.read.schema(schema).parquet(path).where(hit)
            candidates = stored.unionByName(new_rows.select(*stored.columns))
        else:
            candidates = new_rows
        pending = f"{path}/{PENDING}{uuid.uuid4().hex}"
        merged = combine(candidates)
        write_layout(merged, column, bucket_keys, len(touched)).write.parquet(pending)
        stored = spark.read.schema(merged.schema).parquet(pending)
        _replace_partitions(write_layout(stored, column, bucket_keys, len(touched)), path, column)
        fs, folder = _file_system(spark, pending)
        fs.delete(folder, True)
    finally:
        new_rows.unpersist()


def write_layout(df: DataFrame, column: str, keys: Sequence[str], partitions: int) -> DataFrame:
    """Gather each table partition's rows into a few write tasks before a partitioned write.

    With adaptive execution the rebalance hint sizes the tasks and splits a hot partition.
    A streaming micro-batch runs without adaptive execution, which ignores that hint; there
    the rows are hashed on the partition column and a key hash that spreads every touched
    partition over an equal share of the shuffle tasks. Either way a rewrite writes a few
    files per partition instead of one per task and partition.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", column)
    tasks = int(conf.get("spark.sql.shuffle.partitions", "200"))
    spread = max(1, tasks // max(1, partitions))
    return df.repartition(tasks, column, F.pmod(F.xxhash64(*keys), F.lit(spread)))


def upsert_keyed_table(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                       order_by: Sequence[OrderKey], buckets: int = DEFAULT_BUCKETS,
                       partition_by: str | None = None) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    For each key the row that sorts first under ``order_by`` wins, among the stored row and
    the new ones; e.g. ``[F.col('updated_at').desc_nulls_last()]`` keeps the latest version.
    ``partition_by`` (a key column) lays the table out by that column instead of hash buckets.
    """
    if partition_by is not None and partition_by not in keys:
        raise ValueError("partition_by must be one of the key columns")
    buckets = stored_buckets(spark, path, buckets)
    rewrite_buckets(spark, updates, path, keys, lambda rows: first_per_group(rows, keys, order_by), buckets,
                    partition_by)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a keyed table, without the bucket column.

    Pass the schema of the stored columns (bucket excluded) to read a table that may be empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())]))
    table = reader.parquet(path)
    return table.drop(BUCKET) if BUCKET in table.columns else table
