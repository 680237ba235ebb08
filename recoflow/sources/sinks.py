"""Writers: partition-replacing Parquet tables and CSV exports of violation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def overwrite_partitions(df: DataFrame, path: str, by: list[str] | tuple[str, ...]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions that receive rows.

    Dynamic partition overwrite is set on this write only, so the session is untouched. The
    rebalance hint lets adaptive execution size the write tasks and split a hot partition
    value over several tasks, instead of each input task writing a small file into every
    partition. Files are staged and swapped in at job commit; a run stopped during the swap can
    leave partitions missing, and a rerun with the same rows restores them.
    """
    (df.hint("rebalance", *by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by)
       .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`overwrite_partitions`.

    Partition columns come back last. Passing the schema keeps their types (and lets an
    empty table be read at all).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_violations(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write violation rows as CSV with a header, from the executors (no collect).

    Values keep their white space, and text holding the separator, quotes or line breaks is
    quoted, so the file reads back with ``multiLine``. Row order of a sorted ``df`` is kept
    across the part files.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("sep", sep)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_violations(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back a CSV export written by :func:`export_violations`."""
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep).option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
