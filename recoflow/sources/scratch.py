"""Intermediate tables written to the shared checkpoint folder.

Writing a step's rows cuts its lineage: a lost executor reads them again instead of recomputing
everything before them, and Spark plans later joins from the real size of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.session import scratch_path, session_setting


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name on the shared storage; what is written there goes when the application ends."""
    path = scratch_path(spark, purpose)
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


# Has Spark delete the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTable:
    """One written intermediate table; ``rows`` reads it back."""

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self.path = temporary_folder(self._spark, purpose)
        with session_setting(self._spark, DROP_SHUFFLES, "true"):
            df.write.mode("append").parquet(self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the files once nothing reads them any more."""
        fs, folder = _file_system(self._spark, self.path)
        fs.delete(folder, True)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it read back."""
    return ScratchTable(df, purpose).rows
