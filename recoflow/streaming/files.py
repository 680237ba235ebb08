"""File-stream sources and the common way of running a streaming query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from recoflow.session import SESSION_DEFAULTS, session_setting

# A delivery may be dated long before the newest file (backfills, copies that keep their time or
# have none and count as 1970). Spark skips files older than this and remembers the names of all
# younger ones, so it lies beyond any file date.
MAX_FILE_AGE = "36500d"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# A task writing to partitions keeps up to this many files open. Without open files it would first sort
# all its rows by partition; now it sorts only those of further partitions. An open Parquet file takes over
# 1 MB of heap, however few its rows, and can't be spilled as a sort can; hence not more of them.
OPEN_FILES, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "32"


def file_stream(spark: SparkSession, folder: str, pattern: str | None = None, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    Without a schema, it is taken once from the files already present. Files are picked up in
    arrival order; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    if schema is None:
        reader = spark.read
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return stream.parquet(folder)


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
        wait: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; by default process what is there and stop.

    State goes to RocksDB, off the heap, whatever store the session names. Spark reads that setting when a
    query starts, but the one for open files with every micro-batch, so it holds while the query is waited
    for. The session gets its own settings back.
    """
    spark = SparkSession.active()
    with (session_setting(spark, STATE_STORE, SESSION_DEFAULTS[STATE_STORE]),
          session_setting(spark, OPEN_FILES, MOST_OPEN_FILES)):
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"availableNow": True}))
                 .start())
        if wait:
            query.awaitTermination()
    return query


def layout(work_dir: str) -> dict[str, str]:
    """Standard sub-folders of a streaming job's working folder."""
    return {name: os.path.join(work_dir, name)
            for name in ("checkpoint", "checkpoint_2", "table", "table_2", "state_table")}
