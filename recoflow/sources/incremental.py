"""Exactly-once incremental loading of newly arrived recommendation files.

A file stream remembers in its checkpoint which files it has processed; Spark's file sink
records the files of each committed micro-batch in the table's ``_spark_metadata`` log, and
readers of the table see only committed files. So a load stopped mid-way leaves nothing of
the partial batch visible, and a rerun processes each remaining file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.sources.tables import RECOMMENDATION_COLUMNS, RECOMMENDATION_SCHEMA, conform_recommendations
from recoflow.streaming.files import file_stream, run

PARTITION = "LAST_UPDATE"


def load_new_recommendation_files(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                                  pattern: str | None = None, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> None:
    """Append the rows of files not yet loaded to the curated table (by LAST_UPDATE)."""
    rows = conform_recommendations(file_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy(PARTITION).option("path", table_path))
    run(writer, checkpoint, trigger)


def read_curated_recommendations(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated table under the declared schema (only committed files are read)."""
    fields = [f for f in RECOMMENDATION_SCHEMA.fields if f.name != PARTITION] + [RECOMMENDATION_SCHEMA[PARTITION]]
    return spark.read.schema(RECOMMENDATION_SCHEMA.__class__(fields)).parquet(table_path).select(*RECOMMENDATION_COLUMNS)


def processed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The record of processed source files kept in the stream's checkpoint."""
    return (spark.read.text(f"{checkpoint}/sources/0/*")
            .where("value LIKE '{%'")
            .selectExpr("get_json_object(value, '$.path') AS path",
                        "CAST(get_json_object(value, '$.batchId') AS BIGINT) AS batch_id"))


# After all files are loaded the curated table holds every input row exactly once.
INCREMENTAL_LOAD_SQL = """
SELECT poc_code, HIGH_pid, rating, quantity, recommendation_id_type, type, recommendation_ts, model_type,
       supplemental, pid, group_name, group_description, LAST_UPDATE, CREATED_DATE
FROM recommendations
"""
