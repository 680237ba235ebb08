"""The outlet history table: one row per outlet version with its validity interval.

Merging new outlet versions rewrites only the buckets of the outlets they touch: stored and
new versions are combined, each (outlet, valid_from) kept once (the stored one first, so
history is never rewritten by a re-delivery), and the intervals recomputed. The open version
of a changed outlet is thereby closed and the new one added; merging the same input again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recoflow.operators.ranking import first_per_group
from recoflow.plans.outlets import HISTORY_COLUMNS, history_intervals
from recoflow.sources.keyed import BUCKET, DEFAULT_BUCKETS, rewrite_buckets, stored_buckets, with_bucket

VERSION_COLUMNS = ["poc_code", "valid_from", "channel", "segment", "is_active"]


def merge_history(spark: SparkSession, pocs: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge the versions found in ``pocs`` into the history table at ``path``."""
    buckets = stored_buckets(spark, path, buckets)
    new_versions = (pocs.where(F.col("poc_code").isNotNull() & F.col("updated_at").isNotNull())
                    .select("poc_code", F.col("updated_at").alias("valid_from"), "channel", "segment",
                            "is_active", F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                            F.lit(None).cast("boolean").alias("is_current"))
                    .select(*HISTORY_COLUMNS))

    def combine(rows: DataFrame) -> DataFrame:
        # Stored rows carry is_current; new versions do not. A stored version wins its key.
        stored_first = F.when(F.col("is_current").isNotNull(), 0).otherwise(1)
        versions = first_per_group(rows.drop(BUCKET), ["poc_code", "valid_from"],
                                   [stored_first, "channel", "segment", "is_active"])
        return with_bucket(history_intervals(versions.select(*VERSION_COLUMNS)), ["poc_code"], buckets)

    rewrite_buckets(spark, new_versions, path, ["poc_code"], combine, buckets)
