"""recoflow: Spark jobs that prepare, publish and check outlet product recommendations.

The library is organised as

* ``functions``  column expressions (dates, ratings, labels, JSON text, alert text);
* ``sources``    typed reads, partition-overwrite and CSV sinks, keyed upsert tables,
                 exactly-once incremental file loads;
* ``operators``  DataFrame building blocks (top-k per group, filters, enrichment, checks);
* ``plans``      the batch queries, each a pure function of input DataFrames;
* ``streaming``  Structured Streaming versions of the jobs that must keep up with arriving files;
* ``jobs``       one entry point per query taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
