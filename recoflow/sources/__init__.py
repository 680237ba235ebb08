"""Reading the input tables and writing results."""

from recoflow.sources.keyed import read_keyed_table, upsert_keyed_table
from recoflow.sources.sinks import export_violations, overwrite_partitions, read_partitioned
from recoflow.sources.tables import (RECOMMENDATION_COLUMNS, RECOMMENDATION_SCHEMA, Tables,
                                     conform_recommendations, read_table, table_path,
                                     typed_read_recommendations)

__all__ = ["read_keyed_table", "upsert_keyed_table", "export_violations", "overwrite_partitions",
           "read_partitioned", "RECOMMENDATION_COLUMNS", "RECOMMENDATION_SCHEMA", "Tables",
           "conform_recommendations", "read_table", "table_path", "typed_read_recommendations"]
