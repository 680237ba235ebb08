"""DataFrame building blocks; each takes and returns lazy DataFrames."""

from recoflow.operators.checks import (ALERT_SCHEMA, alert, count_distinct, dependency_violations,
                                       duplicate_keys, freshness, group_count, row_count)
from recoflow.operators.filters import lookback, on_day, since, equals
from recoflow.operators.joins import enrich, rows_for_keys
from recoflow.operators.ranking import (first_per_group, row_number_in_group, sort_report,
                                        top_k_per_group, top_n)

__all__ = ["ALERT_SCHEMA", "alert", "count_distinct", "dependency_violations", "duplicate_keys",
           "freshness", "group_count", "row_count", "lookback", "on_day", "since", "equals",
           "enrich", "rows_for_keys", "first_per_group",
           "row_number_in_group", "sort_report", "top_k_per_group", "top_n"]
