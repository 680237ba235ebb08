"""Each single step (scan, sink, filter, join, aggregate, ranking, scalar, check) against its
reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from recoflow import jobs, steps
from recoflow.plans import core
from tests.conftest import assert_matches_sql, data_root, duck

CASES = [
    (steps.scan_recommendations, steps.SCAN_RECOMMENDATIONS_SQL),
    (steps.publish_by_day, steps.PUBLISH_BY_DAY_SQL),
    (steps.publish_by_day_and_business, core.RECENT_RECOMMENDATIONS_SQL),
    (steps.export_conflicts_csv, core.BRAND_PACK_CONFLICTS_SQL),
    (steps.project_min_rating_columns, steps.PROJECT_MIN_RATING_COLUMNS_SQL),
    (steps.recommendations_since, steps.RECOMMENDATIONS_SINCE_SQL),
    (steps.recommendations_in_lookback, steps.RECOMMENDATIONS_IN_LOOKBACK_SQL),
    (steps.recommendations_on_day, steps.RECOMMENDATIONS_ON_DAY_SQL),
    (steps.products_of_business, steps.PRODUCTS_OF_BUSINESS_SQL),
    (steps.repeated_product_ids, steps.REPEATED_PRODUCT_IDS_SQL),
    (steps.recommendations_with_rated_flag, steps.RECOMMENDATIONS_WITH_RATED_FLAG_SQL),
    (steps.enrich_all_recommendations, steps.ENRICH_ALL_RECOMMENDATIONS_SQL),
    (steps.conflicting_group_rows, steps.CONFLICTING_GROUP_ROWS_SQL),
    (steps.product_id_counts, steps.PRODUCT_ID_COUNTS_SQL),
    (steps.recommendation_row_count, steps.RECOMMENDATION_ROW_COUNT_SQL),
    (steps.distinct_outlet_count, steps.DISTINCT_OUTLET_COUNT_SQL),
    (steps.brand_pack_pairs, steps.BRAND_PACK_PAIRS_SQL),
    (steps.ranked_recommendations, steps.RANKED_RECOMMENDATIONS_SQL),
    (steps.sorted_product_report, steps.SORTED_PRODUCT_REPORT_SQL),
    (steps.lowest_rated_per_outlet_day, steps.LOWEST_RATED_PER_OUTLET_DAY_SQL),
    (steps.recommendation_days, steps.RECOMMENDATION_DAYS_SQL),
    (steps.lookback_starts, steps.LOOKBACK_STARTS_SQL),
    (steps.freshness_messages, steps.FRESHNESS_MESSAGES_SQL),
    (steps.freshness_check, steps.FRESHNESS_CHECK_SQL),
    (steps.group_key_uniqueness, steps.GROUP_KEY_UNIQUENESS_SQL),
    (steps.sku_group_dependency, steps.SKU_GROUP_DEPENDENCY_SQL),
    (jobs.data_quality_alerts, core.DATA_QUALITY_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("step,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, step, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(step(spark, data_dir), duck(data_dir), sql)


def test_sorted_report_rows_come_in_order(spark):
    rows = steps.sorted_product_report(spark, os.path.join(data_root(), "sf0.01")).collect()
    keys = [((r.brand_family is not None, r.brand_family or ""), (r.SKU_ID is not None, r.SKU_ID or 0)) for r in rows]
    assert keys == sorted(keys)
