"""Entry points: one function per query, taking ``(spark, data_dir)`` plus optional parameters.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Where a report has a run day
(``as_of``) and none is given, the latest LAST_UPDATE present in the recommendations is used, or
today if there is none. The daily runners (``run_...``) use today, so that they notice when no
data arrived. Jobs with an ``output_path`` also publish their
result there the way the daily job does, and return the published table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from recoflow.functions.dates import as_date
from recoflow.operators.checks import ALERT_SCHEMA
from recoflow.plans import (affinity, alerts as alert_reports, approx, business, catalog, core, graph, outlets, publication,
                            quality, reach, sales, segments, volume)
from recoflow.session import scratch_path
from recoflow.sources.history import merge_history
from recoflow.sources.incremental import load_new_recommendation_files, read_curated_recommendations
from recoflow.sources.keyed import is_folder, read_keyed_table, upsert_keyed_table
from recoflow.sources.scratch import ScratchTable, materialise
from recoflow.sources.sinks import export_violations, overwrite_partitions, read_partitioned
from recoflow.sources.tables import PRODUCT_SLIM_COLUMNS, Tables, table_path, typed_read_recommendations
from recoflow.streaming import jobs as streams, overdue


def latest_update(recs: DataFrame) -> dt.date | None:
    """The most recent update day present (the default run day)."""
    return recs.agg(F.max("LAST_UPDATE")).first()[0]


def today(spark: SparkSession) -> dt.date:
    return spark.range(1).select(F.current_date()).first()[0]


def run_day(tables: Tables, as_of) -> dt.date:
    """``as_of``, else the latest update day present, else today."""
    return as_of or latest_update(tables.recommendations) or today(tables.spark)


def _publish(df: DataFrame, output_path: str | None, by: list[str]) -> DataFrame:
    if output_path is None:
        return df
    overwrite_partitions(df, output_path, by)
    schema = df.select(*[c for c in df.columns if c not in by], *by).schema
    return read_partitioned(df.sparkSession, output_path, schema)


def min_rating_per_poc(spark: SparkSession, data_dir: str, since=core.DEFAULT_SINCE,
                       output_path: str | None = None) -> DataFrame:
    """Lowest-rated recommendation per outlet and update day; stored by LAST_UPDATE."""
    t = Tables(spark, data_dir)
    return _publish(core.min_rating_per_poc(t.recommendations, since), output_path, ["LAST_UPDATE"])


def recent_recommendations(spark: SparkSession, data_dir: str, as_of=None, days: int = core.DEFAULT_DAYS,
                           output_path: str | None = None) -> DataFrame:
    """Recently created recommendations with their business; stored by CREATED_DATE, business."""
    t = Tables(spark, data_dir)
    result = core.recent_recommendations(t.recommendations, t.hpid_info, run_day(t, as_of), days)
    return _publish(result, output_path, ["CREATED_DATE", "business"])


def recommendation_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows and outlets updated on the run day, and whether the day is stale."""
    t = Tables(spark, data_dir)
    return core.recommendation_freshness(t.recommendations, run_day(t, as_of))


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once in the slim product list."""
    return core.duplicate_products(Tables(spark, data_dir).product_slim)


def brand_pack_conflicts(spark: SparkSession, data_dir: str, business: str = core.DEFAULT_BUSINESS) -> DataFrame:
    """Product rows of groups with several brand-packs within one business."""
    return core.brand_pack_conflicts(Tables(spark, data_dir).products, business)


def data_quality_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Alert rows of the failing daily checks (freshness, duplicate ids, brand-packs)."""
    t = Tables(spark, data_dir)
    return core.data_quality_alerts(t.recommendations, t.product_slim, t.products, run_day(t, as_of))


ALERT_TABLE_SCHEMA = T.StructType([ALERT_SCHEMA["observed"], ALERT_SCHEMA["message"],
                                   ALERT_SCHEMA["check_date"], ALERT_SCHEMA["check_name"]])


def publish_check_results(spark: SparkSession, checks: dict[str, DataFrame], alerts: DataFrame,
                          alerts_path: str, exports_path: str) -> list[str]:
    """Store alerts by (check_date, check_name) and export the rows of each failing check.

    The alert rows are computed once and kept in memory for the writes; each failing check's
    violation rows are exported as CSV under ``exports_path/<check_date>/<check_name>``.
    A rerun for the same day replaces that day's alerts of failing checks; passing checks
    write nothing, so earlier alerts stay. Returns the names of the failing checks.
    """
    alerts = alerts.persist()
    try:
        failing = alerts.select("check_name", "check_date").collect()  # one row per failing check
        for row in failing:
            target = os.path.join(exports_path, row.check_date.isoformat(), row.check_name)
            export_violations(checks[row.check_name], target)
        if failing:
            overwrite_partitions(alerts, alerts_path, ["check_date", "check_name"])
    finally:
        alerts.unpersist()
    return [row.check_name for row in failing]


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The stored alert history."""
    return read_partitioned(spark, alerts_path, ALERT_TABLE_SCHEMA)


def run_data_quality_checks(spark: SparkSession, data_dir: str, alerts_path: str, exports_path: str,
                            as_of=None) -> list[str]:
    """The daily check job: run the three checks, store alerts, export violations."""
    t = Tables(spark, data_dir)
    day = as_of or today(spark)
    checks = core.data_quality_violations(t.recommendations, t.product_slim, t.products, day)
    alerts = core.data_quality_alerts(t.recommendations, t.product_slim, t.products, day)
    return publish_check_results(spark, checks, alerts, alerts_path, exports_path)


# ---------------------------------------------------------------------------------------------
# Reports, checks and derived tables. Each reads the tables of ``data_dir`` and returns a lazy
# DataFrame; the ones with storage steps publish when given an output path.
# ---------------------------------------------------------------------------------------------



def _span(tables: Tables):
    row = tables.recommendations.agg(F.min("LAST_UPDATE"), F.max("LAST_UPDATE")).first()
    return row[0], row[1]


def daily_recommendation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outlets, groups, products and mean rating per update day."""
    return volume.daily_recommendation_volume(Tables(spark, data_dir).recommendations)


def rating_stats_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per raw model label."""
    return volume.rating_stats_by_model(Tables(spark, data_dir).recommendations)


def top_groups_per_business(spark: SparkSession, data_dir: str, as_of=None, days: int = core.DEFAULT_DAYS,
                            n: int = 5) -> DataFrame:
    """The product groups reaching most outlets per business over the recent window."""
    t = Tables(spark, data_dir)
    return business.top_groups_per_business(t.recommendations, t.hpid_info, run_day(t, as_of), days, n)


def poc_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct rows of each outlet's latest update day."""
    return outlets.poc_latest_snapshot(Tables(spark, data_dir).recommendations)


def poc_recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, dropped and kept between consecutive snapshots of each outlet."""
    return outlets.poc_recommendation_churn(Tables(spark, data_dir).recommendations)


def pocs_current(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Latest version of each outlet; upserted into a table keyed by poc_code when given a path."""
    result = outlets.pocs_current(Tables(spark, data_dir).pocs)
    if output_path is None:
        return result
    upsert_keyed_table(spark, result, output_path, ["poc_code"], outlets.latest_poc_order())
    return read_keyed_table(spark, output_path)


def pocs_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Validity intervals of outlet versions; merged into a history table when given a path."""
    t = Tables(spark, data_dir)
    if output_path is None:
        return outlets.pocs_history(t.pocs)
    merge_history(spark, t.pocs, output_path)
    return read_keyed_table(spark, output_path)


def recommendations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and outlets per current outlet channel."""
    t = Tables(spark, data_dir)
    return outlets.recommendations_by_channel(t.recommendations, t.pocs)


def supplemental_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """reason, campaign and rank from each row's JSON text."""
    return business.supplemental_parsed(Tables(spark, data_dir).recommendations)


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outlets and reasons per update day and campaign."""
    return business.campaign_reach(Tables(spark, data_dir).recommendations)


def quantity_by_group_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested units per update day and product group."""
    return volume.quantity_by_group_day(Tables(spark, data_dir).recommendations)


def top_pocs_by_volume(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The outlets with most rows and their share of all rows."""
    return volume.top_pocs_by_volume(Tables(spark, data_dir).recommendations, n)


def volume_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update days whose volume is far from the previous four weeks."""
    return volume.volume_anomaly_days(Tables(spark, data_dir).recommendations)


def hpid_business_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows of product groups listed under several business values."""
    return quality.hpid_business_conflicts(Tables(spark, data_dir).hpid_info)


def group_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of recommendation group names that carry several."""
    return quality.group_description_conflicts(Tables(spark, data_dir).recommendations)


def product_slim_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Slim product rows loaded on the run day, and whether the list is stale."""
    t = Tables(spark, data_dir)
    return quality.product_slim_freshness(t.product_slim, run_day(t, as_of))


def pocs_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Outlet versions recorded on the run day, and whether the master is stale."""
    t = Tables(spark, data_dir)
    return outlets.pocs_freshness(t.pocs, run_day(t, as_of))


def recommendation_freshness_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The daily freshness check for every day of a range (default: the table's span)."""
    t = Tables(spark, data_dir)
    if start is None or end is None:
        first, last = _span(t)
        start, end = start or first, end or last
    return quality.recommendation_freshness_series(t.recommendations, start, end)


def recommendation_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recommendation rows delivered more than once, with their copies."""
    return quality.recommendation_exact_duplicates(Tables(spark, data_dir).recommendations)


def dedup_recommendations(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One copy of each distinct recommendation row; stored by LAST_UPDATE when given a path."""
    result = quality.dedup_recommendations(Tables(spark, data_dir).recommendations)
    return _publish(result, output_path, ["LAST_UPDATE"])


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values of every recommendation column."""
    return quality.column_null_profile(Tables(spark, data_dir).recommendations)


def created_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update day, rows created after their update day."""
    return volume.created_after_update(Tables(spark, data_dir).recommendations)


def recommendation_quarantine(spark: SparkSession, data_dir: str, usable_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Quarantined rows with their reason; with paths, usable rows are stored by LAST_UPDATE
    and quarantined rows (with reason) in their own table, both replacing only the days
    present, so a rerun after a stop leaves the same tables as one clean run."""
    usable, quarantined = quality.split_quarantine(Tables(spark, data_dir).recommendations)
    if usable_path is None or quarantine_path is None:
        return quarantined
    overwrite_partitions(usable, usable_path, ["LAST_UPDATE"])
    return _publish(quarantined, quarantine_path, ["LAST_UPDATE"])


def business_daily_summary(spark: SparkSession, data_dir: str, as_of=None, days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Per creation day and business over the recent window: rows, outlets, groups, rating."""
    t = Tables(spark, data_dir)
    return business.business_daily_summary(t.recommendations, t.hpid_info, run_day(t, as_of), days)


def update_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per update day and days between creation and update."""
    return volume.update_lag_distribution(Tables(spark, data_dir).recommendations)


def rating_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per type and tenth of the rating range."""
    return volume.rating_histogram_by_type(Tables(spark, data_dir).recommendations)


def rating_range_per_poc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest numeric rating per outlet and update day."""
    return volume.rating_range_per_poc_day(Tables(spark, data_dir).recommendations)


def active_pocs_without_recommendations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active outlets with no recommendation on the run day."""
    t = Tables(spark, data_dir)
    return outlets.active_pocs_without_recommendations(t.pocs, t.recommendations, run_day(t, as_of))


def all_checks_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Alert rows of every failing check of the tables for the run day."""
    t = Tables(spark, data_dir)
    return quality.all_checks_alerts(t.recommendations, t.product_slim, t.products, t.pocs, t.hpid_info,
                                     run_day(t, as_of))


def run_all_checks(spark: SparkSession, data_dir: str, alerts_path: str, exports_path: str,
                   as_of=None) -> list[str]:
    """The daily job over every check: store alerts and export the failing checks' rows."""
    t = Tables(spark, data_dir)
    day = as_of or today(spark)
    results = quality.all_check_results(t.recommendations, t.product_slim, t.products, t.pocs, t.hpid_info, day)
    alerts = quality.alerts_from_results(results, day)
    return publish_check_results(spark, results, alerts, alerts_path, exports_path)


def model_rating_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean rating per normalised model label and update day."""
    return volume.model_rating_trailing_mean(Tables(spark, data_dir).recommendations)


def poc_product_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, snapshot days and rows per outlet and product."""
    return outlets.poc_product_tenure(Tables(spark, data_dir).recommendations)


def zone_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outlets and mean rating by current zone and segment with subtotals."""
    t = Tables(spark, data_dir)
    return outlets.zone_segment_rollup(t.recommendations, t.pocs)


def daily_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each recommendation type per update day, side by side."""
    return volume.daily_type_mix(Tables(spark, data_dir).recommendations)


def hpid_info_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups listed more than once in the group dimension."""
    return quality.hpid_info_duplicate_keys(Tables(spark, data_dir).hpid_info)


def products_duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with several rows in the product master, and their distinct versions."""
    return quality.products_duplicate_skus(Tables(spark, data_dir).products)


def sku_group_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows of SKUs listed under several product groups."""
    return quality.sku_group_dependency_violations(Tables(spark, data_dir).products)


def product_slim_current(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Latest load of each product id; upserted into a table keyed by pid when given a path
    (each distinct row with a NULL pid is kept aside in ``<output_path>_null_pid``)."""
    t = Tables(spark, data_dir)
    result = business.product_slim_current(t.product_slim)
    if output_path is None:
        return result
    upsert_keyed_table(spark, result, output_path, ["pid"], business.latest_load_order())
    upsert_keyed_table(spark, t.product_slim.where(F.col("pid").isNull()), output_path + "_null_pid",
                       [c for c in PRODUCT_SLIM_COLUMNS if c != "pid"], ["pid"])
    return read_keyed_table(spark, output_path)


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, outlets, days and mean rating per recommended product, and whether it is listed."""
    t = Tables(spark, data_dir)
    return business.product_reach(t.recommendations, t.product_slim)


def approx_top_products(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most recommended products with their row counts."""
    return approx.approx_top_products(Tables(spark, data_dir).recommendations, n)


def model_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings and rows per normalised model label."""
    return volume.model_label_variants(Tables(spark, data_dir).recommendations)


def weekly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per week and type with the change from the previous week."""
    return volume.weekly_volume_change(Tables(spark, data_dir).recommendations)


def orphan_high_pid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update day, rows whose product group is missing from the group dimension."""
    t = Tables(spark, data_dir)
    return quality.orphan_high_pid_recommendations(t.recommendations, t.hpid_info)


def orphan_pid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products missing from the slim product list."""
    t = Tables(spark, data_dir)
    return quality.orphan_pid_recommendations(t.recommendations, t.product_slim)


def product_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product id of the master and the slim list with its rows on each side."""
    t = Tables(spark, data_dir)
    return quality.product_master_reconciliation(t.products, t.product_slim)


def recommendation_group_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations under a group the product master never lists for the product."""
    t = Tables(spark, data_dir)
    return quality.recommendation_group_mismatch(t.recommendations, t.products)


def brand_pack_conflicts_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups with several brand-packs inside each business."""
    return quality.brand_pack_conflicts_by_business(Tables(spark, data_dir).products)


def products_business_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups whose business differs between the product master and the dimension."""
    t = Tables(spark, data_dir)
    return quality.products_business_disagreement(t.products, t.hpid_info)


def enrichment_coverage(spark: SparkSession, data_dir: str, as_of=None, days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Rows in, out, unmatched and multiplied by the business enrichment per creation day."""
    t = Tables(spark, data_dir)
    return quality.enrichment_coverage(t.recommendations, t.hpid_info, run_day(t, as_of), days)


def min_rating_per_poc_for_business(spark: SparkSession, data_dir: str, business_line: str = core.DEFAULT_BUSINESS,
                                    since=core.DEFAULT_SINCE) -> DataFrame:
    """The minimum-rating job over the product groups of one business line."""
    t = Tables(spark, data_dir)
    return business.min_rating_per_poc_for_business(t.recommendations, t.hpid_info, business_line, since)


def lowest_k_per_poc(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k lowest-rated distinct recommendations per outlet and update day."""
    return business.lowest_k_per_poc(Tables(spark, data_dir).recommendations, k)


def approx_distinct_pocs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct outlets per update day."""
    return approx.approx_distinct_pocs_per_day(Tables(spark, data_dir).recommendations)


def approx_rating_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating percentiles per raw model label."""
    return approx.approx_rating_quantiles_by_model(Tables(spark, data_dir).recommendations)


def sample_recommendations_per_day(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                   seed: int = 17) -> DataFrame:
    """About one row in a hundred of each update day, for manual review."""
    return approx.sample_recommendations_per_day(Tables(spark, data_dir).recommendations, fraction, seed)


def brand_pack_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of product groups linked through shared brand-packs."""
    return graph.brand_pack_components(Tables(spark, data_dir).products)


def poc_recommendation_clusters(spark: SparkSession, data_dir: str, k: int = segments.DEFAULT_SEGMENTS) -> DataFrame:
    """Outlet segments from their recommendation mixes."""
    t = Tables(spark, data_dir)
    return segments.poc_recommendation_clusters(t.recommendations, t.pocs, k)


def recommendations_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation files read under the declared schema, dates made lenient."""
    return typed_read_recommendations(spark, table_path(data_dir, "recommendations"))


# ---------------------------------------------------------------------------------------------
# Incremental and streaming jobs over the files of ``data_dir``. Without a ``work_dir`` each
# call starts a fresh run in a new folder under the shared checkpoint root; pass the same
# ``work_dir`` again to continue from its checkpoint.
# ---------------------------------------------------------------------------------------------

def _files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern of a table stored as one file or as a folder of part files."""
    path = table_path(data_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, os.path.basename(path))


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or scratch_path(spark, name)


def recommendations_incremental_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load recommendation files not yet loaded into the curated table, exactly once each."""
    work = _work(spark, "recommendations_incremental_load", work_dir)
    table = os.path.join(work, "table")
    folder, pattern = _files(spark, data_dir, "recommendations")
    load_new_recommendation_files(spark, folder, table, os.path.join(work, "checkpoint"), pattern)
    return read_curated_recommendations(spark, table)


def stream_recommendation_freshness(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running rows and outlets per update day as recommendation files arrive."""
    work = _work(spark, "stream_recommendation_freshness", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_recommendation_freshness(spark, folder, work, pattern)


def stream_hourly_scoring_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows scored per hour and model label as recommendation files arrive."""
    work = _work(spark, "stream_hourly_scoring_volume", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_hourly_scoring_volume(spark, folder, work, pattern)


def stream_min_rating_per_poc(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              since=core.DEFAULT_SINCE) -> DataFrame:
    """The minimum-rating table kept current as recommendation files arrive."""
    work = _work(spark, "stream_min_rating_per_poc", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_min_rating_per_poc(spark, folder, work, since, pattern)


def stream_pocs_current(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current outlet master kept up to date as outlet files arrive."""
    work = _work(spark, "stream_pocs_current", work_dir)
    folder, pattern = _files(spark, data_dir, "pocs")
    return streams.stream_pocs_current(spark, folder, work, pattern)


def stream_recent_recommendations(spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of=None,
                                  days: int = core.DEFAULT_DAYS) -> DataFrame:
    """Recent recommendations with their business, appended as files arrive."""
    t = Tables(spark, data_dir)
    work = _work(spark, "stream_recent_recommendations", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_recent_recommendations(spark, folder, work, t.hpid_info, run_day(t, as_of), days,
                                                 pattern)


def stream_dedup_recommendations(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """First copies of recommendation rows, appended as files arrive."""
    work = _work(spark, "stream_dedup_recommendations", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_dedup_recommendations(spark, folder, work, pattern)


def stream_duplicate_products(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Product ids seen more than once, as slim product files arrive."""
    work = _work(spark, "stream_duplicate_products", work_dir)
    folder, pattern = _files(spark, data_dir, "product_slim")
    return streams.stream_duplicate_products(spark, folder, work, pattern)


def stream_recommendation_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantined recommendation rows, split off as files arrive."""
    work = _work(spark, "stream_recommendation_quarantine", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_recommendation_quarantine(spark, folder, work, pattern)


def stream_late_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """Recommendation rows arriving after their update day was published."""
    work = _work(spark, "stream_late_rows", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendations")
    return streams.stream_late_rows(spark, folder, work, pattern,
                                    max_files_per_trigger=max_files_per_trigger)


def stale_day_streaks(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Runs of consecutive stale days of the three freshness checks (default range: the
    recommendations' span of update days)."""
    t = Tables(spark, data_dir)
    if start is None or end is None:
        first, last = _span(t)
        start, end = start or first, end or last
    return quality.stale_day_streaks(t.recommendations, t.product_slim, t.pocs, start, end)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert with the first and last day its check kept failing."""
    return alert_reports.alert_history(Tables(spark, data_dir).alerts)


def outlet_visit_list(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Products recommended to each active outlet on the run day, with readable names."""
    t = Tables(spark, data_dir)
    return sales.outlet_visit_list(t.recommendations, t.pocs, t.product_slim, run_day(t, as_of))


def visit_list_changes(spark: SparkSession, data_dir: str, before=None, after=None) -> DataFrame:
    """What turns the visit list of the day ``before`` into that of the day ``after``.

    Without dates, the run day is compared with the latest update day before it.
    """
    t = Tables(spark, data_dir)
    after = as_date(run_day(t, after))
    before = before or latest_update(t.recommendations.where(F.col("LAST_UPDATE") < F.lit(after))) or after
    days = [sales.outlet_visit_list(t.recommendations, t.pocs, t.product_slim, day) for day in (before, after)]
    return sales.visit_list_changes(*days)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per product from the three product tables."""
    t = Tables(spark, data_dir)
    return catalog.product_catalog(t.products, t.product_slim, t.hpid_info)


def republish_min_ratings(spark: SparkSession, data_dir: str, since=core.DEFAULT_SINCE,
                          output_path: str | None = None) -> DataFrame:
    """Outlet days whose published lowest rating is out of date; all outlets of those days are published again.

    The present rows replace the days' partitions of the table at ``output_path`` (default: a new
    folder under the shared checkpoint root).
    """
    t = Tables(spark, data_dir)
    ratings = materialise(publication.lowest_ratings_then_and_now(t.recommendation_arrivals, t.publications, since),
                          "lowest-ratings")
    changes = publication.outdated_ratings(ratings)
    affected = ratings.join(changes.select("LAST_UPDATE").distinct(), "LAST_UPDATE", "left_semi")
    overwrite_partitions(affected.select("poc_code", "now.HIGH_pid", "now.rating", "now.recommendation_ts", "LAST_UPDATE"),
                         output_path or scratch_path(spark, "republished_min_ratings"), ["LAST_UPDATE"])
    return changes


def products_recommended_together(spark: SparkSession, data_dir: str, min_share: float = affinity.MIN_SHARE) -> DataFrame:
    """Sets of products often recommended to an outlet on the same day."""
    return affinity.products_recommended_together(Tables(spark, data_dir).recommendations, min_share)


def similar_outlets(spark: SparkSession, data_dir: str, min_similarity: float = affinity.MIN_SIMILARITY,
                    min_products: int = affinity.MIN_PRODUCTS) -> DataFrame:
    """Pairs of outlets that are recommended largely the same products."""
    return affinity.similar_outlets(Tables(spark, data_dir).recommendations, min_similarity, min_products)


def trailing_outlet_reach(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Outlets reached by each recommendation type in the last 7 and 28 days, for every day.

    The daily sketches are stored by day at ``summary_path`` (default: a new folder under the shared
    checkpoint root), where ``plans.reach.outlets_reached`` answers any other period from them.
    """
    path = summary_path or scratch_path(spark, "outlet_sketches")
    sketches = reach.daily_outlet_sketches(Tables(spark, data_dir).recommendations)
    overwrite_partitions(sketches, path, ["LAST_UPDATE"])
    schema = sketches.select("type", "outlets", "LAST_UPDATE").schema
    return reach.trailing_outlet_reach(read_partitioned(spark, path, schema))


def stream_overdue_snapshots(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             deadline=overdue.DEADLINE) -> DataFrame:
    """Days whose recommendations had not begun to arrive by the deadline, as deliveries stream in."""
    work = _work(spark, "stream_overdue_snapshots", work_dir)
    folder, pattern = _files(spark, data_dir, "recommendation_arrivals")
    return overdue.stream_overdue_snapshots(spark, folder, work, deadline, pattern)


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pair of models rates the same products for the same outlets on the same day."""
    return sales.model_head_to_head(Tables(spark, data_dir).recommendations)


def daily_run(spark: SparkSession, data_dir: str, as_of=None, days: int = core.DEFAULT_DAYS, since=core.DEFAULT_SINCE,
              business: str = core.DEFAULT_BUSINESS, work_dir: str | None = None) -> DataFrame:
    """Publish both recommendation tables and run the three data checks: one row per job.

    Tables, alerts and exported violations go to sub-folders of ``work_dir`` (default: a new
    folder under the shared checkpoint root).
    """
    t, day, work = Tables(spark, data_dir), as_date(as_of or today(spark)), _work(spark, "daily_run", work_dir)
    published = {
        "min_rating_per_poc": (core.min_rating_per_poc(t.recommendations, since), ["LAST_UPDATE"]),
        "recent_recommendations": (core.recent_recommendations(t.recommendations, t.hpid_info, day, days),
                                   ["CREATED_DATE", "business"]),
    }
    report = []
    for job, (rows, by) in published.items():
        computed = ScratchTable(rows, job)  # so that the count needs no second run
        overwrite_partitions(computed.rows, os.path.join(work, job), by)
        report.append((job, day, computed.rows.count(), False))
        computed.drop()
    fresh = core.recommendation_freshness(t.recommendations, day).first()
    report.append(("recommendation_freshness", day, fresh.row_count, fresh.row_count == 0))
    for job, violations in (("duplicate_products", core.duplicate_products(t.product_slim)),
                            ("brand_pack_conflicts", core.brand_pack_conflicts(t.products, business))):
        count = violations.persist().count()  # computed once for the count and the export
        if count:
            export_violations(violations, os.path.join(work, "violations", day.isoformat(), job))
        violations.unpersist()
        report.append((job, day, count, count > 0))
    result = spark.createDataFrame(report, "job string, run_date date, rows long, alert boolean")
    alerts = result.where("alert").select(
        F.col("rows").alias("observed"), F.concat_ws(" ", "job", F.lit("failed:"), "rows", F.lit("rows")).alias("message"),
        F.col("run_date").alias("check_date"), F.col("job").alias("check_name"))
    overwrite_partitions(alerts, os.path.join(work, "alerts"), ["check_date", "check_name"])
    return result


def run_freshness_backfill(spark: SparkSession, data_dir: str, alerts_path: str, start=None, end=None) -> int:
    """Run the recommendation freshness check for every day of a range and store one
    recommendation_freshness alert per stale day (partitioned by check_date, check_name).
    Returns the number of stale days."""
    series = recommendation_freshness_series(spark, data_dir, start, end)
    alerts = quality.freshness_series_alerts(series).persist()
    try:
        stale = alerts.count()
        if stale:
            overwrite_partitions(alerts, alerts_path, ["check_date", "check_name"])
    finally:
        alerts.unpersist()
    return stale
