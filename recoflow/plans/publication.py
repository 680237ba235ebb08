"""Which published lowest ratings are out of date because rows landed after publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from recoflow.operators.filters import since as since_filter
from recoflow.plans import core


def lowest_ratings_then_and_now(arrivals: DataFrame, publications: DataFrame,
                                since: dt.date | str = core.DEFAULT_SINCE) -> DataFrame:
    """Per outlet and published day the lowest-rated row as of the latest publication (``then``, NULL if
    nothing had arrived) and of all rows (``now``).

    One aggregate finds both, so rows are combined before they are shuffled and a busy outlet is no
    bottleneck. The order is that of the minimum-rating job.
    """
    published = (since_filter(publications, "LAST_UPDATE", since).where(F.col("published_at").isNotNull())
                 .groupBy("LAST_UPDATE").agg(F.max("published_at").alias("published_at")))
    row = F.struct(*core.MIN_RATING_ORDER)
    return (arrivals.join(published, "LAST_UPDATE").groupBy("poc_code", "LAST_UPDATE")
            .agg(F.min(F.when(F.col("arrived_at") <= F.col("published_at"), row)).alias("then"), F.min(row).alias("now")))


def outdated_ratings(ratings: DataFrame) -> DataFrame:
    """The outlet days whose published row is missing or no longer the lowest-rated one."""
    columns = ["HIGH_pid", "rating", "recommendation_ts"]
    return ratings.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        "poc_code", "LAST_UPDATE", F.when(F.col("then").isNull(), "added").otherwise("changed").alias("change"),
        *[F.col(f"then.{c}").alias(f"old_{c}") for c in columns], *[f"now.{c}" for c in columns])


REPUBLISH_MIN_RATINGS_SQL = """
WITH p AS (SELECT LAST_UPDATE, MAX(published_at) AS published_at FROM publications
           WHERE LAST_UPDATE >= DATE '2023-05-12' AND published_at IS NOT NULL GROUP BY 1),
a AS (SELECT a.*, arrived_at <= published_at AS in_time FROM recommendation_arrivals a JOIN p USING (LAST_UPDATE)),
n AS (SELECT * FROM a QUALIFY ROW_NUMBER() OVER (PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) = 1),
o AS (SELECT * FROM a WHERE in_time QUALIFY ROW_NUMBER() OVER (PARTITION BY poc_code, LAST_UPDATE
          ORDER BY rating NULLS FIRST, HIGH_pid NULLS FIRST, recommendation_ts NULLS FIRST) = 1)
SELECT n.poc_code, n.LAST_UPDATE, CASE WHEN o.in_time IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.HIGH_pid AS old_HIGH_pid, o.rating AS old_rating, o.recommendation_ts AS old_recommendation_ts,
       n.HIGH_pid, n.rating, n.recommendation_ts
FROM n LEFT JOIN o ON n.poc_code IS NOT DISTINCT FROM o.poc_code AND n.LAST_UPDATE = o.LAST_UPDATE
WHERE o.in_time IS NULL OR (n.HIGH_pid, n.rating, n.recommendation_ts) IS DISTINCT FROM (o.HIGH_pid, o.rating, o.recommendation_ts)
"""
