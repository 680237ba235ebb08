"""Numbering rows inside groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from recoflow.operators.ranking import OrderKey, order_columns, row_number_in_group
from recoflow.sources.scratch import materialise

MAX_GROUP_ROWS = 1_000_000      # what one task sorts without trouble


def same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` between two aliased sides; NULL equals NULL."""
    condition = F.lit(True)
    for key in keys:
        condition &= F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return condition


def spread_in_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderKey],
                    tasks: int | None = None) -> DataFrame:
    """``df`` cut into ranges of (keys, order).

    ``_numbering_range`` names a row's range, ``_numbering_row`` breaks ties.

    Both steps are written out: a range has to hold the same rows whenever it is read, even if
    an executor was lost in between, and exact repeats have to be told apart to be spread.
    """
    rows = materialise(df.withColumn("_numbering_row", F.monotonically_increasing_id()), "rows-to-number")
    order = [*order_columns([*keys, *order_by]), F.col("_numbering_row")]
    ranges = rows.repartitionByRange(tasks, *order) if tasks else rows.repartitionByRange(*order)
    return materialise(ranges.withColumn("_numbering_range", F.spark_partition_id()), "ranges-to-number")


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderKey], name: str = "pos",
                max_group_rows: int = MAX_GROUP_ROWS, tasks: int | None = None) -> DataFrame:
    """Like :func:`row_number_in_group`, for groups of any size; the numbers are 64-bit.

    A group of more than ``max_group_rows`` is numbered by several tasks: each numbers one range of
    the order, and the rows in the group's earlier ranges are added. All other groups take the
    plain window and its single shuffle. Column names beginning with ``_numbering_`` are reserved.
    """
    plain = lambda rows: row_number_in_group(rows, keys, order_by, name).withColumn(name, F.col(name).cast("long"))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    large = materialise(sizes.where(F.col("_rows") > max_group_rows).select(*keys), "large-groups")
    if large.isEmpty():
        return plain(df)
    is_large = same_keys("d", "g", keys)
    rest = df.alias("d").join(large.alias("g"), is_large, "left_anti")
    placed = spread_in_order(df.alias("d").join(large.alias("g"), is_large, "left_semi"), keys, order_by, tasks)
    # One row per group and range, so the running total below is small.
    before = Window.partitionBy(*keys).orderBy("_numbering_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*keys, "_numbering_range").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = row_number_in_group(placed, [*keys, "_numbering_range"], [*order_by, "_numbering_row"], "_numbering_place")
    numbered = (within.alias("w").join(offsets.alias("o"), same_keys("w", "o", [*keys, "_numbering_range"]))
                .select(*[F.col(f"w.{c}") for c in df.columns],
                        (F.col("w._numbering_place") + F.col("o._before")).alias(name)))
    return plain(rest).unionByName(numbered)
