"""Ranking rows inside groups and across a whole table.

Ascending sorts put NULL first and NaN last (NaN ranks above every number), which is the
order the recommendation jobs use for ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

OrderKey = str | Column


def order_columns(keys: Sequence[OrderKey]) -> list[Column]:
    return [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]


def row_number_in_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderKey],
                        name: str = "pos") -> DataFrame:
    """Number rows from 1 inside each group, ascending with NULLs first unless given."""
    window = Window.partitionBy(*keys).orderBy(*order_columns(order_by))
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderKey], k: int,
                    name: str = "pos") -> DataFrame:
    """Keep the first ``k`` rows of each group with their position.

    Filtering directly on ``row_number`` lets Spark plan a ``WindowGroupLimit`` that keeps at
    most ``k`` rows per group in every map task before the shuffle, so a group holding a
    large share of the rows never travels whole to one task.
    """
    ranked = row_number_in_group(df, keys, order_by, name)
    return ranked.where(F.col(name) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderKey]) -> DataFrame:
    """Exactly one whole row per group: the first under ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, "_pos").drop("_pos")


def top_n(df: DataFrame, order_by: Sequence[OrderKey], n: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``n`` rows with their rank (1..n).

    ``orderBy().limit()`` becomes a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so only ``n`` rows ever reach the final ranking step.
    """
    order = order_columns(order_by)
    best = df.orderBy(*order).limit(n)
    # The window below sees at most n rows, so the single partition is bounded.
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_report(df: DataFrame, *cols: OrderKey) -> DataFrame:
    """Sort a whole report ascending with NULLs first (range-partitioned, no single task)."""
    return df.orderBy(*order_columns(cols))
