"""Joins: dimension enrichment and fetching the rows of offending keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

def enrich(fact: DataFrame, dim: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left-join dimension columns onto facts.

    Unmatched facts keep NULL columns; a key repeated in the dimension repeats the fact once
    per dimension row. The dimension is projected to the key and wanted columns first and rows
    with a NULL key are dropped (they can never match); Spark broadcasts it if its bytes allow.
    """
    side = dim.select(*on, *columns)
    for key in on:
        side = side.where(F.col(key).isNotNull())
    return fact.join(side, list(on), "left")


def rows_for_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (each row once; NULL keys never match)."""
    return df.join(keys.select(*on), list(on), "left_semi")
