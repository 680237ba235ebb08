"""Numbering rows in groups that several tasks share."""

import random

import pytest
from pyspark.sql import functions as F

from recoflow.operators.numbering import number_rows, spread_in_order
from recoflow.operators.ranking import row_number_in_group

SCHEMA = "outlet long, day string, rating double, note string, _before string"


@pytest.fixture()
def ratings(spark):
    chance = random.Random(3)
    rows = [(chance.choice([1, 1, 1, None, 2, 3]), chance.choice(["a", None]), chance.choice([None, 0.1, 0.2, float("nan")]),
             str(i), "kept") for i in range(3000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("limit", [10, 600, 10_000])
def test_numbers_equal_those_of_one_sort(ratings, limit):
    keys, order = ["outlet", "day"], ["rating", "note"]
    got = number_rows(ratings, keys, order, max_group_rows=limit, tasks=7)
    expected = row_number_in_group(ratings, keys, order).withColumn("pos", F.col("pos").cast("long"))
    assert got.columns == expected.columns
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_exact_repeats_get_numbers_of_their_own(spark):
    same = spark.range(500).select(F.lit(None).cast("long").alias("outlet"), F.lit(1.0).alias("rating"))
    got = number_rows(same, ["outlet"], ["rating"], max_group_rows=50, tasks=4)
    assert sorted(r.pos for r in got.collect()) == list(range(1, 501))
    assert number_rows(same.limit(0), ["outlet"], ["rating"]).count() == 0


def test_a_group_with_half_the_rows_is_split(ratings):
    placed = spread_in_order(ratings, ["outlet", "day"], ["rating"], tasks=8)
    largest = placed.where("outlet = 1").groupBy("_numbering_range").count().agg(F.max("count")).first()[0]
    assert placed.select("_numbering_range").distinct().count() == 8 and largest < 600
