"""Column helpers: lenient day parsing, JSON fields, label normalisation, typed reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recoflow.functions.dates import to_day
from recoflow.functions.supplemental import parse_supplemental
from recoflow.sources.tables import RECOMMENDATION_COLUMNS, conform_recommendations


def test_to_day_reads_text_leniently(spark):
    values = [" 2024-03-05 ", "2024-03-05T10:00:00", "2024-03-05 23:59", "2024-3-5", "2024", "2024-02-30", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(to_day("s", df.schema["s"].dataType).alias("d")).collect()]
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_to_day_of_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 59),)], "t timestamp_ntz")
    assert df.select(to_day("t", df.schema["t"].dataType)).first()[0] == dt.date(2024, 3, 5)


def test_supplemental_fields_and_validity(spark):
    # Made-up JSON texts, including cut-off and wrongly typed ones.
    texts = ['{"reason":"a","campaign":"C-1","rank":3,"score_parts":[1,2]}', None, "", "{}", "n/a",
             '{"reason":"a","campaign":"C-1","ra', '{"reason":5,"campaign":null,"rank":3.5}', '{"rank":"7"}',
             "[1,2]", '{"rank":12345678901}', '  {"reason":"x"}  ']
    df = spark.createDataFrame([(t,) for t in texts], "supplemental string")
    cols = parse_supplemental("supplemental")
    got = [tuple(r) for r in df.select(cols["reason"], cols["campaign"], cols["rec_rank"], cols["valid_json"]).collect()]
    assert got == [("a", "C-1", 3, True), (None, None, None, False), (None, None, None, False),
                   (None, None, None, True), (None, None, None, False), (None, None, None, False),
                   (None, None, None, True), (None, None, None, True), (None, None, None, False),
                   (None, None, None, True), ("x", None, None, True)]


def test_conform_reads_text_and_timestamp_dates_without_dropping_rows(spark):
    df = spark.createDataFrame(
        [(1, "2024-03-05", dt.datetime(2024, 3, 4, 8)), (2, "junk", None), (3, None, dt.datetime(2024, 3, 1))],
        "poc_code int, LAST_UPDATE string, CREATED_DATE timestamp_ntz")
    out = conform_recommendations(df)
    assert out.columns == RECOMMENDATION_COLUMNS
    got = [(r.poc_code, r.LAST_UPDATE, r.CREATED_DATE) for r in out.orderBy("poc_code").collect()]
    assert got == [(1, dt.date(2024, 3, 5), dt.date(2024, 3, 4)), (2, None, None), (3, None, dt.date(2024, 3, 1))]
    assert dict(out.dtypes)["poc_code"] == "bigint" and out.where(F.col("rating").isNull()).count() == 3
