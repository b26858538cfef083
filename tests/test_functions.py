"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velocast.functions import datetimes
from velocast.functions.categories import category_indicator, one_hot_columns
from velocast.functions.missing import all_present
from velocast.schemas import FEED_HEADER


def test_text_parts_by_position(spark):
    cases = [
        ("2011-01-02 05:00:00", "ymd", (2011, 1, 2, 5)),
        ("2012-02-29 23:45:10", "ymd", (2012, 2, 29, 23)),
        ("01-20-2011 5:00", "mdy", (2011, 1, 20, 5)),
        ("2011-02-30 05:00:00", "ymd", (2011, 2, 30, 5)),
        ("2011-01-02", "ymd", (2011, 1, 2, None)),
        ("1/20/2011 5:00", "ymd", (None, None, None, 5)),
        (" 2011-01-02 05:00:00", "ymd", (None, None, None, None)),
        ("", "ymd", (None, None, None, None)),
        ("+2011-01-02 05:00:00", "ymd", (None, 1, 2, 5)),
    ]
    for text, order, want in cases:
        df = spark.createDataFrame([(text,)], "t string")
        p = datetimes.text_parts(F.col("t"), order)
        got = df.select(p["year"], p["month"], p["day"], p["hour"]).first()
        assert tuple(got) == want, text


def test_strict_hour_and_calendar_parts(spark):
    rows = [("2011-01-02 05:00:00",), (" 2011-01-02 05:00:00  ",), ("2011-02-30 05:00:00",),
            ("2011-01-02 24:00:00",), ("2011-1-2 5:00:00",), ("2011-01-02T05:00:00",),
            ("2011-01-02",), (None,), ("2011-01-02 05:00:0Z",), ("2011-01-02 05:00:00.5",), ("12011-01-02 05:00:00",)]
    df = spark.createDataFrame(rows, "t string").withColumn("ts", datetimes.strict_hour("t"))
    got = [r["ts"] for r in df.collect()]
    assert got[0] == dt.datetime(2011, 1, 2, 5) and got[1] == dt.datetime(2011, 1, 2, 5)
    assert got[2:] == [None] * 9
    p = datetimes.calendar_parts(F.col("ts"))
    first = df.select(*p.values()).first()
    assert tuple(first) == (2011, 1, 2, 5)


def test_rebuild_is_unpadded_and_null_safe(spark):
    df = spark.createDataFrame([(2011, 1, 2, 5), (2012, 2, 29, 23), (2011, 1, 2, None)],
                               "y int, m int, d int, h int")
    got = [r[0] for r in df.select(datetimes.rebuild_hour_text("y", "m", "d", "h")).collect()]
    assert got == ["2011-1-2 5:00:00", "2012-2-29 23:00:00", None]


def test_layout(spark):
    df = spark.createDataFrame([("2011-01-02 05:00:00",), (" 2011-01-02 05:00:00",),
                                ("2011-02-30 05:00:00",), ("1/20/2011 5:00",)], "t string")
    got = [r[0] for r in df.select(datetimes.layout("t")).collect()]
    assert got == ["standard", "padded", "other", "other"]


def test_indicators_never_null(spark):
    df = spark.createDataFrame([(1,), (4,), (7,), (0,), (None,)], "season int")
    out = one_hot_columns(df, "season", drop=False).orderBy(F.col("season").asc_nulls_last())
    got = {r["season"]: tuple(r[f"season_{i}"] for i in range(1, 5)) for r in out.collect()}
    assert got == {0: (0, 0, 0, 0), 1: (1, 0, 0, 0), 4: (0, 0, 0, 1), 7: (0, 0, 0, 0),
                   None: (0, 0, 0, 0)}
    ind = df.select(category_indicator("season", 1).alias("i"))
    assert ind.where(F.col("i").isNull()).count() == 0


# Landed lines, made up for the test: good ones, and each kind of defect.
LINES = [
    ("2011-01-20 08:00:00,1,0,1,2,9.5,11.25,60,12.5", None),
    ("2009-06-01 08:00:00,2,0,1,1,20,22,50,5", None),
    ("2011-01-20 08:00:00,1,0,1,7,9.5,11.25,60,12.5", None),
    ("2011-01-20 08:00:00,1,0,1,2,9.5,11.25,60,12.5\r", None),
    ("2011-01-20 08:00:00,1,0,1", "fields"),
    ("2011-01-20 08:00:00,1,0,1,2,9.5,11.25,60,12.5,99", "fields"),
    ("2011-01-20 08:00:00,1,0,1,2,warm,11.25,60,12.5", "number"),
    ("2011-01-20 08:00:00,1,0,1,2,NaN,11.25,60,12.5", "number"),
    ("2011-01-20 08:00:00,1,0,1,2,Infinity,11.25,60,12.5", "number"),
    ("2011-01-20 08:00:00,1,0,1,2,9.5,11.25,,12.5", "empty"),
    ("junk,1,0,1,2,9.5,11.25,60,12.5", "datetime"),
    (FEED_HEADER, "datetime"),
    ("", "fields"),
    ("2011-01-20 08:00:00, 1,0,1,2,9.5,11.25,60,12.5", "number"),
    (" 2011-01-20 08:00:00,1,0,1,2,9.5,11.25,60,12.5", "datetime"),
    ("2011-01-20 08:00:00,1,0,1,2,9,5,11.25,60,12.5", "fields"),
    ("2011-01-20 08:00:00,1,0,1,2,9.5,11.25,60,12.5\r\r", "number"),
]


def test_missing_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (float("nan"), 2.0)], "a double, b double")
    assert df.where(all_present(df)).count() == 1


@pytest.mark.parametrize("order", ["ymd", "mdy"])
def test_text_parts_rejects_unknown_order(order):
    datetimes.text_parts(F.col("x"), order)
    with pytest.raises(ValueError):
        datetimes.text_parts(F.col("x"), "dmy")
