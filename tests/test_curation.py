"""Validation, curation, duplicates and the batch merge of corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from velocast.operators.validation import latest_per_key, with_validation
from velocast.plans import curation
from velocast.schemas import RENTAL_COLUMNS, RENTAL_DDL
from velocast.session import scratch_path
from velocast.sources import tables


# Reports below are made up for the test.
def _row(station, text, count, loaded, **kw):
    base = dict(station_id=station, system_id=1, datetime=text, season=1, holiday=0,
                workingday=1, weather=1, temp=10.0, atemp=11.0, humidity=50.0, windspeed=5.0,
                casual=0, registered=count, count=count,
                loaded_at=dt.datetime(2011, 1, 2) + dt.timedelta(hours=loaded))
    base.update(kw)
    return tuple(base[c] for c in RENTAL_COLUMNS)


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        _row(1, "2011-01-01 05:00:00", 5, 0),
        _row(1, "2011-02-30 05:00:00", 5, 0, season=None),
        _row(1, "2011-01-01 06:00:00", 5, 0, season=0, weather=7),
        _row(1, "2011-01-01 07:00:00", 5, 0, weather=7),
        _row(1, "2011-01-01 08:00:00", 5, 0, holiday=2),
        _row(1, "2011-01-01 09:00:00", 5, 0, windspeed=float("nan")),
        _row(1, "2011-01-01 10:00:00", 5, 0, casual=-1, registered=6),
        _row(1, "2011-01-01 11:00:00", 5, 0, casual=1),
    ]
    df = spark.createDataFrame(rows, RENTAL_DDL)
    got = [r["reason"] for r in with_validation(df).orderBy("datetime").collect()]
    assert got == [None, "season", "weather", "flags", "reading", "counts", "total", "datetime"]


def test_curated_keeps_latest_good_report(spark):
    rows = [
        _row(1, "2011-01-01 05:00:00", 5, 0),
        _row(1, " 2011-01-01 05:00:00", 9, 3),        # later correction, padded text
        _row(1, "2011-01-01 05:00:00", 9, 3),         # same time, same count: tie on registered
        _row(1, "2011-01-01 05:00:00", 99, 9, season=None),  # a bad row never wins
        _row(2, "2011-01-01 05:00:00", 4, 1),
        _row(2, "2011-01-01 05:00:00", 4, 1),         # exact repeat collapses
        _row(3, "2011-01-01 05:00:00", 4, 1, weather=7),  # only bad rows: key absent
    ]
    df = spark.createDataFrame(rows, RENTAL_DDL)
    out = {(r["station_id"], r["datetime"]): r["count"]
           for r in curation.curated_hours(df).collect()}
    assert out == {(1, dt.datetime(2011, 1, 1, 5)): 9, (2, dt.datetime(2011, 1, 1, 5)): 4}


def test_good_plus_quarantined_is_everything(spark, odd):
    df = tables.rentals(spark, odd)
    bad = curation.quarantine_rental_rows(spark, odd)
    checked = with_validation(df)
    good = checked.where(F.col("reason").isNull()).select(*RENTAL_COLUMNS)
    assert good.count() + bad.count() == df.count()
    assert bad.select("reason").distinct().count() >= 3


def test_curate_job_writes_partitioned_table(spark, tiny):
    clean, quarantine = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    counts = curation.curate_job(tables.rentals(spark, tiny), clean, quarantine,
                                 view_name="curated_test")
    written = spark.table("curated_test")
    assert {"year", "month"} <= set(written.columns)
    assert counts["written"] == written.count()
    assert counts["read"] == counts["quarantined"] + counts["superseded"] + counts["written"]
    keys = written.select("station_id", "datetime")
    assert keys.distinct().count() == keys.count()
    # Rerunning gives the same rows.
    again = curation.curated_hours(tables.rentals(spark, tiny))
    assert again.exceptAll(written.drop("year", "month")).count() == 0
    # A second run publishes a new folder; the view switches to it whole.
    second = scratch_path(spark, "clean")
    curation.curate_job(tables.rentals(spark, tiny), second, quarantine, view_name="curated_test")
    assert spark.table("curated_test").inputFiles()[0].find(second.split("/")[-1]) >= 0
    assert spark.table("curated_test").count() == counts["written"]


def test_exact_duplicates(spark):
    nan = float("nan")
    rows = [_row(1, "a", 1, 0, windspeed=nan), _row(1, "a", 1, 0, windspeed=nan),
            _row(1, "a", 1, 0, season=None), _row(1, "a", 1, 0, season=None),
            _row(1, "a", 1, 0, season=None), _row(1, "a ", 1, 0), _row(1, "a", 1, 0)]
    df = spark.createDataFrame(rows, RENTAL_DDL)
    groups = curation.exact_duplicates(df).select("n_copies").collect()
    assert sorted(r[0] for r in groups) == [2, 3]


def test_latest_per_key_handles_a_hot_key(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("v"))
    out = latest_per_key(df, ["k"], ["v"])
    assert out.where("k = 0").first()["v"] == 19998
    assert out.count() == df.select("k").distinct().count()


def _merge_rows(spark, rows):
    return spark.createDataFrame(rows, "station_id bigint, datetime timestamp_ntz, "
                                       "system_id bigint, casual int, registered int, "
                                       "`count` int, loaded_at timestamp_ntz")


def test_merge_query_matches_all_at_once(spark, odd):
    got = curation.merge_rental_corrections(spark, odd)
    rows = tables.rentals(spark, odd)
    from velocast.functions.datetimes import strict_hour
    direct = latest_per_key(
        rows.withColumn("datetime", strict_hour("datetime")).where("datetime IS NOT NULL")
        .select(*curation.MERGED_COLUMNS), ["station_id", "datetime"], ["loaded_at", "count"])
    assert got.exceptAll(direct.select(*curation.MERGED_COLUMNS)).count() == 0
    assert got.count() == direct.count()
