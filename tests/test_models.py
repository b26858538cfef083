"""Model invariants: split, leak guards, persistence, least squares and the laws
of the comparison and tuning reports. Run on the smallest data folder."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from velocast.operators import models
from velocast.operators.features import check_slots
from velocast.operators.models import demand_pipeline, training_rows
from velocast.plans import preparation, training
from velocast.schemas import FEATURE_SLOTS, NUMERIC_OBSERVATIONS
from velocast.session import scratch_path
from velocast.sources import tables
from velocast.sources.models import check_feature_count, load_pipeline


def test_label_never_a_feature():
    check_slots(FEATURE_SLOTS)
    for bad in ("count", "casual", "registered", "label"):
        with pytest.raises(ValueError):
            check_slots(FEATURE_SLOTS + [bad])


@pytest.fixture(scope="module")
def rows(spark, tiny):
    return training_rows(tables.rentals(spark, tiny)).cache()


def test_training_rows_one_per_station_hour_and_disjoint_split(rows):
    assert rows.select("station_id", "datetime").distinct().count() == rows.count()
    n = rows.count()
    hold = rows.where("is_holdout").count()
    assert 0.05 < hold / n < 0.15
    assert rows.where(F.col("label").isNull()).count() == 0


def test_assembled_slots_equal_sources(spark, tiny):
    got = preparation.assemble_features(spark, tiny)
    from velocast.functions.datetimes import strict_hour, text_parts
    src = tables.rentals(spark, tiny).withColumn("h", strict_hour("datetime"))
    src = src.where(F.col("h").isNotNull()).dropna(subset=NUMERIC_OBSERVATIONS)
    src = src.where(~F.isnan("temp") & ~F.isnan("atemp") & ~F.isnan("humidity")
                    & ~F.isnan("windspeed"))
    parts = text_parts(F.trim("datetime"))
    slots = [F.col(c).cast("double") for c in FEATURE_SLOTS[:6]]
    slots += [F.when(F.col(c) == lv, 1.0).otherwise(0.0) for c in ("season", "weather")
              for lv in (1, 2, 3, 4)]
    slots += [parts[k].cast("double") for k in ("hour", "year", "month", "day")]
    want = src.select("station_id", "datetime", "loaded_at",
                      F.col("count").cast("double").alias("label"),
                      F.array(*slots).alias("features"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


@pytest.fixture(scope="module")
def trained(spark, tiny):
    path = scratch_path(spark, "test-model")
    result = training.train_job(tables.rentals(spark, tiny), path)
    return path, result


def test_train_job_beats_baseline_and_reports_drops(trained):
    _, r = trained
    assert r["rmse"] < r["baseline_rmse"]
    assert r["n_dropped"] > 0 and r["n_train"] > r["n_holdout"] > 0


def test_feature_count_guard(spark):
    df = spark.createDataFrame([(float(i), float(i % 2)) for i in range(20)], "a double, label double")
    stage = VectorAssembler(inputCols=["a"], outputCol="features")
    gbt = GBTRegressor(maxIter=2, maxDepth=1).fit(stage.transform(df))
    with pytest.raises(ValueError):
        check_feature_count(gbt)


def test_holdout_labels_do_not_change_predictions(spark, tiny, trained):
    path, _ = trained
    base = tables.rentals(spark, tiny)
    tagged = training_rows(base).select("station_id", F.col("datetime").alias("h"), "is_holdout")
    from velocast.functions.datetimes import strict_hour
    changed = (base.withColumn("h", strict_hour("datetime"))
               .join(tagged, ["station_id", "h"], "left")
               .withColumn("count", F.when(F.col("is_holdout"), F.col("count") + 1000)
                           .otherwise(F.col("count")))
               .drop("h", "is_holdout"))
    other = scratch_path(spark, "test-model-changed")
    training.train_job(changed, other)
    _, holdout = training._split(training_rows(base))
    p1 = load_pipeline(path).transform(holdout).select("station_id", "datetime", "prediction")
    p2 = load_pipeline(other).transform(holdout).select("station_id", "datetime", "prediction")
    assert p1.exceptAll(p2).count() == 0


def test_linear_fit_is_least_squares(spark, tiny, rows):
    train, holdout = training._split(rows)
    model = demand_pipeline(models.linear_regressor(max_iter=100)).fit(train)
    pred = model.transform(holdout).select("features", "prediction").collect()
    feats = demand_pipeline(models.linear_regressor()).getStages()
    tr = train
    for stage in feats[:-1]:
        tr = stage.transform(tr)
    xy = tr.select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in xy])
    y = np.array([r["label"] for r in xy])
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    xh = np.array([r["features"].toArray() for r in pred])
    want = np.hstack([xh, np.ones((len(xh), 1))]) @ coef
    got = np.array([r["prediction"] for r in pred])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-4)


def test_forest_predictions_within_label_range_and_repeatable(spark, rows):
    train, holdout = training._split(rows)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    m1 = demand_pipeline(models.random_forest_regressor(num_trees=10)).fit(train)
    m2 = demand_pipeline(models.random_forest_regressor(num_trees=10)).fit(train)
    p1 = m1.transform(holdout).select("station_id", "datetime", "prediction")
    p2 = m2.transform(holdout).select("station_id", "datetime", "prediction")
    assert p1.exceptAll(p2).count() == 0
    assert p1.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_compare_models_laws(spark, rows):
    train, holdout = training._split(rows)
    out = training.compare_models(train, holdout, scratch_path(spark, "best"))
    assert [r[0] for r in out] == ["linear", "random_forest", "gbt"]
    assert sum(r[4] for r in out) == 1
    best = min(out, key=lambda r: r[2])
    assert best[4]
    var = holdout.agg(F.var_pop("label")).first()[0]
    for _, n, rmse, r2, _ in out:
        assert rmse >= 0 and r2 == pytest.approx(1 - rmse ** 2 / var, rel=1e-9)


def test_tuning_laws(spark, rows):
    train, holdout = training._split(rows)
    out = training.tune_linear(train, holdout, parallelism=2)
    assert len(out) == 12 and sum(r[4] for r in out) == 1
    best = [r for r in out if r[4]][0]
    assert best[3] == min(r[3] for r in out) and best[5] is not None
    assert all(r[5] is None for r in out if not r[4])


def test_tuning_assembles_features_once_for_all_settings(rows, monkeypatch):
    made, transform = [], VectorAssembler._transform
    monkeypatch.setattr(VectorAssembler, "_transform", lambda self, df: made.append(1) or transform(self, df))
    training.tune_linear(*training._split(rows), parallelism=2)
    assert len(made) == 2  # training rows and holdout


def test_linear_fit_keeps_the_rows_it_goes_over(spark, tiny, monkeypatch):
    kept, fit = [], LinearRegression._fit
    monkeypatch.setattr(LinearRegression, "_fit", lambda self, df: kept.append(df.storageLevel.useMemory) or fit(self, df))
    training.linear_coefficients(spark, tiny)
    assert kept == [True]


def test_hourly_baseline_matches_pandas(spark, tiny, rows):
    got = training.hourly_baseline_metrics(spark, tiny).first()
    pdf = rows.withColumn("h", F.hour("datetime")).select("h", "workingday", "label",
                                                           "is_holdout").toPandas()
    tr, ho = pdf[~pdf.is_holdout], pdf[pdf.is_holdout]
    cells = tr.groupby(["h", "workingday"]).label.mean()
    pred = [cells.get((h, w), tr.label.mean()) for h, w in zip(ho.h, ho.workingday)]
    err = ho.label.to_numpy() - np.array(pred)
    assert got["n_holdout"] == len(ho)
    assert got["rmse"] == pytest.approx(float(np.sqrt(np.mean(err ** 2))))
    sst = float(np.sum((ho.label - ho.label.mean()) ** 2))
    assert got["r2"] == pytest.approx(1 - float(np.sum(err ** 2)) / sst)


def test_keyed_train_test_split(spark, rows):
    from velocast.operators.prepare import station_hour_key, train_test_split
    from velocast.functions.datetimes import hour_text
    key = station_hour_key(F.col("station_id"), hour_text(F.col("datetime")))
    train, test = train_test_split(rows, (0.9, 0.1), key=key)
    assert train.count() + test.count() == rows.count()
    assert test.exceptAll(rows.where("is_holdout")).count() == 0
    assert train.join(test, ["station_id", "datetime"]).count() == 0


def test_load_model_accepts_bare_models(spark, trained, rows):
    from velocast.sources.models import load_model
    path, _ = trained
    pipeline = load_model(path)
    bare_path = scratch_path(spark, "bare")
    pipeline.stages[-1].write().overwrite().save(bare_path)
    bare = load_model(bare_path)
    staged = rows
    for stage in pipeline.stages[:-1]:
        staged = stage.transform(staged)
    a = models.predict(bare, staged).select("prediction").collect()
    b = models.predict(pipeline, rows).select("prediction").collect()
    assert a == b


def test_depth_one_trees_predict_group_means(spark):
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    # Made-up rows: label depends on one binary flag.
    rows = [(float(i % 2), float(10 + 3 * (i % 2) + (i % 5))) for i in range(200)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, label double"))
    means = {r["x"]: r["m"] for r in df.groupBy("x").agg(F.avg("label").alias("m")).collect()}
    gbt = GBTRegressor(maxIter=1, maxDepth=1, stepSize=1.0, seed=1).fit(df)
    forest = RandomForestRegressor(numTrees=3, maxDepth=1, bootstrap=False,
                                   featureSubsetStrategy="all", seed=1).fit(df)
    for model in (gbt, forest):
        for r in model.transform(df).select("x", "prediction").distinct().collect():
            assert r["prediction"] == pytest.approx(means[r["x"]])
