"""Queries without SQL, against brute-force computations on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from velocast.plans import preparation, profiles, training
from velocast.sources import tables


def test_explore_profile_matches_pandas(spark, odd):
    got = {r["column_name"]: r for r in profiles.explore_rentals_profile(spark, odd).collect()}
    pdf = tables.rentals(spark, odd).toPandas()
    assert list(got) == list(pdf.columns) or sorted(got) == sorted(pdf.columns)
    for i, c in enumerate(pdf.columns):
        r = got[c]
        col = pdf[c]
        present = col.dropna()
        if col.dtype.kind == "f":
            present = present[~np.isnan(present.to_numpy(dtype=float))]
        assert r["position"] == i + 1 and r["n_rows"] == len(pdf)
        assert r["n_missing"] == len(pdf) - len(present), c
        assert r["n_distinct"] == present.nunique(), c
        if r["data_type"] in ("bigint", "int", "double"):
            vals = present.to_numpy(dtype=float)
            assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9)
            assert r["stddev"] == pytest.approx(vals.std(ddof=1), rel=1e-9)
            assert (r["min"], r["max"]) == (vals.min(), vals.max())
        else:
            assert r["mean"] is None and r["max"] is None


def test_random_split_laws(spark, small):
    r = preparation.random_split(spark, small).first()
    assert r["n_train"] + r["n_holdout"] == r["n_rows"] == tables.rentals(spark, small).count()
    assert abs(r["holdout_fraction"] - 0.1) <= 0.01


def test_linear_coefficients_reproduce_fitted_values(spark, tiny):
    from velocast.operators.features import feature_stages
    from velocast.operators.models import training_rows
    coef = [(r["term"], r["weight"]) for r in
            training.linear_coefficients(spark, tiny).orderBy("slot").collect()]
    assert [t for t, _ in coef][-1] == "intercept" and len(coef) == 19
    weights = np.array([w for _, w in coef[:-1]])
    _, holdout = training._split(training_rows(tables.rentals(spark, tiny)))
    staged = holdout
    for stage in feature_stages():
        staged = stage.transform(staged)
    feats = {(r["station_id"], r["datetime"]): r["features"].toArray()
             for r in staged.select("station_id", "datetime", "features").collect()}
    preds = training.fit_linear(spark, tiny).collect()
    assert len(preds) == len(feats)
    for r in preds:
        want = coef[-1][1] + float(weights @ feats[(r["station_id"], r["datetime"])])
        assert r["prediction"] == pytest.approx(want, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_forest_beats_training_mean(spark, request, folder):
    from velocast.operators.models import training_rows
    data_dir = request.getfixturevalue(folder)
    train, _ = training._split(training_rows(tables.rentals(spark, data_dir)))
    mean = train.agg(F.avg("label")).first()[0]
    pred = training.fit_random_forest(spark, data_dir)
    m = pred.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rf"),
                 F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).alias("base")).first()
    assert m["rf"] < m["base"]
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert pred.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
