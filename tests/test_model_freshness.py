"""Saved models follow the labelled table, and queries give contracted columns on empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import TABLES
from velocast.plans import  training
from velocast.session import scratch_path
from velocast.sources import tables
from velocast.sources.models import save_model


def test_a_changed_table_gets_a_new_model(spark, tiny):
    folder = scratch_path(spark, "changing")
    rentals = tables.rentals(spark, tiny).where("pmod(station_id, 3) = 0")
    rentals.write.parquet(f"{folder}/rental_hours.parquet")
    before = training.holdout_demand_predictions(spark, folder).agg(F.avg("prediction")).first()[0]
    (rentals.withColumn("count", F.col("count") * 10).write.mode("overwrite")
     .parquet(f"{folder}/rental_hours.parquet"))
    spark.catalog.refreshByPath(folder)
    after = training.holdout_demand_predictions(spark, folder).agg(F.avg("prediction")).first()[0]
    assert after == pytest.approx(10 * before, rel=0.2)


def test_a_saved_model_with_other_features_is_an_error(spark, tiny):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    folder = scratch_path(spark, "planted")
    tables.rentals(spark, tiny).limit(50).write.parquet(f"{folder}/rental_hours.parquet")
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.1)], "x double, label double")
    other = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), LinearRegression()]).fit(rows)
    save_model(other, training.model_path_for(spark, folder))
    with pytest.raises(ValueError, match="features"):
        training.trained_pipeline(spark, folder)
