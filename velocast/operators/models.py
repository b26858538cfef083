"""Training sets and estimators for the demand models.

Every estimator is wrapped in one ``Pipeline`` with the feature stages, so a
saved model carries its own feature steps and scores raw observation rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.datetimes import hour_text, strict_hour
from velocast.functions.missing import all_present
from velocast.operators.features import feature_stages
from velocast.operators.prepare import is_holdout, keyed_bucket, station_hour_key
from velocast.operators.validation import latest_per_key
from velocast.schemas import FEATURE_SLOTS, NUMERIC_OBSERVATIONS, SEED

# Columns a training row carries into the pipeline.
TRAINING_COLUMNS = ["station_id", "system_id", "datetime", *NUMERIC_OBSERVATIONS,
                    "label", "is_holdout"]


def usable_rows(rentals: DataFrame) -> DataFrame:
    """Reports with a readable hour and complete observations and count.

    Adds ``hour`` (TIMESTAMP_NTZ); unreadable or incomplete rows are removed here,
    before any vector is assembled.
    """
    df = rentals.withColumn("hour", strict_hour("datetime"))
    return df.where(F.col("hour").isNotNull()
                    & all_present(df, NUMERIC_OBSERVATIONS + ["count"]))


def _labelled(latest: DataFrame, *extra: str) -> DataFrame:
    bucket = keyed_bucket(station_hour_key(F.col("station_id"), hour_text(F.col("hour"))))
    return latest.select(
        "station_id", "system_id", F.col("hour").alias("datetime"), *NUMERIC_OBSERVATIONS,
        F.col("count").cast("double").alias("label"),
        is_holdout(bucket).alias("is_holdout"), "loaded_at", *extra)


def training_rows(rentals: DataFrame) -> DataFrame:
    """One row per station-hour (greatest loaded_at, then greatest count), labelled
    and tagged with the keyed holdout flag.

    ``datetime`` becomes the hour as a timestamp; ``label`` is count as a double.
    """
    usable = usable_rows(rentals).drop("datetime", "casual", "registered")
    return _labelled(latest_per_key(usable, ["station_id", "hour"], ["loaded_at", "count"]))


def counted_training_rows(rentals: DataFrame) -> DataFrame:
    """``training_rows`` with n_read and n_usable, the reports that each row stands for.

    Reports of a station-hour that has no usable one (or no readable hour) stay as a row with a null
    label, so the counts of the whole table add up without reading it again.
    """
    df = rentals.withColumn("hour", strict_hour("datetime")).drop("datetime", "casual", "registered")
    usable = F.col("hour").isNotNull() & all_present(df, NUMERIC_OBSERVATIONS + ["count"])
    rest = [c for c in df.columns if c not in ("station_id", "hour", "loaded_at", "count")]
    best = F.max(F.when(usable, F.struct("loaded_at", "count", *rest))).alias("best")
    rows = df.groupBy("station_id", "hour").agg(
        best, F.count(F.lit(1)).alias("n_read"), F.count_if(usable).alias("n_usable"))
    return _labelled(rows.select("station_id", "hour", "best.*", "n_read", "n_usable"), "n_read", "n_usable")


def gbt_regressor(max_iter: int = 10, max_depth: int = 5, step_size: float = 0.1,
                  max_bins: int = 32, seed: int = SEED) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                        maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                        maxBins=max_bins, subsamplingRate=1.0, featureSubsetStrategy="all",
                        seed=seed)


def random_forest_regressor(num_trees: int = 100, seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label",
                                 numTrees=num_trees, seed=seed)


def linear_regressor(max_iter: int = 100, reg_param: float = 0.0,
                     elastic_net: float = 0.0, fit_intercept: bool = True) -> LinearRegression:
    """Least squares. Without regularisation it solves the normal equations exactly;
    a singular system (collinear indicator groups) falls back to an iterative solver
    on the same equations, whose fitted values are still the least-squares ones."""
    return LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net,
                            fitIntercept=fit_intercept, tol=1e-10)


def demand_pipeline(regressor, slots=FEATURE_SLOTS) -> Pipeline:
    """Feature stages followed by the regressor."""
    return Pipeline(stages=[*feature_stages(slots), regressor])


def predict(model, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (a double, neither rounded nor clipped at zero)."""
    return model.transform(df)
