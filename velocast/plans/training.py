"""Training and evaluating the demand models.

All model queries share one definition of the training rows and the keyed
holdout (see ``operators.models.training_rows``): no holdout station-hour is
ever used in a fit, and count, casual and registered are never features.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from velocast.operators import models
from velocast.operators.evaluate import regression_metrics
from velocast.operators.features import feature_stages
from velocast.operators.models import counted_training_rows, demand_pipeline, training_rows
from velocast.schemas import FEATURE_SLOTS, SEED
from velocast.session import scratch_path, stable_path
from velocast.sources import tables
from velocast.sources.models import load_pipeline, model_exists, save_model

_model_lock = threading.Lock()
log = logging.getLogger(__name__)


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(~F.col("is_holdout")), rows.where(F.col("is_holdout"))


def _mean_label(train: DataFrame) -> float:
    return train.agg(F.avg("label")).first()[0]


def train_job(rentals: DataFrame, model_path: str, regressor=None) -> dict:
    """Fit features and regressor as one pipeline on the training rows, save it
    (replacing any earlier one) and evaluate the saved pipeline on the holdout.

    Returns counts (read, dropped before assembly, train, holdout) and metrics.
    """
    with prepared_rows(rentals) as rows:
        return _fit_prepared(rows, model_path, regressor)


@contextmanager
def prepared_rows(rentals: DataFrame) -> Iterator[DataFrame]:
    """``counted_training_rows`` of ``rentals``, kept for all that is fitted and tested on them meanwhile."""
    rows = counted_training_rows(rentals).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def labelled(rows: DataFrame) -> DataFrame:
    """The training rows among ``prepared_rows``."""
    return rows.where(F.col("label").isNotNull())


def _fit_prepared(rows: DataFrame, model_path: str, regressor=None) -> dict:
    train, holdout = _split(labelled(rows))
    model = demand_pipeline(regressor or models.gbt_regressor()).fit(train)
    save_model(model, model_path)
    saved = load_pipeline(model_path)
    mean = _mean_label(train)
    scored = saved.transform(holdout).withColumn("baseline", F.lit(mean))
    m = scored.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("baseline"), 2))).alias("baseline_rmse"),
    ).first()
    n_train, n_read, n_usable = rows.agg(
        F.count_if(F.col("label").isNotNull() & ~F.col("is_holdout")),
        F.coalesce(F.sum("n_read"), F.lit(0)), F.coalesce(F.sum("n_usable"), F.lit(0))).first()
    report = {"n_read": n_read, "n_dropped": n_read - n_usable, "n_train": n_train,
              "n_holdout": m["n_holdout"], "rmse": m["rmse"],
              "baseline_rmse": m["baseline_rmse"]}
    log.info("trained demand pipeline at %s: %s", model_path, report)
    return report


def model_path_for(spark: SparkSession, data_dir: str, kind: str = "gbt") -> str:
    """Where this application keeps the demand pipeline trained on ``data_dir``.

    The path depends on the names, sizes and times of the labelled table's files, so a
    changed table gets a new model.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(tables.table_path(data_dir, "rental_hours"))
             .select("path", "length", "modificationTime"))
    # One number from all files: the table may have very many.
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {state[0]} {state[1]}".encode()).hexdigest()[:16]
    return stable_path(spark, f"models/demand-{kind}-{digest}")


def trained_pipeline(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The saved demand pipeline for ``data_dir``, trained only if there is none yet.

    A caller that has the table's ``prepared_rows`` gives them, so that they aren't made again.
    A saved model that can't be read or expects other features is an error.
    """
    path = model_path_for(spark, data_dir)
    with _model_lock:
        if not model_exists(spark, path):
            if rows is None:
                train_job(tables.rentals(spark, data_dir), path)
            else:
                _fit_prepared(rows, path)
        return load_pipeline(path)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree pipeline, save it and report holdout and baseline RMSE."""
    path = model_path_for(spark, data_dir)
    with _model_lock:
        r = train_job(tables.rentals(spark, data_dir), path)
    return spark.createDataFrame(
        [(r["n_train"], r["n_holdout"], r["rmse"], r["baseline_rmse"])],
        "n_train bigint, n_holdout bigint, rmse double, baseline_rmse double")


def _holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_pipeline(spark, data_dir)
    _, holdout = _split(training_rows(tables.rentals(spark, data_dir)))
    return model.transform(holdout)


def holdout_demand_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed rentals for each held-out station-hour."""
    return _holdout_predictions(spark, data_dir).select("station_id", "datetime", "label",
                                                        "prediction")


def holdout_rmse_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the boosted-tree model per system, beside a training-mean baseline."""
    rows = training_rows(tables.rentals(spark, data_dir))
    train, holdout = _split(rows)
    mean = _mean_label(train)
    scored = trained_pipeline(spark, data_dir).transform(holdout)
    return (scored.groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("n_holdout"),
                 F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
                 F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).alias("baseline_rmse")))


def top_residual_hours(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` held-out station-hours with the largest absolute error, ranked."""
    scored = (_holdout_predictions(spark, data_dir)
              .select("station_id", "datetime", "label", "prediction")
              .withColumn("abs_error", F.abs(F.col("label") - F.col("prediction"))))
    order = [F.col("abs_error").desc(), F.col("station_id").asc(), F.col("datetime").asc()]
    top = scored.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "station_id", "datetime", "label", "prediction", "abs_error"))


def calendar_baseline(train: DataFrame) -> tuple[DataFrame, float]:
    """Mean label by hour of day ``h`` and working day as ``cell_mean``, and the mean of all rows.

    Both come from one pass over ``train``, whose few sums are kept in the work folder.
    """
    path = scratch_path(train.sparkSession, "calendar_baseline")
    train.groupBy("h", "workingday").agg(F.sum("label").alias("total"), F.count("label").alias("n")).write.parquet(path)
    cells = train.sparkSession.read.parquet(path)
    mean = cells.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    return cells.select("h", "workingday", F.try_divide("total", "n").alias("cell_mean")), mean


def hourly_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² on the holdout of the mean training count by hour of day and
    working day (the overall training mean where a cell has no training rows)."""
    rows = training_rows(tables.rentals(spark, data_dir)).withColumn("h", F.hour("datetime"))
    train, holdout = _split(rows)
    cells, mean = calendar_baseline(train)
    scored = (holdout.join(cells, ["h", "workingday"], "left")
              .withColumn("prediction", F.coalesce("cell_mean", F.lit(mean))))
    return regression_metrics(scored).select(F.col("n").alias("n_holdout"), "rmse", "r2")


def _fit_and_predict(spark: SparkSession, data_dir: str, regressor) -> DataFrame:
    rows = training_rows(tables.rentals(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train, holdout = _split(rows)
    model = demand_pipeline(regressor).fit(train)
    out = model.transform(holdout).select("station_id", "datetime", "label", "prediction")
    # Score once into the shared work folder, so the result no longer needs the cache.
    path = scratch_path(spark, "holdout_predictions")
    out.write.mode("overwrite").parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares with intercept: fitted values for the holdout rows."""
    return _fit_and_predict(spark, data_dir, models.linear_regressor(max_iter=100))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each feature slot and the intercept of the least-squares fit.

    Weights of each full indicator group are not unique (the group is collinear
    with the intercept); the fitted values are.
    """
    train, _ = _split(training_rows(tables.rentals(spark, data_dir)))
    # The fit goes over its rows several times, so their features are assembled once and kept.
    points = PipelineModel(feature_stages()).transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = models.linear_regressor(max_iter=100).fit(points)
    finally:
        points.unpersist()
    rows = [(i + 1, slot, float(w)) for i, (slot, w) in enumerate(zip(FEATURE_SLOTS,
                                                                       lr.coefficients))]
    rows.append((len(FEATURE_SLOTS) + 1, "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "slot int, term string, weight double")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 100-tree random forest: predictions for the holdout rows."""
    return _fit_and_predict(spark, data_dir, models.random_forest_regressor(num_trees=100))


CANDIDATES = ("linear", "random_forest", "gbt")


def _candidate(name: str):
    if name == "linear":
        return models.linear_regressor(max_iter=10)
    if name == "random_forest":
        return models.random_forest_regressor(num_trees=100, seed=SEED)
    return models.gbt_regressor(max_iter=10, max_depth=5, step_size=0.1, seed=SEED)


def compare_models(train: DataFrame, holdout: DataFrame, best_path: str,
                   candidates=CANDIDATES) -> list[tuple]:
    """Fit each candidate on ``train``, score ``holdout``, save the best pipeline.

    Returns (model, n_holdout, rmse, r2, is_best) per candidate; ties go to the
    earlier candidate.
    """
    results, fitted = [], {}
    for name in candidates:
        model = demand_pipeline(_candidate(name)).fit(train)
        m = regression_metrics(model.transform(holdout)).first()
        results.append([name, m["n"], m["rmse"], m["r2"]])
        fitted[name] = model
    best = min(range(len(results)), key=lambda i: (results[i][2], i))
    save_model(fitted[results[best][0]], best_path)
    return [tuple(r + [i == best]) for i, r in enumerate(results)]


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, random-forest and boosted-tree models ranked by holdout RMSE."""
    rows = training_rows(tables.rentals(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, holdout = _split(rows)
        results = compare_models(train, holdout, model_path_for(spark, data_dir, "best"))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        results, "model string, n_holdout bigint, rmse double, r2 double, is_best boolean")


REG_PARAMS = (0.1, 0.01)
FIT_INTERCEPTS = (False, True)
ELASTIC_NETS = (0.0, 0.5, 1.0)


def tune_linear(train: DataFrame, holdout: DataFrame, seed: int = SEED,
                parallelism: int = 4) -> list[tuple]:
    """Train/validation search over 12 regularised linear settings on ``train``.

    The best setting (lowest validation RMSE, first on ties) is refitted on all
    of ``train`` and scored on ``holdout``. Features don't depend on the setting, so
    they are assembled ahead of the search, which keeps them for all its fits.
    """
    features = PipelineModel(feature_stages())
    lr = models.linear_regressor(max_iter=20)
    settings = [(r, fi, en) for r in REG_PARAMS for fi in FIT_INTERCEPTS for en in ELASTIC_NETS]
    grid = [{lr.regParam: r, lr.fitIntercept: fi, lr.elasticNetParam: en}
            for r, fi, en in settings]
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid,
                               evaluator=RegressionEvaluator(metricName="rmse"),
                               trainRatio=0.8, seed=seed, parallelism=parallelism)
    fitted = tvs.fit(features.transform(train).select("features", "label"))
    metrics = list(fitted.validationMetrics)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    holdout_rmse = regression_metrics(fitted.bestModel.transform(features.transform(holdout))).first()["rmse"]
    return [(r, fi, en, float(metrics[i]), i == best, holdout_rmse if i == best else None)
            for i, (r, fi, en) in enumerate(settings)]


def tune_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of 12 regularised linear settings; holdout RMSE of the best."""
    rows = training_rows(tables.rentals(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, holdout = _split(rows)
        results = tune_linear(train, holdout)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        results, "reg_param double, fit_intercept boolean, elastic_net double, "
                 "validation_rmse double, is_best boolean, holdout_rmse double")
