"""Saving and loading fitted pipelines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (GBTRegressionModel, LinearRegressionModel,
                                   RandomForestRegressionModel)
from pyspark.sql import SparkSession

from velocast.schemas import FEATURE_SLOTS


def save_model(model, path: str) -> None:
    """Save a fitted model or pipeline, replacing whatever the path held."""
    model.write().overwrite().save(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a model has been saved at ``path``."""
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def model_feature_count(model) -> int | None:
    """Feature count expected by the last stage of a pipeline (or by a bare model)."""
    stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    return getattr(stage, "numFeatures", None)


def check_feature_count(model, expected: int = len(FEATURE_SLOTS)) -> None:
    """Refuse a model trained on another vector layout: a tree model would silently
    score a longer or shorter vector with every slot shifted."""
    n = model_feature_count(model)
    if n != expected:
        raise ValueError(f"saved model expects {n} features, the feature layout has {expected}")


def load_pipeline(path: str, expected_features: int = len(FEATURE_SLOTS)) -> PipelineModel:
    """Load a saved demand pipeline and check its feature count."""
    model = PipelineModel.load(path)
    check_feature_count(model, expected_features)
    return model


def load_model(path: str, expected_features: int = len(FEATURE_SLOTS)):
    """Load a saved pipeline, or a bare boosted-tree, forest or linear model, and
    check that it expects the feature layout's slot count.

    A bare model needs the feature stages in front of it to score raw rows.
    """
    for reader in (PipelineModel, GBTRegressionModel, RandomForestRegressionModel,
                   LinearRegressionModel):
        try:
            model = reader.load(path)
        except Exception:
            continue
        check_feature_count(model, expected_features)
        return model
    raise ValueError(f"no saved model at {path}")
