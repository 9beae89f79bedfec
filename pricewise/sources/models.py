"""Saving and loading fitted models and feature pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.ml.tuning import CrossValidatorModel

_KINDS = {
    "linear": LinearRegressionModel,
    "tree": DecisionTreeRegressionModel,
    "forest": RandomForestRegressionModel,
    "gbt": GBTRegressionModel,
    "pipeline": PipelineModel,
    "cross_validated": CrossValidatorModel,
}


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Persist any MLlib model at ``path``; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def save_feature_model(model: PipelineModel, path: str) -> None:
    save_model(model, path)


def load_model(path: str, kind: str):
    """Restore a model of ``kind``; a cross-validated model is unwrapped to its best model."""
    model = _KINDS[kind].load(path)
    if isinstance(model, CrossValidatorModel):
        return model.bestModel
    return model
