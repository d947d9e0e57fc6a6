"""Train, save and load models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.sources.workspace import Workspace

log = logging.getLogger(__name__)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], reg_param: float, slots: int
) -> PipelineModel:
    """Fit a logistic regression on ``label``, hashing features into ``slots`` buckets to handle unseen values.

    Duplicate examples are aggregated into weighted rows. Features are not standardized, so L2 regularization
    shrinks the coefficients of rarer values more strongly towards zero.
    """
    weighted_examples = examples.groupBy(*features, "label").agg(
        F.count("*").alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=slots
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        family="binomial",
        maxIter=30,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def with_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the probability of label 1, rounded to remove noise from floating-point summation order."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias(output_column))


def save_model(workspace: Workspace, name: str, model: PipelineModel) -> PipelineModel:
    """Save a model as the current version of ``name`` and return it reloaded, as later runs will see it."""
    path = workspace.new_path(name)
    model.write().save(path)
    with workspace.transaction():
        workspace.state.models[name] = {"path": path}
    return load_model(workspace, name)


def load_model(workspace: Workspace, name: str) -> PipelineModel:
    """Load the current version of the named model from the workspace."""
    return PipelineModel.load(workspace.state.models[name]["path"])


def report_metrics(
    workspace: Workspace, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and save them with the model."""
    log.info("Quality of model %s: %s", name, dict(metrics))
    with workspace.transaction():
        workspace.state.models[name]["quality"] = dict(metrics)
