"""Predict the failing column from an import error's message, to route errors that have no column name."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import distinct_words
from carryover.learning.models import save_model, load_model
from carryover.operators.lineage import store
from carryover.sources.workspace import Workspace

MODEL = "error_routing"
_NUM_HASH_FEATURES = 2**13


def _fit_naive_bayes(training_data: DataFrame) -> PipelineModel:
    """Fit a bag-of-words Naive Bayes model. It needs only counts, so training is single-pass and deterministic."""
    label_indexer = StringIndexer(
        inputCol="column_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_data)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(weightCol="count", smoothing=0.01),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_column",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_data))


def route_errors(errors: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_column`` and ``confidence`` to rows that have an ``error_message``."""
    predictions = model.transform(
        errors.withColumn("words", distinct_words(F.col("error_message")))
    )
    confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return predictions.select(
        *errors.columns, "predicted_column", confidence.alias("confidence")
    )


def route_unnamed_errors(workspace: Workspace) -> DataFrame:
    """Route import errors that have no ``column_name`` using the workspace's saved model."""
    unlabeled_errors = workspace.read("import_errors").where(
        "column_name IS NULL AND error_message IS NOT NULL"
    )
    return route_errors(unlabeled_errors, load_model(workspace, MODEL))


def classify_errors(workspace: Workspace, learn_before: Column) -> DataFrame:
    """Train on errors with a ``column_name`` created before ``learn_before``, save the model, and route the rest."""
    errors = workspace.read("import_errors").dropna(subset="error_message")
    is_training = (
        F.isnotnull("column_name") & (F.col("creation_date") < learn_before)
    ).eqNullSafe(True)
    errors_to_route = (
        errors.where(~is_training)
        .groupBy("error_message", "column_name")
        .agg(F.count("*").alias("error_count"))
    )
    words = distinct_words(F.col("error_message")).alias("words")
    training_data = store(
        errors.where(is_training).groupBy(words, "column_name").count()
    )
    if not training_data.count:
        return errors_to_route.withColumns(
            {"predicted_column": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
        )
    return route_errors(
        errors_to_route,
        save_model(workspace, MODEL, _fit_naive_bayes(training_data.rows)),
    )
