"""Queries that train and apply machine learning models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carryover.functions.dates import timestamp_ntz_lit
from carryover.learning import error_routing, failure_causes, import_risk, master_links
from carryover.queries.common import read, read_staging, trial
from carryover.sources.workspace import Workspace

# Train on loads before this cutoff; the last week before cutover is held out for model evaluation.
LEARN_BEFORE = datetime(2024, 6, 22)


def predict_import_failure(
    spark: SparkSession, folder: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Train on earlier imports and predict the rejection probability of each later or pending line."""
    return import_risk.predict_failures(
        trial(spark, folder), timestamp_ntz_lit(learn_before)
    )


def classify_import_errors(
    spark: SparkSession, folder: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict which column caused each import error from its message text."""
    return error_routing.classify_errors(
        Workspace.scratch(spark, folder), timestamp_ntz_lit(learn_before)
    )


def cluster_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster import and staging error messages by root cause, so that one fix can be planned per cluster."""
    error_messages = failure_causes.get_error_texts(
        *read(spark, folder, "import_errors"), read_staging(spark, folder)
    )
    return failure_causes.group_by_cause(error_messages)


def learn_master_links(spark: SparkSession, folder: str) -> DataFrame:
    """Propose matches for legacy vendors, people and items whose number is missing from the target."""
    return master_links.propose_links(Workspace.scratch(spark, folder))
