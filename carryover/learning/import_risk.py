"""Predict from past imports which lines are likely to be rejected, so that they can be reviewed first."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.labels import first_matching_label
from carryover.learning.models import (
    fit_logistic,
    save_model,
    load_model,
    report_metrics,
    with_probability,
)
from carryover.operators.lineage import store
from carryover.plans.staging import LINE
from carryover.sources.workspace import Workspace

MODEL = "import_risk"

# Business attributes only: statuses, messages and interface ids would cause label leakage.
_FEATURES = {
    "vendor": "vendor_num",
    "site": "vendor_site_code",
    "place": "location_code",
    "category": "upper(category)",
    "unit": "uom",
    "destination": "destination_type_code",
    "size": "coalesce(log1p(abs(double(receipt_quantity))), 0)",
    "shape": "CASE WHEN receipt_quantity % 1 = 0 THEN 'whole' WHEN receipt_quantity % 1 <> 0 THEN 'fraction' END",
}
# L2 prior strength: a feature value with about this much evidence has its estimated effect shrunk by half.
_PRIOR_STRENGTH = 5.0
_NUM_HASH_FEATURES = 2**15


def _with_features(lines: DataFrame, *columns: str) -> DataFrame:
    return lines.selectExpr(
        *columns, *[f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    )


def score_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict the ``risk`` of each staged line using a trained model."""
    return with_probability(_with_features(lines, "row_id"), model, "risk").select(
        "row_id", "risk"
    )


def score_waiting_lines(workspace: Workspace) -> DataFrame:
    """Predict the ``risk`` of each validated line using the workspace's saved model."""
    validated_lines = workspace.read("staged_lines").where(
        status.has_status(status.VALIDATED)
    )
    return score_lines(validated_lines, load_model(workspace, MODEL))


def _build_examples(
    lines: DataFrame, interface_rows: DataFrame, learn_before: Column
) -> DataFrame:
    label = first_matching_label(
        {1: status.has_import_status("ERROR"), 0: status.has_import_status("SUCCESS")}
    )
    labels = interface_rows.where(
        (F.col("record_type") == LINE) & label.isNotNull()
    ).select(
        F.col("interface_id").alias("interface_transaction_id"),
        label.alias("label"),
        "creation_date",
    )
    subset = first_matching_label(
        {
            "train": F.col("creation_date") < learn_before,
            "test": F.isnotnull("label"),
            "score": status.has_status(status.VALIDATED),
        }
    )
    labeled_lines = lines.join(labels, "interface_transaction_id", "left").withColumn(
        "subset", subset
    )
    return _with_features(
        labeled_lines.dropna(subset="subset"), "row_id", "subset", "label"
    )


def predict_failures(workspace: Workspace, learn_before: Column) -> DataFrame:
    """Train on lines loaded before ``learn_before``, then score the lines loaded since and those awaiting load.

    The model is saved in the workspace with its ROC AUC on the later lines. If there is no training data,
    every risk defaults to 0.5.
    """
    is_training = F.col("subset") == "train"
    is_test = F.col("subset") == "test"
    lines = workspace.read("staged_lines")
    interface_rows = workspace.sources.read("interface_rows")
    examples = store(
        _build_examples(lines, interface_rows, learn_before),
        training=F.count_if(is_training),
    )
    training_count = examples.metrics["training"]
    lines_to_score = examples.rows.where(~is_training)
    if not training_count:
        return lines_to_score.select(
            "row_id", "subset", "label", F.lit(0.5).alias("risk")
        )
    reg_param = _PRIOR_STRENGTH / training_count
    fitted_model = fit_logistic(
        examples.rows.where(is_training), list(_FEATURES), reg_param, _NUM_HASH_FEATURES
    )
    model = save_model(workspace, MODEL, fitted_model)
    predictions = with_probability(lines_to_score, model, "risk").select(
        "row_id", "subset", "label", "risk"
    )
    scored = store(
        predictions,
        test_lines=F.count("label"),
        test_failures=F.count_if(F.col("label") == 1),
    )
    auc = None
    if 0 < scored.metrics["test_failures"] < scored.metrics["test_lines"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            scored.rows.where(is_test)
        )
    report_metrics(
        workspace,
        MODEL,
        {"training_lines": training_count, **scored.metrics, "area_under_roc": auc},
    )
    return scored.rows
