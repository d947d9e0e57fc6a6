"""Tests for the ML models, evaluated on held-out rows."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from carryover.cli import main
from carryover.functions.dates import timestamp_ntz_lit
from carryover.learning import error_routing, import_risk, master_links
from carryover.learning.models import load_model
from carryover.queries import learning
from carryover.queries.common import trial
from carryover.sources.workspace import Workspace
from tests.support import (
    to_multiset,
    read_table,
    read_tables,
    collect_rows,
    write_tables,
)
from tests.world import DAY, NOW, SourceDataBuilder

LONG_AGO = NOW - 30 * DAY


def area_under_roc(score_and_labels):
    negatives = sorted(score for score, label in score_and_labels if not label)
    wins = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, label in score_and_labels
        if label
    ]
    return sum(wins) / (2 * len(wins) * len(negatives))


def test_risk_model_beats_destination_baseline_and_is_reproducible(spark, medium):
    workspace = trial(spark, medium)
    predictions = collect_rows(
        import_risk.predict_failures(
            workspace, timestamp_ntz_lit(learning.LEARN_BEFORE)
        )
    )
    test_rows = [row for row in predictions if row["subset"] == "test"]
    is_expense = {
        line["row_id"]: line["destination_type_code"] == "EXPENSE"
        for line in read_table(medium, "staged_lines")
    }
    auc = area_under_roc([(row["risk"], row["label"]) for row in test_rows])
    assert (
        auc
        > area_under_roc(
            [(is_expense[row["row_id"]], row["label"]) for row in test_rows]
        )
        + 0.05
    )
    assert all(0 <= row["risk"] <= 1 for row in predictions)

    reopened = Workspace(spark, workspace.folder)
    assert reopened.state.models[import_risk.MODEL]["quality"][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    rescored_df = import_risk.score_lines(
        reopened.read("staged_lines"), load_model(reopened, import_risk.MODEL)
    )
    assert to_multiset(predictions, "row_id", "risk") <= to_multiset(rescored_df)
    assert to_multiset(learning.predict_import_failure(spark, medium)) == to_multiset(
        predictions
    )


@pytest.mark.parametrize("history", [[], ["SUCCESS"], ["ERROR"]])
def test_risk_model_handles_minimal_training_data(spark, tmp_path, history):
    builder = SourceDataBuilder()
    builder.staged_line(1, process_status="Validated", receipt_quantity=None)
    for code in history:
        builder.staged_line(2, interface_transaction_id=2, uom="EA")
        builder.add(
            "interface_rows",
            record_type="line",
            interface_id=2,
            processing_status_code=code,
            creation_date=LONG_AGO,
        )
    ((row_id, subset, label, risk),) = to_multiset(
        learning.predict_import_failure(spark, builder.write(tmp_path))
    )
    assert (row_id, subset, label) == (1, "score", None) and 0 <= risk <= 1


def test_error_routing_predicts_labeled_column(spark, medium):
    workspace = Workspace.scratch(spark, medium)
    routed = collect_rows(
        error_routing.classify_errors(
            workspace, timestamp_ntz_lit(learning.LEARN_BEFORE)
        )
    )
    labeled = [row for row in routed if row["column_name"]]
    correct_count = sum(
        row["error_count"]
        for row in labeled
        if row["predicted_column"] == row["column_name"]
    )
    assert correct_count >= 0.9 * sum(row["error_count"] for row in labeled)
    message = labeled[0]["error_message"]
    new_errors_df = spark.createDataFrame(
        [(message.upper(),), (message.lower(),)], "error_message string"
    )
    predictions_df = error_routing.route_errors(
        new_errors_df, load_model(workspace, error_routing.MODEL)
    )
    assert to_multiset(predictions_df, "predicted_column", "confidence") == {
        (labeled[0]["predicted_column"], labeled[0]["confidence"]): 2
    }


@pytest.mark.parametrize("known_column", [None, "QUANTITY"])
def test_error_routing_handles_minimal_training_data(spark, tmp_path, known_column):
    builder = SourceDataBuilder()
    builder.add(
        "import_errors",
        error_message="Too many",
        column_name=known_column,
        creation_date=LONG_AGO,
    )
    builder.add("import_errors", error_message="404")
    builder.add("import_errors", error_message="")
    routed = collect_rows(
        learning.classify_import_errors(spark, builder.write(tmp_path))
    )
    assert {row["predicted_column"] for row in routed} == {known_column}
    assert all(0 <= row["confidence"] <= 1 and row["error_message"] for row in routed)


def test_failure_clusters_are_few_and_match_error_columns(spark, medium):
    clustered = collect_rows(learning.cluster_failure_causes(spark, medium))
    cause_by_text = {row["error_text"]: row["cause_id"] for row in clustered}
    column_counts = defaultdict(Counter)
    for error in read_table(medium, "import_errors"):
        if error["error_message"] and error["column_name"]:
            column_counts[cause_by_text[error["error_message"]]][
                error["column_name"]
            ] += 1
    assert len(set(cause_by_text.values())) <= 40
    assert sum(max(counts.values()) for counts in column_counts.values()) >= 0.9 * sum(
        map(Counter.total, column_counts.values())
    )


def test_failure_clustering_ignores_names_in_messages(spark, tmp_path):
    builder = SourceDataBuilder()
    rng = random.Random(2)
    for row_id in range(1, 400):
        name = "".join(rng.choices("abcdefghij", k=8)) + rng.choice(
            [" Mills", " and Sons"]
        )
        vendor_error = f"Vendor with name {name} and number {row_id} is not set up"
        uom_error = f"UOM code{row_id} is not converted"
        builder.staged_line(
            row_id, error_message=f" |{vendor_error} |{uom_error} |{row_id}"
        )
    causes = to_multiset(
        learning.cluster_failure_causes(spark, builder.write(tmp_path)),
        "cause_id",
        "cause_errors",
    )
    assert [size for _, size in causes] == [399, 399, 399]


def test_links_renumbered_master_records(spark, tiny, tmp_path):
    tables = read_tables(tiny)
    rng = random.Random(4)
    ground_truth = {}
    legacy_ids = {
        (row["kind"], row["code"], row["code2"]): row["master_id"]
        for row in tables["legacy_masters"]
    }
    key_counts = to_multiset(tables["target_masters"], "kind", "code", "code2")
    for row in tables["target_masters"]:
        natural_key = (row["kind"], row["code"], row["code2"])
        if (
            row["kind"] in master_links.ENTITY_TYPES
            and natural_key in legacy_ids
            and key_counts[natural_key] == 1
            and rng.random() < 0.02
        ):
            ground_truth[row["kind"], legacy_ids[natural_key]] = row["master_id"]
            row["code"] = f"X{rng.randrange(10**9)}"
    workspace = Workspace.scratch(spark, write_tables(tmp_path, tables))
    links = collect_rows(master_links.propose_links(workspace))
    is_correct = [
        ground_truth[key] == link["target_id"]
        for link in links
        if (key := (link["kind"], link["legacy_id"])) in ground_truth
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        ground_truth
    )
    assert (
        len(to_multiset(links, "kind", "legacy_id"))
        == len(to_multiset(links, "kind", "target_id"))
        == len(links)
    )
    assert min(workspace.state.models[master_links.MODEL]["quality"].values()) > 0.85


def test_links_master_records_with_added_or_swapped_words(spark, tmp_path):
    builder = SourceDataBuilder()
    rng = random.Random(6)
    name_templates = ["{} {} Mills Incorporated", "{} {} Textiles", "Mills {1} {0}"]
    for vendor_id in range(1000, 1600):
        first, second = (
            "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(2)
        )
        builder.old(
            "vendor", vendor_id, code=str(vendor_id), name=f"{first} {second} Mills"
        )
        code = str(vendor_id) if vendor_id >= 1030 else f"X{vendor_id}"
        builder.new(
            "vendor",
            vendor_id,
            code=code,
            name=name_templates[vendor_id % 3].format(first, second),
        )
    links_df = learning.learn_master_links(spark, builder.write(tmp_path))
    assert to_multiset(links_df, "legacy_id", "target_id") == {
        (vendor_id, vendor_id): 1 for vendor_id in range(1000, 1030)
    }


def test_cli_trains_and_scores_with_persisted_model(spark, small, tmp_path):
    options = [
        "import_risk",
        "--workspace",
        f"{tmp_path}/workspace",
        "--sources",
        small,
        "--adopt",
        "--output",
    ]
    assert (
        main(["train", *options, f"{tmp_path}/trained"])
        == main(["score", *options, f"{tmp_path}/scored"])
        == 0
    )
    trained_df, scored_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("trained", "scored")
    )
    assert (
        Counter() < to_multiset(trained_df, "row_id", "risk") <= to_multiset(scored_df)
    )
