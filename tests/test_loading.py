from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from carryover.jobs.process import assign_groups, load
from carryover.jobs.reconcile import reconcile
from carryover.jobs.steps import run_step
from carryover.operators.ranges import IdRange
from carryover.plans.import_groups import PendingHeaderStats
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.loading import reconcile_import
from tests.support import to_multiset, collect_rows
from tests.world import DAY, NOW, SourceDataBuilder


def test_load_rejects_only_invalid_rows_and_is_idempotent(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_header(
        1, process_status="validated", header_interface_id=10, attribute2_r12="é" * 76
    )
    builder.staged_header(
        2, process_status="VALIDATED", header_interface_id=20, attribute2_r12="é" * 75
    )
    line_overrides = {
        1: {},
        2: {"receipt_quantity": None},
        3: {"interface_transaction_id": 2},
        4: {"receipt_quantity": None},
    }
    for row_id, overrides in line_overrides.items():
        ids = {"header_interface_id": 10, "interface_transaction_id": row_id}
        builder.staged_line(row_id, 1, process_status="validated", **(ids | overrides))
    builder.add(
        "interface_rows",
        record_type="line",
        interface_id=4,
        group_id=70,
        creation_date=NOW,
    )
    builder.add(
        "interface_rows", record_type="header", interface_id=1, creation_date=NOW
    )
    workspace = trial(spark, builder.write(tmp_path))
    for settings in (CUTOVER_SETTINGS, replace(CUTOVER_SETTINGS, run_time=NOW + DAY)):
        run_step(workspace, settings, load)
    run_step(workspace, CUTOVER_SETTINGS, assign_groups)
    assert to_multiset(
        workspace.read("header_interface"), "header_interface_id", "group_id"
    ) == {(20, 71): 1}
    assert to_multiset(
        workspace.read("transaction_interface"),
        "interface_transaction_id",
        "transaction_date",
    ) == {(1, NOW): 1}
    assert to_multiset(
        workspace.read("header_interface"), "operating_unit", "last_update_date"
    ) == {("Domestic Goods", NOW): 1}
    assert to_multiset(workspace.read("import_groups")) == {(71, 1, 0, 20, 20): 1}
    assert to_multiset(workspace.read("rejected_headers"), "error_message") == {
        ("attribute2_r12 is longer than 150 bytes",): 1
    }
    assert set(
        to_multiset(
            workspace.read("staged_lines"), "row_id", "process_status", "error_message"
        )
    ) == {
        (1, "interfaced", None),
        (2, "load_error", "receipt_quantity is missing"),
        (3, "load_error", "interface_transaction_id is already used by an earlier row"),
        (4, "interfaced", None),
    }


def test_imported_rows_are_not_regrouped(spark, tmp_path):
    builder = SourceDataBuilder()
    for row_id, interface_id in {1: 20, 2: 10, 3: 30}.items():
        builder.staged_header(
            row_id, process_status="validated", header_interface_id=interface_id
        )
    workspace = trial(spark, builder.write(tmp_path))
    for step in (load, assign_groups, reconcile):
        run_step(workspace, replace(CUTOVER_SETTINGS, ids=IdRange(1, 1)), step)
    for step in (load, assign_groups):
        run_step(workspace, CUTOVER_SETTINGS, step)
    assert set(
        to_multiset(
            workspace.read("header_interface_history"),
            "header_interface_id",
            "group_id",
        )
    ) == {(20, 1)}
    assert set(
        to_multiset(
            workspace.read("header_interface"), "header_interface_id", "group_id"
        )
    ) == {(10, 2), (30, 2)}


@pytest.mark.parametrize(
    ("headers", "groups"), [(10_000, 1), (14_999, 1), (15_000, 2), (34_999, 3)]
)
def test_number_of_import_groups(spark, headers, groups):
    headers_df = spark.range(1, headers + 1).selectExpr(
        "id AS header_interface_id", "'Pending' AS processing_status_code"
    )
    group_numbers_df = headers_df.select(
        PendingHeaderStats(headers, 1, headers).group_number(10_000).alias("number")
    )
    assert tuple(
        group_numbers_df.agg(F.count("number"), F.count_distinct("number")).first()
    ) == (headers, groups)


def test_import_failures_propagate_only_one_level(spark, tmp_path):
    builder = SourceDataBuilder()

    def add_import_failure(record_type, interface_id, header_id, messages, batch_id=5):
        table_names = {
            "header": "RCV_HEADERS_INTERFACE",
            "line": "RCV_TRANSACTIONS_INTERFACE",
        }
        row = {
            "record_type": record_type,
            "interface_id": interface_id,
            "header_interface_id": header_id,
        }
        builder.add(
            "interface_rows",
            **row,
            group_id=5,
            processing_status_code="Error",
            creation_date=NOW,
        )
        error = {
            "interface_header_id": header_id,
            "interface_line_id": interface_id,
            "batch_id": batch_id,
        }
        for message in messages:
            builder.add(
                "import_errors",
                **error,
                table_name=table_names[record_type],
                interface_type="RCV-856",
                error_message=message,
            )

    for shipment_id in (1, 2, 3):
        builder.staged_header(
            shipment_id, process_status="interfaced", header_interface_id=shipment_id
        )
        for line_id in (10 * shipment_id, 10 * shipment_id + 1):
            builder.staged_line(
                line_id,
                shipment_id,
                process_status="interfaced",
                header_interface_id=shipment_id,
                interface_transaction_id=line_id,
            )
    add_import_failure("line", 10, 1, ["b", "a", "b", None, ""])
    add_import_failure("header", 2, 2, [None])
    add_import_failure("line", 30, 3, ["from an earlier batch"], batch_id=4)
    result = collect_rows(reconcile_import(spark, builder.write(tmp_path)))
    assert {
        row["row_id"]: row["error_message"]
        for row in result
        if row["process_status"] == "import error"
    } == {
        1: " |Corresponding line(s) failed during import",
        10: "a |b",
        2: None,
        20: " |Corresponding header failed during import",
        21: " |Corresponding header failed during import",
    }
    assert {row["row_id"] for row in result if row["process_status"] == "success"} == {
        11,
        3,
        30,
        31,
    }
