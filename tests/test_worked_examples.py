"""Test reports and repair jobs on small datasets against hand-calculated results."""

from carryover.jobs import upkeep
from carryover.queries import control_figures
from carryover.queries.common import trial
from carryover.queries.loading import load_rejects, withdraw_pending_load
from carryover.queries.staging_checks import (
    half_loaded_shipments,
    staging_state_violations,
)
from tests.support import to_multiset
from tests.world import DAY, NOW, SourceDataBuilder


def test_rejected_row_lists_all_violated_rules(spark, tmp_path):
    builder = SourceDataBuilder()
    ids = {"header_interface_id": 1, "interface_transaction_id": 1}
    builder.staged_line(1, process_status="validated", **ids)
    builder.staged_line(2, process_status="validated", receipt_quantity=None, **ids)
    reason = "receipt_quantity is missing; interface_transaction_id is already used by an earlier row"
    assert to_multiset(load_rejects(spark, builder.write(tmp_path))) == {
        ("line", 2, reason): 1
    }


def test_partial_load_check_counts_import_errors_as_interfaced(spark, tmp_path):
    builder = SourceDataBuilder()
    for shipment, line_status in {1: "success", 2: "load_error"}.items():
        builder.staged_header(shipment, process_status="import error")
        builder.staged_line(shipment, process_status=line_status, receipt_quantity=5)
    assert to_multiset(half_loaded_shipments(spark, builder.write(tmp_path))) == {
        (2, 1, 0, 0, 1, 5, 1, 0): 1
    }


def test_split_headers_are_merged_only_if_consistent_and_not_loaded(spark, tmp_path):
    builder = SourceDataBuilder()
    for shipment, overrides in {
        1: {"vendor_num": "", "conversion_id": 7},
        2: {"attribute5_11i": "x"},
        3: {},
    }.items():
        builder.staged_header(shipment)
        builder.staged_header(shipment + 10, shipment, **overrides)
    builder.staged_header(4)
    builder.staged_line(1, process_status="Validation Error")
    builder.staged_line(3, process_status=None)
    workspace = trial(spark, builder.write(tmp_path))
    assert set(to_multiset(upkeep.merge_split_headers(workspace))) == {
        (1, 1, "kept", 1, 1),
        (11, 1, "removed", 1, 1),
        (2, 2, "conflict", None, 0),
        (12, 2, "conflict", None, 0),
        (3, 3, "held", None, 1),
        (13, 3, "held", None, 1),
    }
    assert to_multiset(upkeep.merge_split_headers(workspace), "action") == {
        ("conflict",): 2,
        ("held",): 2,
    }
    assert sorted(
        row_id for (row_id,) in to_multiset(workspace.read("staged_headers"), "row_id")
    ) == [1, 2, 3, 4, 12, 13]


def test_header_and_lines_are_withdrawn_atomically(spark, tmp_path):
    builder = SourceDataBuilder()
    rows = [
        ("header", 1, 1, "pending"),
        ("line", 1, 1, "PENDING"),
        ("header", 2, 2, "PENDING"),
        ("line", 2, 2, None),
    ]
    for record_type, interface_id, header_id, status in [
        *rows,
        ("line", 3, None, "PENDING"),
        ("line", 4, None, "PENDING"),
    ]:
        ids = {"interface_id": interface_id, "header_interface_id": header_id}
        builder.add(
            "interface_rows",
            record_type=record_type,
            processing_status_code=status,
            creation_date=NOW,
            **ids
        )
    for header_id in (1, 2):
        builder.staged_header(
            header_id, process_status="interfaced", header_interface_id=header_id
        )
    builder.staged_line(4, process_status="success", interface_transaction_id=4)
    assert set(to_multiset(withdraw_pending_load(spark, builder.write(tmp_path)))) == {
        ("header", 1, 1, "withdrawn", 1),
        ("line", 1, 1, "withdrawn", 0),
        ("header", 2, 2, "started", 0),
        ("line", 3, None, "foreign", 0),
        ("line", 4, None, "started", 0),
    }


def test_legacy_receipt_is_traced_to_next_staged_receipt_on_same_po_line(
    spark, tmp_path
):
    builder = SourceDataBuilder()
    po_key = {"po_header_id": 1, "po_line_id": 1, "po_line_location_id": 1}
    for transaction_id in (1, 1, 2, 3, 5):
        builder.transaction(transaction_id, po=1)
    builder.transaction(-1, po=1, po_line_id=None)
    for row_id, transaction_id in {21: 2, 20: 2, 10: 4}.items():
        builder.staged_line(
            row_id,
            transaction_id=transaction_id,
            interface_transaction_id=row_id,
            **po_key
        )
    loaded_fields = {
        "record_type": "line",
        "processing_status_code": "Success",
        "creation_date": NOW,
    }
    builder.add("interface_rows", interface_id=20, group_id=3, **loaded_fields)
    for transaction_id, transaction_type in {
        70: "DELIVER",
        71: "RECEIVE",
        72: "RECEIVE",
    }.items():
        builder.add(
            "target_receipts",
            transaction_id=transaction_id,
            transaction_type=transaction_type,
            interface_source_line_id=20,
        )
    assert to_multiset(
        control_figures.trace_legacy_receipts(spark, builder.write(tmp_path))
    ) == {
        (-1, "none", None, None, None, None, None, 0, None): 1,
        (1, "later", 20, 2, "new", 3, "Success", 2, 71): 1,
        (2, "own", 20, 2, "new", 3, "Success", 2, 71): 1,
        (3, "later", 10, 4, "new", None, None, 0, None): 1,
        (5, "none", None, None, None, None, None, 0, None): 1,
    }


def test_open_quantities_are_aged_by_latest_receipt(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.receipt(1, transaction_date=NOW - 400 * DAY)
    builder.transaction(5, po=1, transaction_date=NOW - 30 * DAY)
    builder.receipt(2, po_line={"quantity_billed": 8}, transaction_date=NOW - 31 * DAY)
    builder.receipt(3, po_line={"quantity_billed": 9.96})
    builder.po_line(4)
    assert set(
        to_multiset(
            control_figures.received_not_billed_aging(spark, builder.write(tmp_path))
        )
    ) == {
        (1, "EA", "0-30", 1, 6, 0.75),
        (1, "EA", "31-90", 1, 2, 0.25),
        (None, "EA", "no receipt", 1, 6, 1.0),
    }


def test_over_receipt_check_uses_running_total_per_schedule(spark, tmp_path):
    builder = SourceDataBuilder()
    for _ in range(2):
        builder.add(
            "target_po_lines", po_line_location_id=7, quantity=10, quantity_received=4
        )
    for row_id, (schedule_id, quantity) in enumerate(
        [(7, 6), (7, None), (7, 2), (8, 1)], 1
    ):
        line = {"po_line_location_id_r12": schedule_id, "receipt_quantity": quantity}
        builder.staged_line(row_id, process_status="validated", **line)
    assert set(
        to_multiset(control_figures.over_receipt_check(spark, builder.write(tmp_path)))
    ) == {
        (1, 7, 10, 10, "fits", None),
        (2, 7, 10, 10, "fits", None),
        (3, 7, 10, 12, "over", 2),
        (4, 8, None, 1, "unknown", None),
    }


def test_source_target_reconciliation_verdicts(spark, tmp_path):
    builder = SourceDataBuilder()
    cases = {
        "matched": ("success", [1]),
        "missing": ("Success", []),
        "loaded_twice": ("success", [1, 1]),
        "in_flight": ("interfaced", [1]),
        "unexpected": ("new", [1]),
        "quantity_differs": ("success", [1.0001]),
    }
    for line_id, (status, quantities) in enumerate(cases.values(), 1):
        builder.staged_line(line_id, process_status=status)
        for quantity in quantities:
            builder.add(
                "target_receipts",
                transaction_type="RECEIVE",
                interface_source_line_id=line_id,
                quantity=quantity,
            )
    result_df = control_figures.source_target_reconciliation(
        spark, builder.write(tmp_path)
    )
    assert sorted(to_multiset(result_df, "shipment_line_id", "verdict")) == list(
        enumerate(cases, 1)
    )


def test_detects_staging_state_violations(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_header(1)
    builder.staged_header(2, process_status="new ")
    builder.staged_line(1, process_status="validated", error_message="left over")
    builder.staged_line(
        2, 1, transaction_id=1, process_status="load_error", process_stage="Interfaced"
    )
    violations = to_multiset(
        staging_state_violations(spark, builder.write(tmp_path)),
        "record_type",
        "row_id",
        "violation",
    )
    assert set(violations) == {
        *[("header", 2, name) for name in ("unknown_status", "alone")],
        *[
            ("line", 1, name)
            for name in (
                "wrong_stage",
                "stray_message",
                "no_interface_id",
                "ahead_of_header",
            )
        ],
        *[("line", 2, name) for name in ("no_message", "repeated")],
    }
