from dataclasses import replace
from decimal import Decimal

import pytest

from carryover.jobs import upkeep
from carryover.jobs.extract import extract, extract_by_ranges, extract_new, reextract
from carryover.jobs.steps import RangeFailed, run_step
from carryover.operators.ranges import IdRange
from carryover.plans.extract import has_unambiguous_distribution, work_rows
from carryover.plans.id_ranges import InvalidSettingError
from carryover.plans.legacy import get_open_po_lines
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.extraction import plan_id_ranges
from carryover.queries.legacy_checks import extract_exclusion_reasons
from carryover.sources.workspace import Workspace
from tests.support import to_multiset, collect_rows, inject_crash
from tests.world import DAY, NOW, SourceDataBuilder

SECOND_RUN = replace(CUTOVER_SETTINGS, run_name="second")

# Case name -> (overrides to the default receipt, expected staged quantities, expected reason in the report).
CASES = {
    "partly billed": ({}, ["6"], "extracted"),
    "overbilled": ({"po_line": {"quantity_billed": 12}}, ["10"], "extracted"),
    "never billed": ({"po_line": {"quantity_billed": None}}, ["10"], "extracted"),
    "just open": ({"po_line": {"quantity_billed": 9.95}}, ["0.05"], "extracted"),
    "all but billed": ({"po_line": {"quantity_billed": 9.96}}, [], "nothing_open"),
    "billed but not received": (
        {"po_line": {"quantity_received": 0}},
        [],
        "nothing_open",
    ),
    "lower-case flag": ({"po_line": {"cancel_flag": "n"}}, [], "cancelled"),
    "not converted": ({"po_line": {"process_status": "ERROR"}}, [], "po_not_converted"),
    "two distributions": (
        {"po_line": {"distribution_nums": [1, 2]}},
        [],
        "several_distributions",
    ),
    "no distribution": ({"po_line": {"distribution_nums": None}}, ["6"], "extracted"),
    "null in the key": (
        {"po_line": {"po_line_id": None}, "po_line_id": None},
        [],
        "no_po_line",
    ),
    "wildcard in the number": ({"shipment": {"attribute9": "P_"}}, ["6"], "extracted"),
    "empty number": ({"shipment": {"attribute9": ""}}, [], "po_number_mismatch"),
    "purged site": ({"shipment": {"vendor_site_id": 77}}, [], "no_master"),
    "former employee on the shipment": (
        {"shipment": {"employee_id": 2}},
        [],
        "former_header_employee",
    ),
    "unknown receiver": ({"employee_id": 77}, ["6"], "extracted"),
    "former employee": ({"employee_id": 2}, [], "former_line_employee"),
    "former and present employee": ({"employee_id": 3}, ["6"], "extracted"),
    "two versions of the receiver": ({"employee_id": 4}, ["6", "6"], "extracted"),
    "unknown vendor": ({"vendor_id": 77}, [], "no_line_vendor"),
}


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory):
    builder = SourceDataBuilder()
    for person_id, person_types in {2: [9], 3: [9, 6], 4: [6, None]}.items():
        for days_ago, person_type in enumerate(person_types):
            builder.old(
                "person",
                person_id,
                code="E",
                name="Roe, Al",
                person_type=person_type,
                start_date=NOW - days_ago * DAY,
            )
    for receipt_id, (overrides, _, _) in enumerate(CASES.values(), 1):
        builder.receipt(receipt_id, **overrides)
    builder.receipt(100)
    builder.transaction(101, po=100, shipment=100, vendor_id=77)
    builder.receipt(200)
    builder.po_line(201)
    builder.transaction(201, shipment=200, attribute5=" kept as is ")
    workspace = trial(spark, builder.write(tmp_path_factory.mktemp("cases")))
    run_step(workspace, CUTOVER_SETTINGS, extract)
    tables = {
        name: collect_rows(workspace.read(name)) for name in workspace.state.tables
    }
    return tables | {
        "reasons": collect_rows(extract_exclusion_reasons(spark, workspace.folder))
    }


@pytest.mark.parametrize(("number", "case"), list(enumerate(CASES, 1)), ids=list(CASES))
def test_single_receipt(extracted, number, case):
    _, expected_quantities, reason = CASES[case]
    staged_quantities = [
        line["receipt_quantity"]
        for line in extracted["staged_lines"]
        if line["transaction_id"] == number
    ]
    assert staged_quantities == [Decimal(quantity) for quantity in expected_quantities]
    assert (number, reason) in to_multiset(
        extracted["reasons"], "transaction_id", "reason"
    )


def test_does_not_fall_back_to_older_receipt_when_latest_is_excluded(extracted):
    assert (100,) not in to_multiset(
        extracted["staged_lines"] + extracted["staged_headers"], "shipment_header_id"
    )
    assert (100, "superseded") in to_multiset(
        extracted["reasons"], "transaction_id", "reason"
    )


def test_shipment_with_two_orders_produces_two_headers(extracted):
    assert to_multiset(extracted["staged_headers"], "shipment_header_id")[(200,)] == 2
    assert (201, " kept as is ") in to_multiset(
        extracted["staged_lines"], "transaction_id", "attribute5_11i_txn"
    )


def test_quarantine_and_audit(extracted):
    assert to_multiset(extracted["quarantined_work_rows"], "distribution_count") == {
        (2,): 1
    }
    counts = {
        (entry["record_type"], entry["outcome"]): entry["record_count"]
        for entry in extracted["audit"]
    }
    assert counts["work", "failed"] == 1
    assert (
        counts["line", "ok"]
        == len(extracted["staged_lines"])
        == len(to_multiset(extracted["staged_lines"], "row_id"))
    )


def test_incremental_extract_backfills_missing_headers_and_is_idempotent(
    spark, tmp_path
):
    builder = SourceDataBuilder()
    builder.receipt(1)
    builder.receipt(2)
    builder.staged_line(1, process_status="success")
    workspace = trial(spark, builder.write(tmp_path))
    first_run = run_step(workspace, CUTOVER_SETTINGS, extract_new)
    second_run = run_step(workspace, SECOND_RUN, extract_new)
    assert [(run.ok("header"), run.ok("line")) for run in (first_run, second_run)] == [
        (2, 1),
        (0, 0),
    ]
    assert to_multiset(
        workspace.read("staged_lines"), "transaction_id", "process_status"
    ) == {(1, "success"): 1, (2, "new"): 1}


def test_range_extract_preserves_staged_rows_outside_range(spark, tmp_path):
    builder = SourceDataBuilder()
    for receipt_id in (1, 2):
        builder.receipt(receipt_id)
        builder.staged_line(receipt_id, process_status="validated")
    workspace = trial(spark, builder.write(tmp_path))
    run_step(workspace, replace(CUTOVER_SETTINGS, ids=IdRange(2, 2)), extract)
    assert set(
        to_multiset(workspace.read("staged_lines"), "conversion_id", "process_status")
    ) == {(1, "validated"), (2, "new")}


def test_marking_and_reextraction_recover_stuck_shipments(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.receipt(1, po_line={"quantity_received": 0})
    builder.staged_header(1, process_status="")
    builder.staged_line(1, process_status="Load_Error")
    builder.staged_header(2, process_status="interfaced")
    builder.staged_line(2, process_status="load_error")
    workspace = trial(spark, builder.write(tmp_path))
    actions = to_multiset(
        upkeep.mark_stuck_shipments(workspace), "action", "old_status"
    )
    assert set(actions) == {
        ("marked", ""),
        ("marked", "Load_Error"),
        ("held", "interfaced"),
        ("held", "load_error"),
    }
    assert set(to_multiset(upkeep.mark_stuck_shipments(workspace), "action")) == {
        ("held",)
    }
    run_step(workspace, CUTOVER_SETTINGS, reextract)
    lines = collect_rows(workspace.read("staged_lines"))
    assert set(
        to_multiset(lines, "transaction_id", "process_status", "receipt_quantity")
    ) == {(1, "new", 0), (2, "load_error", 1)}
    assert (1,) not in to_multiset(lines, "row_id")
    run_step(workspace, SECOND_RUN, reextract)
    assert to_multiset(workspace.read("staged_lines")) == to_multiset(lines)


def test_refresh_applies_actions_and_is_idempotent(spark, tmp_path):
    builder = SourceDataBuilder()
    for receipt_id in (1, 2, 3, 4):
        builder.receipt(receipt_id)
    builder.staged_line(2, receipt_quantity=6)
    builder.staged_line(3, receipt_quantity=None)
    builder.staged_line(4, process_status="Success")
    builder.staged_line(5)
    workspace = trial(spark, builder.write(tmp_path))
    actions = dict(
        to_multiset(
            upkeep.refresh_lines(workspace, CUTOVER_SETTINGS), "po_line_id", "action"
        ).keys()
    )
    assert actions == {1: "insert", 2: "keep", 3: "replace", 4: "locked", 5: "delete"}
    assert to_multiset(
        workspace.read("staged_lines"), "po_line_id", "receipt_quantity"
    ) == dict.fromkeys([(1, 6), (2, 6), (3, 6), (4, 1)], 1)
    assert to_multiset(upkeep.refresh_lines(workspace, CUTOVER_SETTINGS), "action") == {
        ("keep",): 3,
        ("locked",): 1,
    }


def test_extract_by_ranges_resumes_from_failed_range(spark, tmp_path, monkeypatch):
    builder = SourceDataBuilder()
    builder.new("value_map", 1, name="THREADS", code="RECEIPTS", code2="3")
    builder.receipt(1)
    builder.receipt(10)
    builder.po_line(9)
    builder.transaction(9, shipment=1)
    workspace = Workspace.scratch(spark, builder.write(tmp_path))
    appended_tables = []

    def is_third_header_write(table, *_):
        appended_tables.append(table)
        return appended_tables.count("staged_headers") == 3

    inject_crash(monkeypatch, Workspace, "append", is_third_header_write)
    with pytest.raises(RangeFailed, match="9 to 12"):
        extract_by_ranges(workspace, CUTOVER_SETTINGS)
    reopened_workspace = Workspace(spark, workspace.folder)
    committed_paths = reopened_workspace.paths("staged_lines")
    counts = {
        id_range: (run.ok("line"), run.ok("header"))
        for id_range, run in extract_by_ranges(
            reopened_workspace, CUTOVER_SETTINGS
        ).items()
    }
    assert counts == {
        IdRange(1, 4): (1, 1),
        IdRange(5, 8): (0, 0),
        IdRange(9, 12): (2, 1),
    }
    assert reopened_workspace.paths("staged_lines")[:1] == committed_paths
    assert to_multiset(reopened_workspace.read("staged_lines"), "transaction_id") == {
        (1,): 1,
        (9,): 1,
        (10,): 1,
    }
    assert reopened_workspace.read("audit").count() == 3 * 6


@pytest.mark.parametrize("values", [[], ["0"], ["2 "], ["2", "2"]])
def test_invalid_range_setting_raises_error(spark, tmp_path, caplog, values):
    builder = SourceDataBuilder()
    builder.receipt(1)
    for value in values:
        builder.new("value_map", 1, name="THREADS", code="RECEIPTS", code2=value)
    folder = builder.write(tmp_path)
    assert plan_id_ranges(spark, folder).count() == 0
    assert "THREADS" in caplog.text
    with pytest.raises(InvalidSettingError):
        extract_by_ranges(Workspace.scratch(spark, folder), CUTOVER_SETTINGS)
