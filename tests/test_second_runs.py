"""Tests that reruns on an existing workspace neither leave rows stuck nor load them twice."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from carryover.jobs import upkeep
from carryover.jobs.conversion import RunStatus, convert, resume_and_retry
from carryover.jobs.extract import LoadInProgressError
from carryover.jobs.interface import read_interface_rows
from carryover.jobs.layouts import BY_STATUS
from carryover.queries import loading
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.conversion import reconcile_after_resume
from carryover.queries.extraction import extract_receipts
from carryover.sources.tables import SchemaMismatchError
from carryover.sources.workspace import Workspace
from tests.support import SimulatedCrash, to_multiset, inject_crash
from tests.world import NOW, SourceDataBuilder

SECOND_RUN = replace(CUTOVER_SETTINGS, run_name="again")


def test_rerun_resume_withdraw_and_rehearse_on_converted_workspace(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.receipt(1)
    workspace = Workspace.scratch(spark, builder.write(tmp_path))
    assert convert(workspace, "ALL", CUTOVER_SETTINGS).status == RunStatus.SUCCESS
    assert loading.interface_staging_mismatches(spark, workspace.folder).count() == 0
    assert to_multiset(
        loading.import_group_report(spark, workspace.folder),
        "header_count",
        "line_count",
    ) == {(1, 1): 1}

    assert isinstance(
        convert(workspace, "ALL", SECOND_RUN).failure, LoadInProgressError
    )
    assert workspace.read("transaction_interface").count() == 1

    builder.receipt(2)
    builder.write(tmp_path)
    paths_before = workspace.paths("staged_lines")
    assert convert(workspace, "RESUME", CUTOVER_SETTINGS).status == RunStatus.SUCCESS
    assert to_multiset(workspace.read("staged_lines"), "process_status") == {
        ("interfaced",): 2
    }
    assert to_multiset(
        workspace.read("transaction_interface"), "interface_source_line_id"
    ) == {(1,): 1, (2,): 1}
    assert set(paths_before) < set(workspace.paths("staged_lines"))

    assert to_multiset(
        upkeep.withdraw_pending_load(workspace), "action", "reopened_rows"
    ) == {("withdrawn", 1): 4}
    assert to_multiset(
        workspace.read("staged_lines"), "process_status", "process_stage"
    ) == {("validated", "Validation"): 2}
    assert (
        upkeep.withdraw_pending_load(workspace).count()
        == read_interface_rows(workspace).count()
        == 0
    )

    tables_before = dict(workspace.state.tables)
    audit_before = to_multiset(workspace.read("audit"))
    summary = convert(workspace, "REHEARSE", CUTOVER_SETTINGS).summary
    assert f"{'Trial: Receipt lines loaded into the interface':50}{2:10}\n" in summary
    assert (
        to_multiset(workspace.read("audit").where("description NOT LIKE 'Trial: %'"))
        == audit_before
    )
    assert workspace.state.tables == tables_before


def test_resume_after_import_reloads_rejected_shipment(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.receipt(1)
    workspace = Workspace.scratch(spark, builder.write(tmp_path))
    convert(workspace, "ALL", CUTOVER_SETTINGS).raise_if_stopped()
    builder.add(
        "interface_rows",
        record_type="header",
        interface_id=1,
        group_id=1,
        processing_status_code="ERROR",
    )
    error = {"table_name": "RCV_HEADERS_INTERFACE", "interface_type": "RCV-856"}
    builder.add("import_errors", interface_header_id=1, batch_id=1, **error)
    builder.write(tmp_path)
    statuses = [
        convert(workspace, mode, CUTOVER_SETTINGS).status
        for mode in ("RECONCILE", "RESUME")
    ]
    assert statuses == [RunStatus.WARNING, RunStatus.SUCCESS]
    assert to_multiset(workspace.read("staged_lines"), "process_status") == {
        ("interfaced",): 1
    }
    assert to_multiset(
        workspace.read("transaction_interface"), "interface_transaction_id", "group_id"
    ) == {(2, 2): 1}


def test_steps_do_not_rewrite_unrelated_status_partitions(spark, tmp_path):
    builder = SourceDataBuilder()
    for row_id, status in enumerate(["success", "load_error", "new", "odd"], 1):
        builder.staged_header(row_id, process_status=status)
    builder.add(
        "interface_rows",
        record_type="line",
        interface_id=1,
        processing_status_code="ERROR",
        creation_date=NOW,
    )
    workspace = trial(spark, builder.write(tmp_path))

    def get_unrelated_paths():
        paths = workspace.paths("staged_headers")
        return [
            path for path in paths if BY_STATUS.may_hold(path, {"success", "other"})
        ]

    convert(workspace, "VALIDATE", CUTOVER_SETTINGS).raise_if_stopped()
    staged_paths = get_unrelated_paths()
    convert(workspace, "PROCESS", CUTOVER_SETTINGS).raise_if_stopped()
    interface_paths = workspace.paths("interface_rows")
    upkeep.mark_stuck_shipments(workspace)
    convert(workspace, "PROCESS", SECOND_RUN).raise_if_stopped()
    assert len(staged_paths) == 2 and (
        get_unrelated_paths(),
        workspace.paths("interface_rows"),
    ) == (staged_paths, interface_paths)
    statuses = dict(
        to_multiset(workspace.read("staged_headers"), "row_id", "process_status").keys()
    )
    assert statuses == {1: "success", 2: "RE-PROCESS", 3: "interfaced", 4: "odd"}


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (loading.reconcile_import, "interface_rows", "group_id"),
        (loading.process_receipts, "staged_lines", "uom_r12"),
        (extract_receipts, "converted_po_lines", "quantity_billed"),
    ],
)
def test_missing_column_raises_schema_mismatch(spark, tmp_path, query, table, column):
    path = f"{SourceDataBuilder().write(tmp_path)}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(SchemaMismatchError, match=f"{column} is missing"):
        query(spark, str(tmp_path))


@pytest.fixture
def refusing(tmp_path):
    """Write three shipments: 1 imports cleanly, 2 has its header rejected, and 3 has one of two lines rejected."""
    builder = SourceDataBuilder()
    for receipt_id in (1, 2, 3):
        builder.receipt(receipt_id)
    builder.po_line(4, conversion_id=3)
    builder.transaction(4, shipment=3)
    for shipment_id, line_id, message in [
        (2, None, "b"),
        (2, None, "a"),
        (2, None, "b"),
        (3, 3, ""),
        (1, 3, "other line"),
    ]:
        builder.add(
            "import_refusals",
            shipment_header_id=shipment_id,
            shipment_line_id=line_id,
            error_message=message,
        )
    return builder.write(tmp_path)


def test_rejected_rows_are_revalidated_and_reloaded(spark, refusing):
    passed = ("interfaced", "success", "success")
    retried = ("interfaced", "import error", "interfaced")
    columns = ("loaded_status", "import_status", "process_status", "import_message")
    assert set(
        to_multiset(
            reconcile_after_resume(spark, refusing),
            "shipment_header_id",
            "transaction_id",
            *columns,
        )
    ) == {
        (1, None, *passed, None),
        (1, 1, *passed, None),
        (2, None, *retried, "a |b"),
        (2, 2, *retried, " |Corresponding header failed during import"),
        (3, None, *retried, " |Corresponding line(s) failed during import"),
        (3, 3, *retried, None),
        (3, 4, *passed, None),
    }


def test_retry_cycle_resumes_after_crash(spark, refusing, monkeypatch):
    workspace = trial(spark, refusing)
    inject_crash(
        monkeypatch,
        Workspace,
        "append",
        lambda table, *_: table == "audit" and workspace.state.version == 8,
    )
    with pytest.raises(SimulatedCrash):
        resume_and_retry(workspace, CUTOVER_SETTINGS)
    workspace = Workspace(spark, workspace.folder)
    resume_and_retry(workspace, CUTOVER_SETTINGS)
    interface_df = read_interface_rows(workspace)
    group_counts = to_multiset(interface_df, "group_id", "processing_status_code")
    assert group_counts == {(1, "SUCCESS"): 5, (1, "ERROR"): 2, (2, "PENDING"): 4}
    assert len(to_multiset(interface_df, "record_type", "interface_id")) == 11
    load_audit_df = workspace.read("audit").where(
        "run_mode = 'PROCESS' AND outcome = 'ok' AND record_type = 'line'"
    )
    counts_by_run = dict(to_multiset(load_audit_df, "run_id", "record_count").keys())
    assert counts_by_run == {
        f"{CUTOVER_SETTINGS.name}-first-all": 4,
        f"{CUTOVER_SETTINGS.name}-retry-all": 2,
    }
