"""Tests for shipments whose rows span multiple conversion ID ranges."""

from dataclasses import replace

import pytest

from carryover.jobs.by_ranges import validate_and_load_by_ranges
from carryover.jobs.conversion import convert
from carryover.jobs.steps import RangeFailed
from carryover.operators.ranges import IdRange
from carryover.plans.staging import Staging
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.conversion import validate_process_by_ranges
from carryover.sources.workspace import Workspace
from tests.support import (
    to_multiset,
    read_tables,
    collect_rows,
    run_reference_sql,
    inject_crash,
    write_tables,
)
from tests.world import SourceDataBuilder

ROW_KEY = ("record_type", "row_id")


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_line_failure_propagates_to_shipment_across_ranges(spark, tmp_path, order):
    builder = SourceDataBuilder()
    builder.staged_header(1, conversion_id=2)
    builder.staged_line(1, conversion_id=2)
    builder.staged_line(2, 1, conversion_id=1, uom="unknown")
    workspace = trial(spark, builder.write(tmp_path))
    for conversion_id in order:
        convert(
            workspace,
            "VALIDATE",
            replace(CUTOVER_SETTINGS, ids=IdRange(conversion_id, conversion_id)),
        ).raise_if_stopped()
    assert to_multiset(
        Staging.read(workspace).records("process_status"), "process_status"
    ) == {("validation error",): 3}


def test_processing_by_ranges_matches_single_run(spark, rough, tmp_path):
    tables = read_tables(rough)
    tables["target_masters"] = [
        row for row in tables["target_masters"] if row["name"] != "THREADS"
    ]
    tables["target_masters"].append(
        {"kind": "value_map", "name": "THREADS", "code": "RECEIPTS", "code2": "3"}
    )
    ids = [row["conversion_id"] for row in tables["staged_headers"]]
    covered_ids = range(min(ids), max(ids) + 1)
    tables["staged_lines"] = [
        row for row in tables["staged_lines"] if row["conversion_id"] in covered_ids
    ]
    baseline_workspace = trial(spark, write_tables(tmp_path, tables))
    expected_messages = to_multiset(
        run_reference_sql(baseline_workspace, "validate_receipts"),
        *ROW_KEY,
        "error_message"
    )
    convert(baseline_workspace, "VALIDATE", CUTOVER_SETTINGS).raise_if_stopped()
    result = collect_rows(validate_process_by_ranges(spark, str(tmp_path)))
    outcome_columns = (*ROW_KEY, "outcome", "process_status")
    assert to_multiset(result, *ROW_KEY, "validation_message") == expected_messages
    assert to_multiset(result, *outcome_columns) == to_multiset(
        run_reference_sql(baseline_workspace, "process_receipts"), *outcome_columns
    )
    assert {row["range_no"] for row in result} == {1, 2, 3}


def test_handles_crashes_duplicate_ids_stale_errors_and_out_of_range_rows(
    spark, tmp_path, monkeypatch
):
    builder = SourceDataBuilder()
    builder.new("value_map", 1, name="THREADS", code="RECEIPTS", code2="2")
    builder.staged_header(1, conversion_id=1)
    builder.staged_line(
        1,
        conversion_id=9,
        process_status="validation error",
        error_message="mended since",
    )
    builder.staged_line(2, 1, conversion_id=99, process_status="validation error")
    builder.staged_header(
        2, conversion_id=9, process_status="validated", header_interface_id=7
    )
    builder.staged_header(
        3, conversion_id=1, process_status="validated", header_interface_id=7
    )
    workspace = trial(spark, builder.write(tmp_path))
    for version, table in [(1, "staged_lines"), (4, "audit")]:
        inject_crash(
            monkeypatch,
            Workspace,
            "append",
            lambda name, *_: (workspace.state.version, name) == (version, table),
        )
        with pytest.raises(RangeFailed, match="6 to 10"):
            validate_and_load_by_ranges(workspace, CUTOVER_SETTINGS)
        workspace = Workspace(spark, workspace.folder)
        assert (
            version > 1
            or "unfinished" in convert(workspace, "PROCESS", CUTOVER_SETTINGS).message
        )
    validate_and_load_by_ranges(workspace, CUTOVER_SETTINGS)
    assert workspace.state.version == 6 and workspace.read("audit").count() == 2 * 2 * 4
    assert set(
        to_multiset(Staging.read(workspace).records("row_id", "process_status"))
    ) == {
        ("header", 1, "interfaced"),
        ("line", 1, "interfaced"),
        ("line", 2, "validation error"),
        ("header", 2, "interfaced"),
        ("header", 3, "load_error"),
    }
    assert to_multiset(
        workspace.read("header_interface"), "header_interface_id", "group_id"
    ) == {(7, 1): 1, (8, 1): 1}


def test_missing_range_setting_leaves_rows_unchanged(spark, tmp_path, caplog):
    builder = SourceDataBuilder()
    builder.staged_header(1, error_message="old")
    result_df = validate_process_by_ranges(spark, builder.write(tmp_path))
    assert (
        to_multiset(result_df) == {("header", 1, 1, None, "old", "untouched", "new"): 1}
        and "THREADS" in caplog.text
    )
