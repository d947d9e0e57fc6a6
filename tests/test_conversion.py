"""End-to-end conversion tests. Each step is compared with its reference SQL, run on the previous step's output."""

from collections import Counter

import pytest

from carryover.cli import main
from carryover.jobs.conversion import RunStatus, convert
from carryover.plans.staging import Staging
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.conversion import resume_conversion, run_conversion
from carryover.queries.staging_checks import status_transitions
from carryover.reports.staging_health import count_status_transitions
from carryover.sources.export import write_export
from carryover.sources.tables import Tables
from carryover.sources.workspace import Workspace
from tests.support import (
    to_multiset,
    read_table,
    collect_rows,
    run_reference_sql,
    write_table,
)
from tests.world import NOW, SourceDataBuilder

IDENTITY_COLUMNS = (
    "shipment_header_id",
    "conversion_id",
    "transaction_id",
    "receipt_quantity",
)
VALIDATION_RESULT_COLUMNS = (
    "row_id",
    "process_status",
    "process_stage",
    "error_message",
)


def read_staged_rows(workspace, *columns):
    return to_multiset(Staging.read(workspace).records(*columns))


def assert_run_matches_reference(workspace, mode, query, columns, existing_rows=None):
    expected = to_multiset(run_reference_sql(workspace, query), "record_type", *columns)
    convert(workspace, mode, CUTOVER_SETTINGS).raise_if_stopped()
    assert read_staged_rows(workspace, *columns) == expected + (
        existing_rows or Counter()
    )


def test_steps_make_only_allowed_status_transitions(spark, tiny):
    transitions = collect_rows(status_transitions(spark, tiny))
    assert {transition["step"] for transition in transitions} == {
        "reconcile",
        "validate",
        "load",
    }
    assert all(transition["allowed"] for transition in transitions)


def test_status_transitions_are_counted_per_step(spark, tmp_path):
    builder = SourceDataBuilder()
    for row_id, status in enumerate(["interfaced", "new", "new", "load_error"], 1):
        builder.staged_header(row_id, process_status=status)
    builder.staged_line(9)
    assert set(to_multiset(status_transitions(spark, builder.write(tmp_path)))) == {
        ("reconcile", "header", "interfaced", "success", 1, True),
        ("validate", "header", "new", "validated", 2, True),
        ("validate", "line", "new", "validation error", 1, True),
        ("load", "header", "validated", "interfaced", 2, True),
    }


def test_transition_that_skips_a_stage_is_not_allowed(spark):
    def create_staging(status):
        df = spark.range(1).selectExpr("id AS row_id", f"'{status}' AS process_status")
        return Staging(df, df.limit(0))

    assert to_multiset(
        count_status_transitions(create_staging("NEW"), create_staging("success"))
    ) == {("header", "new", "success", 1, False): 1}


@pytest.fixture
def one_receipt():
    builder = SourceDataBuilder()
    builder.receipt(1)
    return builder


def test_cli_conversion_succeeds_end_to_end(spark, tmp_path, capsys, one_receipt):
    sources = one_receipt.write(tmp_path / "sources")
    workspace = str(tmp_path / "workspace")
    options = ["--workspace", workspace, "--run-time", NOW.isoformat()]
    assert main(["run", "all", "--sources", sources, *options]) == 0
    assert (
        f"{'Receipt lines loaded into the interface':50}{1:10}\n"
        in capsys.readouterr().out
    )
    # Simulate the external import, which writes its status to the source tables.
    imported_row = {
        "interface_id": 1,
        "header_interface_id": 1,
        "group_id": 1,
        "processing_status_code": "SUCCESS",
    }
    write_table(
        f"{sources}/interface_rows.parquet",
        "interface_rows",
        [imported_row | {"record_type": "line"}],
    )
    assert main(["run", "reconcile", *options]) == 0
    assert (
        main(
            [
                "query",
                "conversion_progress",
                workspace,
                "--output",
                str(tmp_path / "progress"),
            ]
        )
        == 0
    )
    assert ("status", "success", 1) in to_multiset(
        spark.read.parquet(str(tmp_path / "progress")), "grain", "status", "line_count"
    )


def test_conversion_succeeds_on_empty_input(spark, tmp_path):
    workspace = Workspace.scratch(spark, SourceDataBuilder().write(tmp_path))
    assert [
        convert(workspace, mode, CUTOVER_SETTINGS).status
        for mode in ("ALL", "RECONCILE")
    ] == [RunStatus.SUCCESS] * 2
    assert to_multiset(workspace.read("audit"), "record_count") == {(0,): 18}


def test_landed_export_overrides_source_table(spark, tmp_path, one_receipt):
    export_df = Tables(spark, one_receipt.write(tmp_path / "legacy")).read(
        "legacy_transactions"
    )
    write_export(export_df, str(tmp_path / "export"))
    one_receipt.tables["legacy_transactions"] = []
    options = [
        "--workspace",
        str(tmp_path / "workspace"),
        "--sources",
        one_receipt.write(tmp_path / "sources"),
    ]
    assert main(["land", str(tmp_path / "export"), *options]) == 0
    assert main(["run", "extract", "--run-time", NOW.isoformat(), *options]) == 0
    assert Workspace(spark, tmp_path / "workspace").read("staged_lines").count() == 1


def test_unresolved_operating_unit_reports_error_without_aborting(
    spark, tmp_path, one_receipt
):
    one_receipt.change("operating_unit", name="Another Unit")
    one_receipt.staged_header(1)
    result = convert(
        trial(spark, one_receipt.write(tmp_path)), "VALIDATE", CUTOVER_SETTINGS
    )
    assert (result.status, result.failure) == (RunStatus.ERROR, None)
    assert "operating unit" in result.message


def test_reports_warning_for_failed_rows_and_error_for_unknown_mode(
    spark, tmp_path, one_receipt
):
    one_receipt.staged_header(1, process_status="validated")
    workspace = trial(spark, one_receipt.write(tmp_path))
    result = convert(workspace, "PROCESS", CUTOVER_SETTINGS)
    assert (result.status, result.message) == (
        RunStatus.WARNING,
        "PROCESS failed 1 header rows",
    )
    assert convert(workspace, "GUESS", CUTOVER_SETTINGS).status == RunStatus.ERROR
