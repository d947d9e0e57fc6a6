"""The staging validation step, plus standalone versions of its stages for testing master data fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.audit import Counts
from carryover.jobs.ids import get_interface_id_high_water_marks, record_high_water_mark
from carryover.jobs.layouts import (
    partitions_for_statuses,
    write_staged_rows,
    detach_staged_partitions,
)
from carryover.jobs.steps import StepSummary
from carryover.operators.lineage import materialize
from carryover.operators.ordered import assign_sequential_ids
from carryover.plans import validate as plan
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    SHIPMENT,
    STAGING_TABLE,
    Staging,
    run_for_record_types,
)
from carryover.plans.target import Target
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.workspace import Workspace


def _is_selected(settings: Settings) -> Column:
    return status.is_pending() & settings.in_range


def validation_counts() -> dict[str, Column]:
    """Return the aggregate expressions that count passed and failed rows for the audit table."""
    return {
        "ok": F.count_if(status.has_exact_status(status.VALIDATED)),
        "failed": F.count_if(status.has_exact_status(status.VALIDATION_ERROR)),
    }


def validate(workspace: Workspace, settings: Settings) -> StepSummary:
    """Validate the run's pending rows, assign target values and new interface ids, and write back to staging."""
    target = Target(workspace, settings)
    context, last_ids = run_concurrently(
        workspace.spark,
        lambda: target.context,
        lambda: get_interface_id_high_water_marks(workspace),
    )
    detached_rows = Staging.of(
        lambda record_type: detach_staged_partitions(
            workspace,
            record_type,
            partitions_for_statuses(*status.PENDING, status.VALIDATED),
        )
    )
    remaining_headers = workspace.read_as_stored(STAGING_TABLE[HEADER])
    validated = plan.validate_staging(
        detached_rows, remaining_headers, _is_selected(settings), target, last_ids
    )

    def write_back(record_type: str) -> Counts:
        metric_exprs = {
            "greatest_id": F.max(INTERFACE_ID[record_type]),
            **validation_counts(),
        }
        metrics = write_staged_rows(
            workspace, record_type, validated[record_type], **metric_exprs
        ).metrics
        record_high_water_mark(
            workspace, INTERFACE_ID[record_type], metrics["greatest_id"]
        )
        return Counts("VALIDATE", record_type, metrics["ok"], metrics["failed"])

    return StepSummary(
        run_for_record_types(workspace.spark, write_back),
        context.warnings,
        context.errors,
    )


def _update_selected(
    workspace: Workspace, record_type: str, is_selected: Column, updated: DataFrame
) -> DataFrame:
    """Replace the selected rows of a staging table with ``updated`` and return those rows as written."""
    table = STAGING_TABLE[record_type]
    unselected_rows = workspace.read_as_stored(table).where(~is_selected)
    workspace.keep(table)
    write_result, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.append(
            table, updated, greatest_id=F.max(INTERFACE_ID[record_type])
        ),
        lambda: workspace.append(table, unselected_rows),
    )
    record_high_water_mark(
        workspace, INTERFACE_ID[record_type], write_result.metrics["greatest_id"]
    )
    return workspace.read(table, write_result.paths)


def validate_staged_headers(workspace: Workspace, target: Target) -> DataFrame:
    """Run only the header rules, save the results, and return the checked headers."""
    is_selected = _is_selected(target.settings)
    checked = plan.check_headers(
        workspace.read("staged_headers").where(is_selected), target
    )
    return _update_selected(workspace, HEADER, is_selected, checked)


def validate_staged_lines(workspace: Workspace, target: Target) -> DataFrame:
    """Run the header and line rules without propagating failures, save the results, and return the checked lines."""
    is_selected = _is_selected(target.settings)
    lines = workspace.read("staged_lines").where(is_selected)
    results, _ = run_concurrently(
        workspace.spark,
        lambda: materialize(
            plan.check_lines_alone(lines, target).selectExpr(
                *plan.ROW_COLUMNS, *plan.LINE_RESULT_COLUMNS
            )
        ),
        lambda: validate_staged_headers(workspace, target),
    )
    shipment_summary = plan.summarize_shipments(
        Staging(workspace.read("staged_headers"), results)
    )
    results = plan.validate_parent_header(
        results.join(shipment_summary, SHIPMENT)
    ).selectExpr("row_id", *plan.LINE_RESULT_COLUMNS)
    merged = plan.merge_results(
        workspace.read_as_stored("staged_lines").where(is_selected), results
    )
    return _update_selected(workspace, LINE, is_selected, merged)


def assign_interface_ids(workspace: Workspace, settings: Settings) -> Staging:
    """Assign new interface ids to the run's pending rows without validating them, and return those rows."""
    is_selected = _is_selected(settings)
    staging = Staging.read_as_stored(workspace)
    selected = staging.where(is_selected)
    last_ids = get_interface_id_high_water_marks(workspace)
    headers = assign_sequential_ids(
        selected.headers, "row_id", INTERFACE_ID[HEADER], last_ids[HEADER] + 1
    )
    lines = assign_sequential_ids(
        selected.lines, "row_id", INTERFACE_ID[LINE], last_ids[LINE] + 1
    )
    all_headers = headers.unionByName(staging.headers.where(~is_selected))
    lines = lines.join(
        plan.summarize_shipments(Staging(all_headers, lines.limit(0))), SHIPMENT, "left"
    )
    updated = Staging(
        headers, lines.withColumn("header_interface_id", plan.inherited_header_id())
    )
    return Staging(
        *run_for_record_types(
            workspace.spark,
            lambda record_type: _update_selected(
                workspace, record_type, is_selected, updated[record_type]
            ),
        )
    )
