"""Extraction steps that populate staging from the legacy tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from carryover import status
from carryover.jobs.audit import WORK, Counts
from carryover.jobs.ids import (
    append_staged_rows,
    retain_staged_rows,
    get_row_id_high_water_mark,
)
from carryover.jobs.layouts import (
    BY_STATUS,
    OTHER,
    range_layout,
    partitions_for_rows,
    partitions_for_statuses,
    write_staged_rows,
    detach_staged_partitions,
)
from carryover.jobs.steps import StepSummary, run_per_range, run_step
from carryover.operators.lineage import materialize, store
from carryover.operators.ranges import IdRange
from carryover.plans import extract as plan
from carryover.plans.id_ranges import get_configured_range_count, split_conversion_ids
from carryover.plans.legacy import (
    LegacyTables,
    is_receipt,
    get_open_po_lines,
    get_unsettled_po_lines,
)
from carryover.plans.staging import (
    HEADER,
    LINE,
    SHIPMENT,
    STAGING_TABLE,
    Staging,
    run_for_record_types,
)
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.schemas import PO_LINE_KEY
from carryover.sources.workspace import Workspace


class LoadInProgressError(RuntimeError):
    """Raised when staged rows cannot be discarded because their import results are still pending."""


def _build_summary(
    run_mode: str, work_counts: tuple[int, int], header_count: int, line_count: int
) -> StepSummary:
    return StepSummary(
        [
            Counts(run_mode, WORK, *work_counts),
            Counts(run_mode, HEADER, header_count),
            Counts(run_mode, LINE, line_count),
        ]
    )


def _replace_work_rows(
    workspace: Workspace, legacy: LegacyTables, po_lines_df: DataFrame
) -> tuple[int, int]:
    """Overwrite the work and quarantine tables and return their row counts."""
    tables = ("work_rows", "quarantined_work_rows")
    for table in tables:
        workspace.keep(table)
    work_df = plan.work_rows(legacy, po_lines_df)
    return workspace.route(
        work_df, plan.has_unambiguous_distribution(), *tables, order="conversion_id"
    )


def stage_work_rows(workspace: Workspace, settings: Settings) -> tuple[int, int]:
    """Extract the receipts for the run's open PO lines and return the valid and quarantined row counts."""
    legacy = LegacyTables.read(workspace)
    return _replace_work_rows(
        workspace, legacy, get_open_po_lines(legacy.po_lines).where(settings.in_range)
    )


def stage_lines(workspace: Workspace, work_df: DataFrame) -> int:
    """Stage the latest receipts in ``work_df``, skipping those already staged, and return the number added."""

    def exclude_staged_lines(latest_df: DataFrame) -> DataFrame:
        return plan.exclude_staged(
            latest_df, workspace.read_as_stored("staged_lines"), "transaction_id"
        )

    filter_fn = exclude_staged_lines if workspace.paths("staged_lines") else None
    lines_df = plan.build_receipt_lines(
        work_df, workspace.read("legacy_masters"), filter_fn
    )
    return append_staged_rows(workspace, LINE, lines_df).count


def stage_headers(workspace: Workspace, work_df: DataFrame) -> int:
    """Stage headers from ``work_df`` for shipments that have lines but no header, and return the number added."""
    lines_df = workspace.read("staged_lines")
    if workspace.paths("staged_headers"):
        lines_df = plan.exclude_staged(
            lines_df, workspace.read_as_stored("staged_headers"), SHIPMENT
        )
    return append_staged_rows(
        workspace, HEADER, plan.build_receipt_headers(work_df, lines_df)
    ).count


def _discard_staging(workspace: Workspace, settings: Settings) -> None:
    def discard_rows(record_type: str) -> None:
        table = STAGING_TABLE[record_type]
        if not workspace.paths(table):
            return
        loaded_df = workspace.read_part(
            table, BY_STATUS, partitions_for_statuses(status.INTERFACED)
        )
        if not loaded_df.where(
            status.has_status(status.INTERFACED) & settings.in_range
        ).isEmpty():
            raise LoadInProgressError(
                "Loaded rows await the import and would be sent twice; reconcile or withdraw them first"
            )
        if settings.ids == IdRange():
            workspace.keep(table)
        else:
            retain_staged_rows(
                workspace,
                record_type,
                workspace.read_as_stored(table).where(~settings.in_range),
            )

    run_for_record_types(workspace.spark, discard_rows)


def extract_new(workspace: Workspace, settings: Settings) -> StepSummary:
    """Incrementally stage new receipts and shipments, leaving existing staged rows unchanged."""
    work_counts = stage_work_rows(workspace, settings)
    work_df = workspace.read("work_rows")
    line_count = stage_lines(workspace, work_df)
    return _build_summary(
        "EXTRACT", work_counts, stage_headers(workspace, work_df), line_count
    )


def extract(workspace: Workspace, settings: Settings) -> StepSummary:
    """Clear staging for the run's conversion id range (all ids by default) and extract it from scratch."""
    _discard_staging(workspace, settings)
    return extract_new(workspace, settings)


def reextract(workspace: Workspace, settings: Settings) -> StepSummary:
    """Replace the staged rows of shipments marked for reprocessing with current data from their PO lines.

    The id range only filters the reprocessing flags; a shipment is always replaced in full. A PO line is
    re-extracted even if its received quantity has since dropped to zero.
    """
    staging = Staging.read_as_stored(workspace)
    legacy = LegacyTables.read(workspace)
    marked_shipments = store(
        plan.get_reprocess_shipments(staging.where(settings.in_range))
    )
    if not marked_shipments.count:
        return _build_summary("RE-EXTRACT", (0, 0), 0, 0)

    def rebuild_work_rows() -> tuple[int, int]:
        affected_keys_df = (
            staging.lines.join(marked_shipments.rows, SHIPMENT, "left_semi")
            .select(*PO_LINE_KEY)
            .distinct()
        )
        receipts_df = legacy.transactions.where(is_receipt()).join(
            materialize(affected_keys_df), list(PO_LINE_KEY), "left_semi"
        )
        legacy_subset = legacy.around(receipts_df)
        return _replace_work_rows(
            workspace, legacy_subset, get_unsettled_po_lines(legacy_subset.po_lines)
        )

    def delete_marked_rows(record_type: str) -> None:
        get_row_id_high_water_mark(workspace, record_type)
        partitions = partitions_for_rows(
            staging[record_type].join(marked_shipments.rows, SHIPMENT, "left_semi")
        )
        unmarked_df = detach_staged_partitions(workspace, record_type, partitions).join(
            marked_shipments.rows, SHIPMENT, "left_anti"
        )
        write_staged_rows(workspace, record_type, unmarked_df)

    work_counts, _ = run_concurrently(
        workspace.spark,
        rebuild_work_rows,
        lambda: run_for_record_types(workspace.spark, delete_marked_rows),
    )
    work_df = workspace.read("work_rows")
    lines_result = append_staged_rows(
        workspace, LINE, plan.build_receipt_lines(work_df, legacy.masters)
    )
    headers_result = append_staged_rows(
        workspace,
        HEADER,
        plan.build_receipt_headers(work_df, workspace.read("staged_lines")),
    )
    return _build_summary(
        "RE-EXTRACT", work_counts, headers_result.count, lines_result.count
    )


def extract_by_ranges(
    workspace: Workspace, settings: Settings
) -> dict[IdRange, StepSummary]:
    """Clear staging and extract with a commit after each id range; a restart skips completed ranges.

    The legacy tables are not sorted by conversion id, so they are joined once for all ranges instead of
    being scanned once per range. That step writes the work rows partitioned by range.
    """
    range_count = get_configured_range_count(workspace.read("target_masters"))
    split = split_conversion_ids(workspace.read("converted_po_lines"), range_count)
    if not split:
        return {}
    partition_spec = range_layout(split, plan.UNAMBIGUOUS_DISTRIBUTION)

    def gather_work_rows(workspace: Workspace, settings: Settings) -> StepSummary:
        _discard_staging(workspace, settings)
        legacy = LegacyTables.read(workspace)
        work_df = plan.work_rows(legacy, get_open_po_lines(legacy.po_lines))
        paths = workspace.replace("work_rows", work_df, partition_spec.column).paths
        workspace.keep(
            "quarantined_work_rows",
            [path for path in paths if partition_spec.may_hold(path, {OTHER})],
        )
        workspace.take("work_rows", partition_spec, {OTHER})
        return StepSummary()

    def stage_range(workspace: Workspace, settings: Settings) -> StepSummary:
        work_df = workspace.read_part(
            "work_rows", partition_spec, {str(settings.ids.low)}
        ).where(settings.in_range)
        quarantined_df = workspace.read("quarantined_work_rows").where(
            settings.in_range
        )
        actions = (
            lambda: stage_lines(workspace, work_df),
            work_df.count,
            quarantined_df.count,
        )
        line_count, *work_counts = run_concurrently(workspace.spark, *actions)
        return _build_summary(
            "EXTRACT", work_counts, stage_headers(workspace, work_df), line_count
        )

    run_step(workspace, replace(settings, ids=IdRange()), gather_work_rows)
    return run_per_range(workspace, settings, stage_range, split)
