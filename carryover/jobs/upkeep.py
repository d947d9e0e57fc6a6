"""Maintenance jobs run manually between conversion stages. Each commits once and returns a report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.extract import stage_work_rows
from carryover.jobs.ids import (
    append_staged_rows,
    retain_staged_rows,
    get_row_id_high_water_mark,
)
from carryover.jobs.interface import read_interface_rows, rewrite_pending
from carryover.jobs.layouts import (
    partitions_for_rows,
    partitions_for_statuses,
    write_staged_rows,
    detach_staged_partitions,
)
from carryover.operators.lineage import materialize
from carryover.plans import upkeep as plan
from carryover.plans.crosswalk import build_master_crosswalk
from carryover.plans.extract import build_receipt_lines
from carryover.plans.reconcile import ROW_KEY
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    SHIPMENT,
    Staging,
    run_for_record_types,
    update_where,
)
from carryover.plans.target import Target
from carryover.reports.tracing import trace_receipts
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.workspace import Workspace


def refresh_lines(workspace: Workspace, settings: Settings) -> DataFrame:
    """Merge a new extract into line staging, skipping loaded PO lines, and return the action for each PO line."""
    with workspace.transaction():
        stage_work_rows(workspace, settings)
        staged = workspace.read_as_stored("staged_lines")
        in_range_lines = staged.where(settings.in_range)
        out_of_range_lines = staged.where(~settings.in_range)
        work_rows = workspace.read("work_rows")
        masters = workspace.read("legacy_masters")
        actions = materialize(
            plan.plan_refresh_actions(
                in_range_lines, build_receipt_lines(work_rows, masters)
            )
        )
        retain_staged_rows(
            workspace,
            LINE,
            out_of_range_lines.unionByName(
                plan.get_retained_lines(in_range_lines, actions)
            ),
        )
        upserts = build_receipt_lines(
            work_rows,
            masters,
            lambda keys: plan.filter_lines_by_action(
                keys, actions, "insert", "replace"
            ),
        )
        append_staged_rows(workspace, LINE, upserts)
    return actions


def mark_stuck_shipments(workspace: Workspace) -> DataFrame:
    """Mark shipments with load errors for re-extraction and return their rows with the old and new status."""
    staging = Staging.read_as_stored(workspace)
    with_marks = partial(
        plan.with_marks, stuck=materialize(plan.find_load_error_shipments(staging))
    )

    def mark_for_reextraction(record_type: str) -> None:
        affected_rows = with_marks(staging[record_type]).where("action = 'marked'")
        partitions = partitions_for_rows(
            affected_rows.selectExpr("old_status AS process_status")
        )
        write_staged_rows(
            workspace,
            record_type,
            with_marks(detach_staged_partitions(workspace, record_type, partitions)),
        )

    with workspace.transaction():
        run_for_record_types(workspace.spark, mark_for_reextraction)
    marked = staging.map(with_marks).records(
        "row_id", SHIPMENT, "action", "old_status", "process_status"
    )
    return marked.dropna(subset="action")


def merge_split_headers(workspace: Workspace) -> DataFrame:
    """Deduplicate headers for shipments whose headers all match, and return the action for each such header."""
    merges = materialize(plan.plan_header_merges(Staging.read(workspace)))
    with workspace.transaction():
        get_row_id_high_water_mark(workspace, HEADER)
        detached_rows = detach_staged_partitions(
            workspace,
            HEADER,
            partitions_for_statuses(status.NEW, status.VALIDATION_ERROR),
        )
        write_staged_rows(
            workspace,
            HEADER,
            detached_rows.join(
                merges.where("action = 'removed'"), "row_id", "left_anti"
            ),
        )
    return merges


def withdraw_pending_load(workspace: Workspace) -> DataFrame:
    """Remove interface rows that the import has not started and reset their staged rows to validated.

    Return the action for each pending row.
    """
    actions = materialize(
        plan.plan_withdrawals(
            read_interface_rows(workspace), Staging.read_as_stored(workspace)
        )
    )
    withdrawn = actions.where("action = 'withdrawn'")

    def reset_to_validated(record_type: str) -> None:
        join_key = INTERFACE_ID[record_type]
        withdrawn_ids = withdrawn.where(F.col("record_type") == record_type).selectExpr(
            f"interface_id AS {join_key}", "action"
        )
        staged = detach_staged_partitions(
            workspace, record_type, partitions_for_statuses(status.INTERFACED)
        ).join(withdrawn_ids, join_key, "left")
        should_reset = F.isnotnull("action") & status.has_status(status.INTERFACED)
        updates = {
            "process_status": status.VALIDATED,
            "process_stage": status.VALIDATION_STAGE,
        }
        write_staged_rows(
            workspace, record_type, update_where(staged, should_reset, **updates)
        )

    with workspace.transaction():
        run_concurrently(
            workspace.spark,
            lambda: rewrite_pending(
                workspace, lambda df: df.join(withdrawn, list(ROW_KEY), "left_anti")
            ),
            lambda: run_for_record_types(workspace.spark, reset_to_validated),
        )
    return actions


def rebuild_receipt_trace(workspace: Workspace) -> DataFrame:
    """Rebuild and return the audit cross-reference from legacy receipts to the target."""
    transactions, lines, target_receipts = map(
        workspace.read, ("legacy_transactions", "staged_lines", "target_receipts")
    )
    with workspace.transaction():
        workspace.replace(
            "receipt_trace",
            trace_receipts(
                transactions, lines, read_interface_rows(workspace), target_receipts
            ),
        )
    return workspace.read("receipt_trace")


def rebuild_crosswalk(workspace: Workspace, settings: Settings) -> DataFrame:
    """Rebuild and return the crosswalk from legacy master ids to target ids."""
    masters = workspace.read("legacy_masters")
    transactions = workspace.read("legacy_transactions")
    with workspace.transaction():
        workspace.replace(
            "master_crosswalk",
            build_master_crosswalk(masters, transactions, Target(workspace, settings)),
        )
    return workspace.read("master_crosswalk")
