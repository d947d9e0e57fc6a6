"""Steps that load validated rows into the target's interface tables for import."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.audit import Counts
from carryover.jobs.ids import get_group_id_high_water_mark, record_high_water_mark
from carryover.jobs.interface import read_interface_rows, rewrite_pending
from carryover.jobs.layouts import (
    BY_OUTCOME,
    BY_STATUS,
    partitions_for_statuses,
    detach_staged_partitions,
)
from carryover.jobs.steps import StepSummary
from carryover.plans.import_groups import (
    PendingHeaderStats,
    summarize_groups,
    with_group_ids,
)
from carryover.plans.load import (
    INTERFACES,
    PRESENT,
    REJECTED,
    InterfaceSpec,
    apply_load_results,
    classify_load_candidates,
)
from carryover.plans.staging import STAGING_TABLE, Staging
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.tables import empty_strings_to_null
from carryover.sources.workspace import PartitionSpec, Workspace, WriteResult

# Set during per-range validation: lines with higher interface ids have not had shipment-level validation yet.
UNSETTLED_WATERMARK = "unsettled_lines_after"


def _is_candidate(settings: Settings) -> Column:
    return status.has_status(status.VALIDATED) & settings.in_range


def _compute_load_outcomes(
    workspace: Workspace, settings: Settings, interface: InterfaceSpec
) -> DataFrame:
    staged = workspace.read_part(
        STAGING_TABLE[interface.record_type],
        BY_STATUS,
        partitions_for_statuses(status.VALIDATED),
    )
    loaded_ids = read_interface_rows(workspace).where(
        F.col("record_type") == interface.record_type
    )
    return classify_load_candidates(
        staged.where(_is_candidate(settings)), loaded_ids, interface
    )


def preview_load(workspace: Workspace, settings: Settings) -> Staging:
    """Return the load ``outcome`` and ``reason`` for each validated header and line, without loading them."""
    return Staging(
        *[
            _compute_load_outcomes(workspace, settings, interface)
            for interface in INTERFACES
        ]
    )


def log_load_outcomes(
    workspace: Workspace, settings: Settings, interface: InterfaceSpec
) -> WriteResult:
    """Classify the run's validated rows of one record type and append to the load log, partitioned by outcome."""
    metadata_columns = {
        "run_id": F.lit(settings.run_id),
        "record_type": F.lit(interface.record_type),
    }
    outcomes = _compute_load_outcomes(workspace, settings, interface).withColumns(
        metadata_columns
    )
    return workspace.append("load_log", outcomes, BY_OUTCOME.column)


def apply_load_outcomes(
    workspace: Workspace,
    settings: Settings,
    interface: InterfaceSpec,
    detached_rows: DataFrame,
    read_outcomes: Callable[..., DataFrame],
    partition_spec: PartitionSpec,
) -> Counts:
    """Load the run's candidates in ``detached_rows``, save the rejects, and write all rows back to staging.

    ``read_outcomes`` returns the load log entries with the given outcomes. Normally few rows are rejected or
    already present, so joining against only those avoids shuffling the wide staging rows.
    """
    is_candidate = _is_candidate(settings)
    rejects = read_outcomes(REJECTED)
    candidates = empty_strings_to_null(detached_rows.where(is_candidate))
    accepted = candidates.join(read_outcomes(PRESENT, REJECTED), "row_id", "left_anti")
    updated = apply_load_results(detached_rows, is_candidate, rejects)
    is_rejected = F.isnotnull("reason")
    counts = {
        "ok": F.count_if(F.col("candidate") & ~is_rejected),
        "failed": F.count_if(is_rejected),
    }
    write_result, *_ = run_concurrently(
        workspace.spark,
        partial(
            workspace.append,
            STAGING_TABLE[interface.record_type],
            updated,
            partition_spec.column,
            **counts,
        ),
        partial(
            workspace.append, interface.table, interface.rows_for(accepted, settings)
        ),
        partial(workspace.append, interface.rejects_table, updated.where(is_rejected)),
    )
    return Counts("PROCESS", interface.record_type, **write_result.metrics)


def load_interface(
    workspace: Workspace, settings: Settings, interface: InterfaceSpec
) -> Counts:
    """Load the run's validated rows of one record type, save the rejects, and update the staging statuses."""
    log_result = log_load_outcomes(workspace, settings, interface)
    if not log_result.count:
        return Counts("PROCESS", interface.record_type, 0)

    def read_outcomes(*outcomes: str) -> DataFrame:
        return workspace.read(
            "load_log",
            [path for path in log_result.paths if BY_OUTCOME.may_hold(path, outcomes)],
        )

    detached_rows = detach_staged_partitions(
        workspace, interface.record_type, partitions_for_statuses(status.VALIDATED)
    )
    return apply_load_outcomes(
        workspace, settings, interface, detached_rows, read_outcomes, BY_STATUS
    )


def load(workspace: Workspace, settings: Settings) -> StepSummary:
    """Load headers and lines. Rows are rejected individually, and rows that are already loaded are skipped."""
    if UNSETTLED_WATERMARK in workspace.state.marks:
        raise RuntimeError(
            "A validation by ranges is unfinished; loading now could send parts of shipments"
        )
    load_tasks = [
        partial(load_interface, workspace, settings, interface)
        for interface in INTERFACES
    ]
    return StepSummary(run_concurrently(workspace.spark, *load_tasks))


def assign_groups(workspace: Workspace, settings: Settings) -> StepSummary:
    """Assign pending interface rows to new import groups and write a summary of them to ``import_groups``."""
    header_stats, last_id = run_concurrently(
        workspace.spark,
        lambda: PendingHeaderStats.measure(workspace.read("staged_headers")),
        lambda: get_group_id_high_water_mark(workspace),
    )
    group_number = header_stats.group_number(settings.import_group_size)
    grouped = with_group_ids(
        read_interface_rows(workspace).where(group_number.isNotNull()),
        group_number,
        last_id,
    )
    write_result, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.replace(
            "import_groups", summarize_groups(grouped), last=F.max("group_id")
        ),
        lambda: rewrite_pending(
            workspace, lambda df: with_group_ids(df, group_number, last_id)
        ),
    )
    record_high_water_mark(workspace, "group_id", write_result.metrics["last"])
    return StepSummary()
