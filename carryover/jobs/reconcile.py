"""Steps that reconcile staging with the results of the target's import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.audit import Counts
from carryover.jobs.interface import read_interface_rows, rewrite_pending
from carryover.jobs.layouts import (
    partitions_for_statuses,
    write_staged_rows,
    status_partition_sql,
    detach_staged_partitions,
)
from carryover.jobs.steps import StepSummary
from carryover.operators.frames import union_all
from carryover.operators.lineage import materialize, store
from carryover.plans import reconcile as plan
from carryover.plans.load import INTERFACES
from carryover.plans.staging import Staging, run_for_record_types
from carryover.settings import Settings
from carryover.sources.workspace import Workspace


def reconcile(workspace: Workspace, settings: Settings) -> StepSummary:
    """Mark staged rows rejected by the import as failed and the remaining loaded rows as successful.

    The import runs externally, so its ``interface_rows`` and ``import_errors`` are read from the source
    directory. It runs per import group, not per conversion id, so this step ignores the id range. Interface
    rows are archived to history tables so that later import groups cannot reprocess them.
    """
    sources = workspace.sources
    workspace.keep("interface_rows", sources.paths("interface_rows"))
    for table in (interface.table for interface in INTERFACES):
        workspace.keep(
            f"{table}_history",
            workspace.paths(f"{table}_history") + workspace.paths(table),
        )
        workspace.keep(table)
    errors = plan.get_applicable_errors(
        sources.read("import_errors"), sources.read("interface_rows")
    )
    return _write_back_to_staging(workspace, errors)


def take_verdicts(workspace: Workspace, settings: Settings) -> StepSummary:
    """Record a result for each pending interface row, for an import that reports ``import_refusals`` by legacy id."""
    staging = Staging.read(workspace)
    rejections = workspace.read("import_refusals")
    workspace.replace(
        "import_answers",
        plan.build_import_results(read_interface_rows(workspace), staging, rejections),
    )
    import_results = workspace.read("import_answers")
    rejected = materialize(
        import_results.where("verdict = 'ERROR'")
        .select(*plan.ROW_KEY, "verdict")
        .distinct()
    )
    rewrite_pending(workspace, lambda df: plan.apply_interface_results(df, rejected))
    return StepSummary()


def reconcile_verdicts(workspace: Workspace, settings: Settings) -> StepSummary:
    """Reconcile staging using the results of ``take_verdicts``, which supersede earlier errors for the same rows."""
    import_results = workspace.read("import_answers")
    unmatched_rows = read_interface_rows(workspace).join(
        import_results, list(plan.ROW_KEY), "left_anti"
    )
    previous_errors = plan.get_applicable_errors(
        workspace.read("import_errors"), unmatched_rows
    )
    return _write_back_to_staging(
        workspace,
        union_all([import_results.where("verdict = 'ERROR'"), previous_errors]),
    )


def _write_back_to_staging(workspace: Workspace, errors: DataFrame) -> StepSummary:
    staging = Staging.read_as_stored(workspace)
    if workspace.paths("import_baseline"):
        staging = plan.revert_streamed_errors(
            staging, workspace.read("import_baseline")
        )
        workspace.keep("import_baseline")
    old_partition = F.expr(status_partition_sql("old_status"))
    failures = store(
        plan.propagate_import_failures(staging, plan.aggregate_error_messages(errors)),
        folders=F.collect_set(old_partition),
    )
    partitions = partitions_for_statuses(status.INTERFACED).union(
        failures.metrics["folders"]
    )

    def write_back(record_type: str) -> Counts:
        finalized = plan.finalize_import_status(
            detach_staged_partitions(workspace, record_type, partitions),
            failures.rows,
            record_type,
        )
        write_result = write_staged_rows(
            workspace,
            record_type,
            finalized,
            ok=F.count_if("imported"),
            failed=F.count_if("refused"),
        )
        return Counts("IMPORT", record_type, **write_result.metrics)

    return StepSummary(run_for_record_types(workspace.spark, write_back))
