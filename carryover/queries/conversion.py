"""End-to-end conversion runs, run context and audit reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.audit import get_run_entries, write_summary
from carryover.jobs.by_ranges import validate_and_load_by_ranges
from carryover.jobs.conversion import convert, resume_and_retry
from carryover.jobs.rehearsal import rehearse
from carryover.jobs.steps import log_issues, run_step
from carryover.operators.groups import hint_sort_merge
from carryover.plans.id_ranges import InvalidSettingError
from carryover.plans.staging import SHIPMENT, Staging
from carryover.plans.target import resolve_context
from carryover.queries.common import (
    CUTOVER_SETTINGS,
    read_target,
    trial,
    with_old_row_ids,
)
from carryover.settings import Settings
from carryover.sources.workspace import Workspace

log = logging.getLogger(__name__)

_ROW_KEY = ["record_type", "row_id"]


def _read_row_statuses(
    workspace: Workspace, status_alias: str, message_alias: str
) -> DataFrame:
    """Read each staged row's status and error message under the given aliases, with a sort-merge join hint."""
    rows = Staging.read(workspace).records("row_id", "process_status", "error_message")
    return hint_sort_merge(rows.toDF(*_ROW_KEY, status_alias, message_alias))


def run_conversion(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Extract, validate and load from scratch; return each staged row with its final status."""
    workspace = Workspace.scratch(spark, folder)
    convert(workspace, "ALL", settings).raise_if_stopped()
    rows = Staging.read(workspace).records(
        SHIPMENT,
        "conversion_id",
        "transaction_id",
        "receipt_quantity",
        "vendor_id_r12",
        "po_distribution_id_r12",
        "process_status",
        "error_message",
    )
    message = F.when(
        status.has_exact_status(status.VALIDATION_ERROR), F.col("error_message")
    )
    return rows.withColumn("validation_message", message).drop("error_message")


def resume_conversion(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Reprocess marked shipments, add new receipts, revalidate and load; return the final staged rows."""
    workspace = trial(spark, folder)
    convert(workspace, "RESUME", settings).raise_if_stopped()
    return with_old_row_ids(workspace).records(
        "old_row_id", SHIPMENT, "transaction_id", "process_status"
    )


def reconcile_after_resume(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Load, reconcile import results and retry rejected rows; return each staged row's status after each step."""
    workspace = trial(spark, folder)
    steps = resume_and_retry(workspace, settings)
    load_statuses = _read_row_statuses(
        workspace.as_of(steps["first/load"].version), "loaded_status", "load_message"
    )
    import_statuses = _read_row_statuses(
        workspace.as_of(steps["first/reconcile_verdicts"].version),
        "import_status",
        "message",
    )
    rows = with_old_row_ids(workspace).records(
        "row_id", "old_row_id", SHIPMENT, "transaction_id", "process_status"
    )
    was_rejected = f"loaded_status = '{status.INTERFACED}' AND import_status = '{status.IMPORT_ERROR}'"
    return (
        rows.join(load_statuses, _ROW_KEY)
        .join(import_statuses, _ROW_KEY)
        .selectExpr(
            "record_type",
            "old_row_id",
            SHIPMENT,
            "transaction_id",
            "loaded_status",
            "import_status",
            f"if({was_rejected}, message, NULL) AS import_message",
            "process_status",
        )
    )


def validate_process_by_ranges(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Validate and then load, committing per conversion id range; return the outcome of each staged row."""
    workspace = trial(spark, folder)
    try:
        run = validate_and_load_by_ranges(workspace, settings)
    except InvalidSettingError as error:
        log.error("No ranges validated: %s", error)
        run = None
    pre_load_snapshot = workspace.as_of(run.summaries[0].version) if run else workspace
    validation_statuses = _read_row_statuses(
        pre_load_snapshot, "status", "validation_message"
    )
    rows = Staging.read(workspace).records(
        "row_id", SHIPMENT, "conversion_id", "process_status"
    )
    return (
        rows.join(validation_statuses, _ROW_KEY)
        .join(workspace.read("load_log"), _ROW_KEY, "left")
        .select(
            *_ROW_KEY,
            SHIPMENT,
            (run.split.part_of("conversion_id") if run else F.lit(None))
            .cast("int")
            .alias("range_no"),
            "validation_message",
            F.expr("coalesce(outcome, 'untouched') AS outcome"),
            "process_status",
        )
    )


def run_audit_report(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Report passed and failed row counts per stage for the current tables, as a fixed-width summary."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, rehearse)
    write_summary(workspace, settings)
    return get_run_entries(workspace, settings).select(
        "entry_no",
        "run_mode",
        "record_type",
        "outcome",
        "record_count",
        "description",
        "summary_line",
    )


def run_context(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Resolve the ids and open periods that every run depends on, and log any missing configuration."""
    target = read_target(spark, folder, settings)
    log_issues(target.context.warnings, target.context.errors)
    return resolve_context(target.masters, settings)
