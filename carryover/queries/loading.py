"""Queries that load the interface tables and reconcile import results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover import status
from carryover.jobs import process, upkeep
from carryover.jobs.interface import read_interface_rows
from carryover.jobs.reconcile import reconcile
from carryover.jobs.steps import run_step
from carryover.plans.import_groups import PendingHeaderStats
from carryover.plans.load import HEADER_INTERFACE, TRANSACTION_INTERFACE, InterfaceSpec
from carryover.plans.staging import SHIPMENT, Staging
from carryover.plans.validate import STATUS_COLUMNS
from carryover.queries.common import CUTOVER_SETTINGS, read, read_staging, trial
from carryover.reports import imports
from carryover.settings import Settings
from carryover.sources.workspace import open_tables

TRIAL_GROUP_SIZE = 100


def _run_trial_load(
    spark: SparkSession, folder: str, settings: Settings, interface: InterfaceSpec
) -> DataFrame:
    workspace = trial(spark, folder)
    with workspace.transaction():
        process.load_interface(workspace, settings, interface)
    return workspace.read(interface.table).drop("last_update_date", "last_updated_by")


def process_receipts(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Load validated rows into both interface tables; return each staged row with its load outcome."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, process.load)
    staged = Staging.read(workspace).records("row_id", SHIPMENT, *STATUS_COLUMNS)
    return staged.join(
        workspace.read("load_log"), ["record_type", "row_id"], "left"
    ).selectExpr(
        "record_type",
        "row_id",
        SHIPMENT,
        "coalesce(outcome, 'untouched') AS outcome",
        *STATUS_COLUMNS,
    )


def load_header_interface(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Load validated headers into the header interface with row-level rejection; return the written rows."""
    return _run_trial_load(spark, folder, settings, HEADER_INTERFACE).drop(
        "operating_unit"
    )


def load_transaction_interface(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Load validated lines into the transaction interface with row-level rejection; return the written rows."""
    return _run_trial_load(spark, folder, settings, TRANSACTION_INTERFACE).drop(
        "creation_date"
    )


def load_rejects(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """List the validated rows that the interface tables would reject, with their constraint violations."""
    load_preview = process.preview_load(trial(spark, folder), settings)
    return load_preview.records("row_id", "reason").dropna(subset="reason")


def assign_import_groups(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Assign pending interface rows to import groups, and preview the grouping at the smaller ``TRIAL_GROUP_SIZE``."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, process.assign_groups)
    header_stats = PendingHeaderStats.measure(workspace.read("staged_headers"))
    return (
        workspace.read("interface_rows")
        .where(status.has_import_status("PENDING"))
        .select(
            "record_type",
            "interface_id",
            "header_interface_id",
            header_stats.group_number(settings.import_group_size).alias("group_no"),
            header_stats.group_number(TRIAL_GROUP_SIZE).alias("trial_group_no"),
            "group_id",
        )
    )


def withdraw_pending_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back each header with its lines if their import has not started; return one row per pending interface row."""
    return upkeep.withdraw_pending_load(trial(spark, folder))


def reconcile_import(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Write import errors back to staging and mark the rest successful; return each staged row's status."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, reconcile)
    return Staging.read(workspace).records(
        "row_id", SHIPMENT, "process_status", "error_message"
    )


def interface_staging_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the interface tables and staging, e.g. after an interrupted load or a purge."""
    return imports.find_staging_mismatches(
        read_staging(spark, folder), read_interface_rows(open_tables(spark, folder))
    )


def import_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each import group: size, failures, unexplained failures and the column with the most errors."""
    return imports.summarize_import_groups(
        read_interface_rows(open_tables(spark, folder)),
        *read(spark, folder, "import_errors"),
    )
