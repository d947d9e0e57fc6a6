"""Streaming queries that process all available input and then return their output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover import status
from carryover.plans.lookups import HEADER_RULES
from carryover.plans.staging import SHIPMENT, Staging
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.settings import Settings
from carryover.sources.schemas import PO_LINE_KEY
from carryover.sources.workspace import Workspace
from carryover.streaming import imports, receiving


def stream_extract_lines(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Upsert incoming transactions into the staged lines, keeping the latest receipt for each PO line."""
    workspace = Workspace.scratch(spark, folder)
    receiving.extract_lines(workspace, settings).awaitTermination()
    lines = workspace.read("staged_lines").select(
        *PO_LINE_KEY,
        "transaction_id",
        SHIPMENT,
        "shipment_line_id",
        "transaction_date",
        "vendor_num",
        "employee_name",
        "location_code",
        "receipt_quantity",
        "uom",
    )
    return lines.distinct()


def stream_validate_headers(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Validate incoming headers, route them to the passed or failed table, and return the union of both."""
    workspace = Workspace.scratch(spark, folder)
    receiving.validate_headers(workspace, settings).awaitTermination()
    headers = workspace.read("passed_headers").union(workspace.read("failed_headers"))
    target_id_columns = [name for rule in HEADER_RULES for name in rule.fills]
    return headers.select(
        "row_id", SHIPMENT, "process_status", "error_message", *target_id_columns
    )


def stream_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily control totals per vendor, handling duplicate and late-arriving transactions."""
    workspace = Workspace.scratch(spark, folder)
    receiving.daily_receipts(workspace).awaitTermination()
    return workspace.read("daily_receipts")


def stream_reconcile_import(spark: SparkSession, folder: str) -> DataFrame:
    """Apply import errors to the staged rows while the import is running, and return the failed rows."""
    workspace = trial(spark, folder)
    imports.reconcile_errors(workspace).awaitTermination()
    failed = Staging.read(workspace).where(status.has_status(status.IMPORT_ERROR))
    return failed.records("row_id", SHIPMENT, "error_message")


def stream_import_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count import errors per failing column over the last hour, so a bad import can be stopped early."""
    workspace = Workspace.scratch(spark, folder)
    imports.error_rates(workspace).awaitTermination()
    return workspace.read("import_error_rates")


def stream_import_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Join the interface row and import error streams and report the latency of each error."""
    workspace = Workspace.scratch(spark, folder)
    imports.feedback(workspace).awaitTermination()
    return workspace.read("import_feedback")
