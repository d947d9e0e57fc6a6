"""Control totals and reconciliation checks for missing, duplicate or over-received quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.jobs.upkeep import rebuild_receipt_trace
from carryover.queries.common import CUTOVER_SETTINGS, read, read_target, trial
from carryover.reports import finance
from carryover.settings import Settings


def received_not_billed_aging(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Report the aging of received but unbilled quantities by vendor and unit."""
    return finance.compute_unbilled_aging(
        *read(spark, folder, "converted_po_lines", "legacy_transactions"), settings.now
    )


def receipt_period_check(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Check whether the target's periods are open for each receipt date."""
    (transactions,) = read(spark, folder, "legacy_transactions")
    return finance.check_receipt_periods(
        transactions, read_target(spark, folder, settings)
    )


def over_receipt_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find validated lines that would cause a target schedule to exceed its ordered quantity if loaded."""
    return finance.check_over_receipts(
        *read(spark, folder, "staged_lines", "target_po_lines")
    )


def source_target_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that each successful receipt line exists exactly once in the target, with the same quantity."""
    return finance.reconcile_source_to_target(
        *read(spark, folder, "staged_lines", "target_receipts")
    )


def po_balance_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Reconcile each open PO line's expected balance with the target, independently of staging."""
    return finance.reconcile_po_balances(
        *read(spark, folder, "converted_po_lines"), read_target(spark, folder, settings)
    )


def late_legacy_activity(spark: SparkSession, folder: str) -> DataFrame:
    """List legacy transactions entered after the receipt that was already loaded for their PO line."""
    return finance.find_late_activity(
        *read(spark, folder, "staged_lines", "legacy_transactions")
    )


def trace_legacy_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail for every legacy receipt through staging and the interface to the target."""
    return rebuild_receipt_trace(trial(spark, folder))
