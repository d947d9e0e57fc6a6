"""Profiling and data quality checks on the legacy data before conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.plans.legacy import LegacyTables
from carryover.queries.common import read
from carryover.reports import coverage, dependencies, legacy_quality
from carryover.sources.workspace import open_tables


def extract_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each legacy receipt is extracted and, if not, which filter excludes it."""
    return coverage.get_exclusion_reasons(LegacyTables.read(open_tables(spark, folder)))


def open_po_lines_left_behind(spark: SparkSession, folder: str) -> DataFrame:
    """List the open PO lines for which extraction stages no receipt."""
    return coverage.find_unstaged_po_lines(
        LegacyTables.read(open_tables(spark, folder))
    )


def legacy_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned legacy foreign keys that would silently drop rows or produce nulls during extraction."""
    return legacy_quality.find_orphan_references(
        LegacyTables.read(open_tables(spark, folder))
    )


def legacy_received_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each PO line's received quantity with the net of its legacy transactions."""
    return legacy_quality.reconcile_received_quantities(
        *read(spark, folder, "converted_po_lines", "legacy_transactions")
    )


def suspected_double_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate receipts: same vendor, schedule and quantity within 15 minutes."""
    return legacy_quality.find_duplicate_receipts(
        *read(spark, folder, "legacy_transactions")
    )


def unusual_receipt_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Flag receipt quantity outliers relative to the item's median as likely data entry or unit errors."""
    return legacy_quality.find_quantity_outliers(
        *read(spark, folder, "legacy_transactions", "legacy_shipment_lines")
    )


def receiver_at_receipt_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each receipt to the single version of its receiver in effect as of the receipt date."""
    return legacy_quality.get_receivers_as_of_receipt(
        *read(spark, folder, "legacy_transactions", "legacy_masters")
    )


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the free-text columns of the legacy tables, to decide how they map to the target."""
    tables = ("legacy_transactions", "legacy_shipment_headers", "legacy_shipment_lines")
    return legacy_quality.profile_attributes(*read(spark, folder, *tables))


def transaction_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every delivery, transfer, correction and return back to its root receipt."""
    return dependencies.find_transaction_roots(
        *read(spark, folder, "legacy_transactions")
    )
