"""Extraction coverage reports: which records are excluded and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.labels import first_matching_label
from carryover.functions.text import like_prefix
from carryover.operators.groups import aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.plans import legacy as rules
from carryover.plans.extract import distribution_count
from carryover.plans.legacy import LegacyTables
from carryover.plans.staging import SHIPMENT
from carryover.sources.schemas import PO_LINE_KEY, QUANTITY_TOTAL_TYPE

# Checks that a work row must pass, in evaluation order. Each is named after its failure reason.
WORK_ROW_CHECKS = (
    "no_po_line",
    "po_not_converted",
    "cancelled",
    "nothing_open",
    "no_shipment",
    "no_master",
    "po_number_mismatch",
    "former_header_employee",
    "several_distributions",
)
_ALL_CHECKS_PASSED = len(WORK_ROW_CHECKS)


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _flag_masters(
    df: DataFrame,
    masters: DataFrame,
    kind: str,
    key: str,
    flag_name: str,
    condition: Column,
) -> DataFrame:
    versions = rules.master(masters, kind, key, person_type="person_type")
    return df.join(
        aggregate_per_key(versions, [key], F.bool_and(condition).alias(flag_name)),
        key,
        "left",
    )


def _flag_vendor_and_receiver(
    df: DataFrame, masters: DataFrame, prefix: str
) -> DataFrame:
    """Say whether vendor and site are known, and whether the receiver is nothing but a former employee."""
    df = _flag_masters(
        df, masters, "vendor", "vendor_id", f"{prefix}_vendor", F.lit(True)
    )
    df = _flag_masters(
        df, masters, "vendor_site", "vendor_site_id", f"{prefix}_site", F.lit(True)
    )
    return _flag_masters(
        df,
        masters,
        "person",
        "employee_id",
        f"{prefix}_former",
        rules.is_former_employee(),
    )


def _evaluate_receipt_checks(legacy: LegacyTables) -> DataFrame:
    """Evaluate the extraction checks for each receipt.

    ``cleared`` is the number of checks passed before the first failure, taking the maximum over the receipt's
    joined rows. ``line_fault`` is the line-level failure reason, if any.
    """
    masters = legacy.masters
    receipts = legacy.transactions.where(rules.is_receipt())
    po_lines = legacy.po_lines.select(
        *PO_LINE_KEY,
        "legacy_po_number",
        F.lit(True).alias("po_line"),
        rules.is_converted().alias("converted"),
        rules.is_not_cancelled().alias("live"),
        (rules.is_unsettled() & rules.has_received()).alias("open"),
        (distribution_count() <= 1).alias("clear"),
    )
    headers = _flag_vendor_and_receiver(
        legacy.shipment_headers, masters, "header"
    ).selectExpr(
        SHIPMENT,
        "true AS header",
        "attribute9 AS typed_po_number",
        "header_vendor",
        "header_site",
        "header_former",
    )
    lines = _flag_masters(
        legacy.shipment_lines,
        masters,
        "location",
        "ship_to_location_id",
        "ship_to",
        F.lit(True),
    )
    lines = lines.selectExpr(SHIPMENT, "shipment_line_id", "true AS line", "ship_to")
    joined = (
        _flag_vendor_and_receiver(receipts, masters, "line")
        .join(po_lines.distinct(), list(PO_LINE_KEY), "left")
        .join(headers, SHIPMENT, "left")
        .join(lines, [SHIPMENT, "shipment_line_id"], "left")
    )
    conditions = (
        F.col("po_line"),
        F.col("converted"),
        F.col("live"),
        F.col("open"),
        F.expr("header AND line"),
        F.expr("header_vendor AND header_site AND ship_to"),
        like_prefix(F.col("legacy_po_number"), F.col("typed_po_number")),
        _is_not_true(F.col("header_former")),
        F.col("clear"),
    )
    checks_passed = first_matching_label(
        dict(enumerate(map(_is_not_true, conditions))), otherwise=_ALL_CHECKS_PASSED
    )
    line_failure_reason = first_matching_label(
        {
            "no_line_vendor": _is_not_true(F.expr("line_vendor AND line_site")),
            "former_line_employee": F.col("line_former"),
        }
    )
    return joined.groupBy(
        "transaction_id",
        *PO_LINE_KEY,
        "vendor_id",
        "transaction_date",
        line_failure_reason.alias("line_fault"),
    ).agg(F.max(checks_passed).alias("cleared"))


def get_exclusion_reasons(legacy: LegacyTables) -> DataFrame:
    """Label each receipt with the first extraction check it fails, or 'extracted' if it passes them all."""
    check_results = materialize(
        _evaluate_receipt_checks(legacy).drop("transaction_date")
    )
    work_rows = check_results.where(F.col("cleared") == _ALL_CHECKS_PASSED)
    latest = work_rows.groupBy(*PO_LINE_KEY).agg(
        F.max("transaction_id").alias("transaction_id")
    )
    reason = F.coalesce(
        F.get(F.lit(list(WORK_ROW_CHECKS)), "cleared"),
        F.when(F.isnull("is_latest"), "superseded"),
        "line_fault",
        F.lit("extracted"),
    )
    flagged = check_results.join(
        latest.selectExpr("transaction_id", "true AS is_latest"),
        "transaction_id",
        "left",
    )
    return flagged.select("transaction_id", "vendor_id", reason.alias("reason"))


def find_unstaged_po_lines(legacy: LegacyTables) -> DataFrame:
    """Find open PO lines that produce no staged rows, so their open quantity would not reach the target."""
    open_lines = (
        rules.get_open_po_lines(legacy.po_lines)
        .groupBy(*PO_LINE_KEY)
        .agg(
            F.count("*").alias("po_line_rows"),
            F.max(rules.open_quantity())
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("open_quantity"),
        )
    )
    work_row_id = F.when(
        F.col("cleared") == _ALL_CHECKS_PASSED, F.col("transaction_id")
    )
    receipt_stats = (
        _evaluate_receipt_checks(legacy)
        .groupBy(*PO_LINE_KEY)
        .agg(
            F.count("*").alias("receipts"),
            F.max("transaction_date").alias("last_receipt_date"),
            F.max_by(F.isnull("line_fault"), work_row_id).alias("extracted"),
        )
    )
    unstaged = open_lines.join(receipt_stats, list(PO_LINE_KEY), "left").where(
        _is_not_true(F.col("extracted"))
    )
    return unstaged.withColumn("receipts", F.zeroifnull("receipts")).drop("extracted")
