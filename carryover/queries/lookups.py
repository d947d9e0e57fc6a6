"""Standalone lookups that distinguish missing from ambiguous master data, which validation reports only as 'failed'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover import status
from carryover.operators.frames import tagged_union
from carryover.plans import crosswalk
from carryover.plans import lookups as rules
from carryover.plans.lookups import ValidationRule, apply_rules
from carryover.plans.target import Target
from carryover.queries.common import CUTOVER_SETTINGS, read, read_staging, read_target
from carryover.settings import Settings


def _read_pending_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    (rows,) = read(spark, folder, table)
    return rows.where(status.is_pending())


def _get_lookup_results(
    rows: DataFrame, target: Target, *chain: ValidationRule
) -> DataFrame:
    """Apply a chain of rules and return the last rule's result for each row."""
    last_rule = chain[-1]
    return apply_rules(rows, target, *chain).selectExpr(
        *[name for name in ("record_type", "row_id") if name in rows.columns],
        f"{last_rule.outcome_column} AS outcome",
        *last_rule.fills,
        f"{last_rule.error_column} AS error_text",
    )


def _run_line_lookups(
    spark: SparkSession, folder: str, settings: Settings, *chain: ValidationRule
) -> DataFrame:
    return _get_lookup_results(
        _read_pending_rows(spark, folder, "staged_lines"),
        read_target(spark, folder, settings),
        *chain,
    )


def _run_header_and_line_lookups(
    spark: SparkSession, folder: str, settings: Settings, *chain: rules.LookupRule
) -> DataFrame:
    columns = dict.fromkeys(
        name for rule in chain for name in (*rule.inputs, *rule.fills)
    )
    rows = (
        read_staging(spark, folder)
        .where(status.is_pending())
        .records("row_id", *columns)
    )
    return _get_lookup_results(rows, read_target(spark, folder, settings), *chain)


def lookup_vendor(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map the vendor numbers of pending rows to the ids of enabled target vendors."""
    return _run_header_and_line_lookups(spark, folder, settings, rules.VENDOR)


def lookup_vendor_site(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Translate site codes into target site ids, within the resolved vendor and the run's operating unit."""
    return _run_header_and_line_lookups(
        spark, folder, settings, rules.VENDOR, rules.VENDOR_SITE
    )


def lookup_employee(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map employee names to the ids of current target employees."""
    return _run_header_and_line_lookups(spark, folder, settings, rules.EMPLOYEE)


def lookup_location(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map ship-to, receiving and deliver-to location codes to target location ids."""
    pending = read_staging(spark, folder).where(status.is_pending())
    target = read_target(spark, folder, settings)
    location_lookups = (
        (rules.SHIP_TO, pending.headers),
        (rules.LOCATION, pending.lines),
        (rules.DELIVER_TO, pending.lines),
    )
    columns = ("row_id", "outcome", "location_id_r12", "error_text")
    results = {
        rule.name: _get_lookup_results(rows, target, rule).toDF(*columns)
        for rule, rows in location_lookups
    }
    return tagged_union("location_role", results)


def lookup_payment_terms(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map the payment terms of pending headers to target ids, directly or through the value map."""
    return _get_lookup_results(
        _read_pending_rows(spark, folder, "staged_headers"),
        read_target(spark, folder, settings),
        rules.PAYMENT_TERMS,
    )


def lookup_category(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map categories to enabled target categories allowed by the run's category set."""
    return _run_line_lookups(spark, folder, settings, rules.CATEGORY)


def lookup_uom(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Validate units of measure against those still enabled in the target."""
    return _run_line_lookups(spark, folder, settings, rules.UOM)


def lookup_reason(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map transaction reasons to target reason ids."""
    return _run_line_lookups(spark, folder, settings, rules.REASON)


def lookup_po_header(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Look up each pending line's approved, active purchase order in the target by PO number."""
    return _run_line_lookups(spark, folder, settings, rules.PO_HEADER)


def lookup_po_line(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Look up each pending line's PO line, schedule and distribution in the target by their numbers."""
    return _run_line_lookups(spark, folder, settings, rules.PO_HEADER, rules.PO_LINE)


def check_already_loaded(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Count the existing target receipts for each pending line."""
    chain = (rules.PO_HEADER, rules.PO_LINE, rules.ALREADY_LOADED)
    checked_df = apply_rules(
        _read_pending_rows(spark, folder, "staged_lines"),
        read_target(spark, folder, settings),
        *chain,
    )
    error_text = f"{rules.ALREADY_LOADED.error_column} AS error_text"
    return checked_df.selectExpr(
        "row_id", "existing_rows", "first_transaction_id", error_text
    )


def lookup_item(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map the items on legacy shipment lines to target item ids, matching on both item segments."""
    lines, masters = read(spark, folder, "legacy_shipment_lines", "legacy_masters")
    return crosswalk.translate_items(
        lines, masters, read_target(spark, folder, settings)
    )


def lookup_user(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map each legacy shipment's last-updated-by user to the target, by exact and case-insensitive name match."""
    headers, masters = read(spark, folder, "legacy_shipment_headers", "legacy_masters")
    return crosswalk.translate_users(
        headers, masters, read_target(spark, folder, settings)
    )


def lookup_organization(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map the sending and receiving organizations of legacy shipment lines to target organizations."""
    lines, masters = read(spark, folder, "legacy_shipment_lines", "legacy_masters")
    return crosswalk.translate_organizations(
        lines, masters, read_target(spark, folder, settings)
    )
