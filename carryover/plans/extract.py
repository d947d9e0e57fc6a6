"""Extract staged lines and headers from the legacy tables.

The target gets one receipt per open PO line, for the open quantity. All receipts for these lines are first
extracted as work rows. The latest receipt per PO line becomes the staged line, and the shipments of the staged
lines become the staged headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.text import like_prefix
from carryover.operators.groups import (
    RowSelector,
    distinct_keys,
    latest_per_key,
    hint_sort_merge,
)
from carryover.plans.legacy import (
    LegacyTables,
    is_former_employee,
    is_receipt,
    master,
    receipt_quantity,
)
from carryover.plans.staging import SHIPMENT, Staging
from carryover.sources.schemas import (
    PO_LINE_KEY,
    po_line_attributes,
    shipment_attributes,
    transaction_attributes,
)

UNAMBIGUOUS_DISTRIBUTION = "distribution_count <= 1"

# Work rows take these columns from the shipment header; staged lines take them from their own transaction.
_PARTY_COLUMNS = ("vendor_num", "vendor_name", "employee_number", "employee_name")


def _pack_attributes(columns: list[str], array_col: str) -> str:
    """Pack pass-through attributes into an array, so each join copies four arrays instead of forty columns."""
    return f"array({', '.join(columns)}) AS {array_col}"


def _unpack_attributes(array_col: str, columns: list[str]) -> list[str]:
    return [f"{array_col}[{i}] AS {column}" for i, column in enumerate(columns)]


def _init_staging_columns(df: DataFrame, *attribute_exprs: str) -> DataFrame:
    status_exprs = (
        f"'{status.NEW}' AS process_status",
        f"'{status.EXTRACT_STAGE}' AS process_stage",
    )
    return df.selectExpr("*", *status_exprs, *attribute_exprs)


def distribution_count() -> Column:
    """Return the number of legacy distributions on a PO line."""
    return F.zeroifnull(F.array_size("distribution_nums"))


def has_unambiguous_distribution() -> Column:
    """Check that a work row has at most one distribution. With several, the one received cannot be determined."""
    return F.expr(UNAMBIGUOUS_DISTRIBUTION)


def work_rows(legacy: LegacyTables, po_lines: DataFrame) -> DataFrame:
    """Join every receipt for the given PO lines to its shipment and the shipment header's master data.

    Duplicate rows and multiple versions of a person cause join fan-out. Rows that fail
    ``has_unambiguous_distribution`` are included and must be filtered out by the caller.
    """
    orders = po_lines.select(
        "conversion_id",
        *PO_LINE_KEY,
        "po_number",
        "legacy_po_number",
        "vendor_site_code",
        "shipment_num",
        F.col("line_num").alias("po_line_num"),
        F.col("uom_code").alias("uom"),
        receipt_quantity().alias("receipt_quantity"),
        distribution_count().alias("distribution_count"),
        F.when(distribution_count() == 1, F.get("distribution_nums", 0)).alias(
            "po_distribution_num"
        ),
        F.expr(
            _pack_attributes(
                po_line_attributes("_r12", prefix="line_"), "po_line_attributes"
            )
        ),
    )
    receipts = legacy.transactions.where(is_receipt()).selectExpr(
        "transaction_id",
        SHIPMENT,
        "shipment_line_id",
        *PO_LINE_KEY,
        "transaction_date",
        "destination_type_code",
        "vendor_id AS txn_vendor_id",
        "vendor_site_id AS txn_vendor_site_id",
        "employee_id AS txn_employee_id",
        "location_id",
        "deliver_to_location_id",
        "reason_id",
        _pack_attributes(transaction_attributes(), "transaction_attributes"),
    )
    joined = (
        receipts.join(hint_sort_merge(orders), list(PO_LINE_KEY))
        .join(
            hint_sort_merge(_prepare_shipment_lines(legacy)),
            [SHIPMENT, "shipment_line_id"],
        )
        .join(hint_sort_merge(_prepare_shipment_headers(legacy)), SHIPMENT)
        .where(like_prefix(F.col("legacy_po_number"), F.col("typed_po_number")))
    )
    return _join_shipment_masters(joined, legacy.masters)


def _prepare_shipment_lines(legacy: LegacyTables) -> DataFrame:
    attributes = shipment_attributes()
    lines = legacy.shipment_lines.selectExpr(
        "*", _pack_attributes(attributes, "line_attributes")
    )
    return lines.drop(*attributes)


def _prepare_shipment_headers(legacy: LegacyTables) -> DataFrame:
    attributes = shipment_attributes()
    headers = legacy.shipment_headers.selectExpr(
        "*",
        "attribute9 AS typed_po_number",
        _pack_attributes(attributes, "header_attributes"),
    )
    return headers.drop(*attributes)


def _join_shipment_masters(df: DataFrame, masters: DataFrame) -> DataFrame:
    """Join the shipment's master data. Runs after the large joins because names are much wider than ids."""
    join_key = "ship_to_location_id"
    ship_to = master(
        masters,
        "location",
        join_key,
        ship_to_location_code="code",
        ship_to_organization_id="parent_id",
    )
    terms = master(masters, "terms", "payment_terms_id", payment_terms="name")
    enriched = df.join(ship_to, join_key).join(terms, "payment_terms_id", "left")
    return _join_vendor_and_receiver(
        enriched, masters, "vendor_id", "vendor_site_id", "employee_id"
    )


def _join_vendor_and_receiver(
    df: DataFrame, masters: DataFrame, vendor_key: str, site_key: str, employee_key: str
) -> DataFrame:
    """Join vendor and receiver details. The vendor and site must exist; the receiver is optional.

    Former employees are filtered after the outer join, not before: a row whose receiver matches only
    former-employee records must be dropped, while a row with an unknown receiver is kept.
    """
    people = master(
        masters,
        "person",
        employee_key,
        employee_number="code",
        employee_name="name",
        person_type="person_type",
    )
    return (
        df.join(
            master(
                masters, "vendor", vendor_key, vendor_num="code", vendor_name="name"
            ),
            vendor_key,
        )
        .join(master(masters, "vendor_site", site_key), site_key)
        .join(people, employee_key, "left")
        .where(~is_former_employee())
        .drop("person_type")
    )


def get_latest_receipts(
    work_rows: DataFrame, key_filter: RowSelector | None = None
) -> DataFrame:
    """Return the work rows for each PO line's last entered receipt; ``key_filter`` filters their keys and ids."""
    return latest_per_key(work_rows, PO_LINE_KEY, "transaction_id", key_filter)


def to_staged_lines(latest_receipts: DataFrame, masters: DataFrame) -> DataFrame:
    """Convert work rows to staged lines, adding the names and codes that validation will look up."""
    df = latest_receipts.drop(*_PARTY_COLUMNS)
    df = _join_vendor_and_receiver(
        df, masters, "txn_vendor_id", "txn_vendor_site_id", "txn_employee_id"
    )
    for kind, join_key, columns in (
        ("location", "location_id", {"location_code": "code"}),
        ("location", "deliver_to_location_id", {"deliverto": "code"}),
        ("reason", "reason_id", {"reason_name": "name"}),
        ("category", "category_id", {"category": "code"}),
    ):
        df = df.join(master(masters, kind, join_key, **columns), join_key, "left")
    return _init_staging_columns(
        df,
        *_unpack_attributes("line_attributes", shipment_attributes("_11i")),
        *_unpack_attributes(
            "transaction_attributes", transaction_attributes("_11i_txn")
        ),
        *_unpack_attributes("po_line_attributes", po_line_attributes("_r12_txn")),
    )


def build_receipt_lines(
    work_rows: DataFrame, masters: DataFrame, key_filter: RowSelector | None = None
) -> DataFrame:
    """Build staged lines from work rows, with no fallback to an older receipt if the latest cannot be staged."""
    return to_staged_lines(get_latest_receipts(work_rows, key_filter), masters)


def build_receipt_headers(work_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Build distinct headers from the work rows for the shipments in ``lines``.

    Lines are first reduced to distinct site codes per shipment, to avoid quadratic fan-out on large shipments.
    Deduplicating the headers after the join reuses its partitioning and avoids a second shuffle.
    """
    headers = work_rows.selectExpr(
        SHIPMENT,
        "conversion_id",
        "last_update_date",
        *_PARTY_COLUMNS,
        "ship_to_location_id",
        "ship_to_location_code",
        "ship_to_organization_id",
        "payment_terms",
        "header_attributes",
    )
    headers_with_sites = headers.join(
        hint_sort_merge(lines.select(SHIPMENT, "vendor_site_code").distinct()), SHIPMENT
    ).distinct()
    return _init_staging_columns(
        headers_with_sites,
        *_unpack_attributes("header_attributes", shipment_attributes("_11i")),
    )


def exclude_staged(df: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is already staged, regardless of status."""
    return df.join(hint_sort_merge(distinct_keys(staged, key)), key, "left_anti")


def get_reprocess_shipments(staging: Staging) -> DataFrame:
    """Return the shipments with any header or line marked for re-extraction."""
    return distinct_keys(
        staging.where(status.has_status(status.REPROCESS)).records(SHIPMENT), SHIPMENT
    )
