"""Trace each legacy receipt through staging and the interface to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.labels import first_matching_label
from carryover.operators.frames import union_all
from carryover.operators.ordered import RunningWindow
from carryover.plans.legacy import distinct_receipts, is_receipt
from carryover.plans.staging import LINE
from carryover.sources.schemas import PO_LINE_KEY


def trace_receipts(
    transactions: DataFrame,
    staged_lines: DataFrame,
    interface_rows: DataFrame,
    target_receipts: DataFrame,
) -> DataFrame:
    """Map each receipt to its staged line and that line's status in the interface and the target.

    Only the latest receipt of a PO line is staged, so a receipt without a direct match (link 'own') maps to
    the next staged line on the same PO line (link 'later').
    """
    direct_matches = staged_lines.groupBy("transaction_id").agg(
        F.min("row_id").alias("own_row_id")
    )
    link_type = first_matching_label(
        {"own": F.isnotnull("own_row_id"), "later": F.isnotnull("later_row_id")},
        otherwise="none",
    )
    linked = (
        _with_later_lines(transactions, staged_lines)
        .join(direct_matches, "transaction_id", "left")
        .select(
            "transaction_id",
            link_type.alias("link"),
            F.coalesce("own_row_id", "later_row_id").alias("staged_row_id"),
        )
    )
    downstream_status = _join_downstream_status(
        staged_lines, interface_rows, target_receipts
    )
    return linked.join(downstream_status, "staged_row_id", "left").fillna(
        {"target_rows": 0}
    )


def _with_later_lines(transactions: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Find the next staged line on the same PO line for each receipt.

    Receipts and staged lines share one window, ordered newest first and sliced to split skewed PO lines.
    """
    events = union_all(
        [
            distinct_receipts(transactions, *PO_LINE_KEY),
            staged_lines.select("transaction_id", *PO_LINE_KEY, "row_id"),
        ]
    )
    window = RunningWindow(["po_line"], ["age", "row_id"])
    po_line = F.array(*PO_LINE_KEY).alias("po_line")
    sliced = window.slice(
        events.select(
            "transaction_id", "row_id", po_line, F.expr("~transaction_id AS age")
        )
    )
    line_sort_key = F.expr(
        "if(row_id IS NULL, NULL, struct(age, ~row_id AS seniority))"
    )
    receipts = window.earlier_max(sliced, line_sort_key, "later").where(
        "row_id IS NULL"
    )
    has_complete_key = "array_compact(po_line) = po_line"
    return receipts.selectExpr(
        "transaction_id",
        f"if({has_complete_key}, ~later.seniority, NULL) AS later_row_id",
    )


def _join_downstream_status(
    staged_lines: DataFrame, interface_rows: DataFrame, target_receipts: DataFrame
) -> DataFrame:
    interface_lines = interface_rows.where(F.col("record_type") == LINE).selectExpr(
        "interface_id AS interface_transaction_id",
        "group_id",
        "processing_status_code AS interface_status",
    )
    imported = target_receipts.where(is_receipt()).groupBy(
        F.col("interface_source_line_id").alias("shipment_line_id")
    )
    imported = imported.agg(
        F.count("*").alias("target_rows"),
        F.min("transaction_id").alias("target_transaction_id"),
    )
    lines = staged_lines.selectExpr(
        "row_id AS staged_row_id",
        "transaction_id AS staged_transaction_id",
        "process_status",
        "interface_transaction_id",
        "shipment_line_id",
    )
    return lines.join(interface_lines, "interface_transaction_id", "left").join(
        imported, "shipment_line_id", "left"
    )
