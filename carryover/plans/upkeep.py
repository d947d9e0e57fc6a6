"""Sync staging with changes in the legacy system and recover stuck shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.labels import first_matching_label
from carryover.operators.groups import (
    aggregate_per_key,
    hint_sort_merge,
    has_multiple_values,
)
from carryover.plans.reconcile import ROW_KEY
from carryover.plans.staging import HEADER, SHIPMENT, Staging, update_where
from carryover.sources.schemas import PO_LINE_KEY, shipment_attributes

# Headers of the same shipment are duplicates if they match on all of these columns.
_HEADER_CONTENT = (
    "vendor_num",
    "vendor_name",
    "vendor_site_code",
    "ship_to_location_code",
    "ship_to_organization_id",
    "payment_terms",
    "employee_number",
    "employee_name",
    *shipment_attributes("_11i"),
)


def plan_refresh_actions(staged_df: DataFrame, extracted_df: DataFrame) -> DataFrame:
    """Compare staged and newly extracted lines, returning the merge action and old and new values per PO line."""

    def summarize_lines(lines_df: DataFrame, prefix: str) -> DataFrame:
        return lines_df.groupBy(*PO_LINE_KEY).agg(
            F.max(F.struct("transaction_id", "receipt_quantity")).alias(prefix),
            F.count("*").alias(f"{prefix}_rows"),
            F.bool_or(status.has_status(*status.LOADED)).alias(f"{prefix}_loaded"),
        )

    action = first_matching_label(
        {
            "insert": F.isnull("old"),
            "locked": F.col("old_loaded"),
            "delete": F.isnull("new"),
            "keep": F.col("old").eqNullSafe(F.col("new")),
        },
        otherwise="replace",
    )
    comparison_df = summarize_lines(staged_df, "old").join(
        summarize_lines(extracted_df, "new"), list(PO_LINE_KEY), "full"
    )
    return comparison_df.withColumn("action", action).selectExpr(
        *PO_LINE_KEY,
        "action",
        "old.transaction_id AS old_transaction_id",
        "new.transaction_id AS new_transaction_id",
        "old.receipt_quantity AS old_quantity",
        "new.receipt_quantity AS new_quantity",
        "CASE WHEN action IN ('locked', 'keep') THEN old_rows ELSE coalesce(new_rows, 0) END AS rows_after",
    )


def filter_lines_by_action(
    lines_df: DataFrame, actions_df: DataFrame, *action_names: str
) -> DataFrame:
    """Return the lines whose PO line was assigned one of ``action_names`` by ``plan_refresh_actions``."""
    return lines_df.join(
        hint_sort_merge(actions_df.where(F.col("action").isin(*action_names))),
        list(PO_LINE_KEY),
        "left_semi",
    )


def get_retained_lines(staged_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return staged lines retained by ``plan_refresh_actions``. Loaded lines lock their PO line, so need no join."""
    is_loaded = status.has_status(*status.LOADED)
    loaded_df = staged_df.where(is_loaded).dropna(subset=PO_LINE_KEY)
    return loaded_df.unionByName(
        filter_lines_by_action(
            staged_df.where(~is_loaded), actions_df, "keep", "locked"
        )
    )


def find_load_error_shipments(staging: Staging) -> DataFrame:
    """Return shipments with a load error. ``action`` is 'held' if re-extracting could load a row twice."""
    has_loaded_rows = F.bool_or(status.has_status(*status.LOADED))
    shipments_df = aggregate_per_key(
        staging.where(status.has_status(status.LOAD_ERROR, *status.LOADED)).records(
            SHIPMENT, "process_status"
        ),
        [SHIPMENT],
        F.bool_or(status.has_status(status.LOAD_ERROR)).alias("stuck"),
        F.when(has_loaded_rows, "held").otherwise("marked").alias("action"),
    )
    return shipments_df.where("stuck").drop("stuck")


def with_marks(rows: DataFrame, stuck: DataFrame) -> DataFrame:
    """Mark all rows of ``stuck`` shipments for reprocessing, unless 'held'. Adds ``action`` and ``old_status``."""
    joined_df = rows.join(stuck, SHIPMENT, "left").withColumn(
        "old_status", F.col("process_status")
    )
    return update_where(
        joined_df, F.col("action") == "marked", process_status=status.REPROCESS
    )


def plan_header_merges(staging: Staging) -> DataFrame:
    """Plan deduplication for shipments with multiple headers: the first is 'kept' and the rest are 'removed'.

    All headers are 'held' if any row of the shipment is past validation, or else 'conflict' if their content differs.
    """
    is_header = F.col("record_type") == HEADER
    multi_header_df = aggregate_per_key(
        staging.records("row_id", SHIPMENT, "process_status"),
        [SHIPMENT],
        F.count_if(is_header).alias("header_rows"),
        F.count_if(~is_header).alias("line_rows"),
        F.min(F.when(is_header, F.col("row_id"))).alias("first_row_id"),
        F.bool_or(~status.has_status(status.NEW, status.VALIDATION_ERROR)).alias(
            "held"
        ),
    ).where("header_rows > 1")
    headers_df = staging.headers.withColumn("content", F.struct(*_HEADER_CONTENT)).join(
        multi_header_df, SHIPMENT
    )
    action_conditions = {
        "held": F.col("held"),
        "conflict": F.col("conflict"),
        "kept": F.expr("row_id = first_row_id"),
    }
    return headers_df.join(
        aggregate_per_key(
            headers_df, [SHIPMENT], has_multiple_values("content").alias("conflict")
        ),
        SHIPMENT,
    ).select(
        "row_id",
        SHIPMENT,
        first_matching_label(action_conditions, otherwise="removed").alias("action"),
        F.expr("if(held OR conflict, NULL, first_row_id) AS kept_row_id"),
        "line_rows",
    )


def plan_withdrawals(interface_df: DataFrame, staging: Staging) -> DataFrame:
    """Return each pending interface row's ``action``, determined per header group, and its ``reopened_rows`` count.

    A group is 'foreign' if none of its rows came from staging, and 'started' if the import has begun on any of them.
    """
    header_key = "header_interface_id"
    is_pending = status.has_import_status("PENDING")
    staged_df = (
        staging.by_interface_id("process_status")
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(status.has_status(status.INTERFACED)).alias("interfaced"),
            F.bool_or(status.has_status(status.SUCCESS)).alias("succeeded"),
        )
    )
    flagged_df = interface_df.join(staged_df, list(ROW_KEY), "left").withColumns(
        {
            "ours": F.isnotnull("interfaced"),
            "touched": ~is_pending | F.col("succeeded").eqNullSafe(True),
        }
    )
    header_flags_df = aggregate_per_key(
        flagged_df,
        [header_key],
        *[F.bool_or(flag).alias(f"any_{flag}") for flag in ("ours", "touched")],
    )
    skip_conditions = {
        "foreign": ~F.coalesce("any_ours", "ours"),
        "started": F.coalesce("any_touched", "touched"),
    }
    action = first_matching_label(skip_conditions, otherwise="withdrawn")
    pending_df = flagged_df.where(is_pending).join(header_flags_df, header_key, "left")
    reopened_rows_expr = (
        "if(action = 'withdrawn', coalesce(interfaced, 0), 0) AS reopened_rows"
    )
    return pending_df.withColumn("action", action).selectExpr(
        *ROW_KEY, header_key, "action", reopened_rows_expr
    )
