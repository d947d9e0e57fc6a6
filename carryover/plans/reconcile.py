"""Reconcile staging with the results of the target's import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.operators.groups import (
    concat_distinct_per_key,
    aggregate_per_key,
    hint_sort_merge,
)
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    SHIPMENT,
    Staging,
    update_where,
    append_error_message,
)
from carryover.sources.schemas import MESSAGE_WIDTH

# Identifiers for the receiving feed and its two interface tables in the import's error table.
RECEIVING_FEED = "RCV-856"
HEADER_TABLE_NAME = "RCV_HEADERS_INTERFACE"
LINE_TABLE_NAME = "RCV_TRANSACTIONS_INTERFACE"

# Error messages for failures propagated from a related header or line.
FAILED_WITH_LINE = " |Corresponding line(s) failed during import"
FAILED_WITH_HEADER = " |Corresponding header failed during import"

ROW_KEY = ("record_type", "interface_id")
INTERFACE_ROW_KEY = (*ROW_KEY, "group_id")
_ERROR_KEY = (*ROW_KEY, "header_interface_id")
_HEADER_ID_EXPR = f"if(record_type = '{HEADER}', interface_id, header_interface_id) AS header_interface_id"


def filter_receiving_errors(errors_df: DataFrame) -> DataFrame:
    """Filter import errors to the receiving feed."""
    return errors_df.where(F.col("interface_type") == RECEIVING_FEED)


def get_keyed_errors(errors_df: DataFrame) -> DataFrame:
    """Return receiving errors with the ``INTERFACE_ROW_KEY`` of the row they reference, or null if there is none."""
    is_header = F.col("table_name") == HEADER_TABLE_NAME
    is_line = F.col("table_name") == LINE_TABLE_NAME
    return filter_receiving_errors(errors_df).withColumns(
        {
            "record_type": F.when(is_header, HEADER).when(is_line, LINE),
            "interface_id": F.when(is_header, F.col("interface_header_id")).when(
                is_line, F.col("interface_line_id")
            ),
            "group_id": F.col("batch_id"),
        }
    )


def get_applicable_errors(errors_df: DataFrame, interface_df: DataFrame) -> DataFrame:
    """Return the errors from each failed interface row's latest import batch."""
    failed_df = interface_df.where(status.has_import_status("ERROR"))
    return get_keyed_errors(errors_df).join(
        failed_df.selectExpr(*INTERFACE_ROW_KEY, _HEADER_ID_EXPR),
        list(INTERFACE_ROW_KEY),
    )


def build_import_results(
    interface_df: DataFrame, staging: Staging, rejects_df: DataFrame
) -> DataFrame:
    """Return each pending interface row's ``verdict``, once per distinct error, from rejects keyed by legacy ids."""
    pending_df = interface_df.where(status.has_import_status("PENDING")).selectExpr(
        *ROW_KEY, _HEADER_ID_EXPR
    )
    join_keys = ["record_type", SHIPMENT, "shipment_line_id"]
    staged_df = staging.by_interface_id(SHIPMENT, "shipment_line_id").fillna(
        {"shipment_line_id": 0}
    )
    keyed_rejects_df = rejects_df.select(
        F.when(F.isnull("shipment_line_id"), HEADER)
        .otherwise(LINE)
        .alias("record_type"),
        SHIPMENT,
        F.zeroifnull("shipment_line_id").alias("shipment_line_id"),
        "error_message",
    )
    matched_df = staged_df.join(hint_sort_merge(keyed_rejects_df.distinct()), join_keys)
    errors_df = matched_df.select(
        *ROW_KEY, "error_message", F.lit("ERROR").alias("verdict")
    )
    return pending_df.join(errors_df.distinct(), list(ROW_KEY), "left").fillna(
        {"verdict": "SUCCESS"}
    )


def apply_interface_results(
    interface_df: DataFrame, rejects_df: DataFrame
) -> DataFrame:
    """Update pending interface rows' statuses. Only ``rejects_df`` is joined to the wide rows; the rest succeed."""
    is_processed = (
        status.has_import_status("PENDING")
        & F.isnotnull("record_type")
        & F.isnotnull("interface_id")
    )
    status_code = F.coalesce(
        "verdict", F.when(is_processed, "SUCCESS"), "processing_status_code"
    )
    return interface_df.join(rejects_df, list(ROW_KEY), "left").withColumn(
        "processing_status_code", status_code
    )


def revert_streamed_errors(staging: Staging, baseline_df: DataFrame) -> Staging:
    """Restore rows that a stream marked as failed to their baseline, so failures are not propagated twice."""

    def restore_baseline(record_type: str) -> DataFrame:
        join_keys = ["row_id", INTERFACE_ID[HEADER]]
        previous_df = baseline_df.where(F.col("record_type") == record_type).selectExpr(
            *join_keys, "struct(process_status, error_message) AS earlier"
        )
        return update_where(
            staging[record_type].join(previous_df, join_keys, "left"),
            status.has_exact_status(status.IMPORT_ERROR) & F.isnotnull("earlier"),
            process_status=F.col("earlier.process_status"),
            error_message=F.col("earlier.error_message"),
        )

    return Staging.of(restore_baseline)


def aggregate_error_messages(applicable_errors_df: DataFrame) -> DataFrame:
    """Concatenate distinct errors into one message per failed interface row, independent of input order."""
    return concat_distinct_per_key(
        applicable_errors_df, _ERROR_KEY, "error_message", " |", MESSAGE_WIDTH
    )


def propagate_import_failures(staging: Staging, messages_df: DataFrame) -> DataFrame:
    """Return staged rows with an import error, including failures propagated between headers and lines.

    Failures propagate one level only: a failed line fails its header but not its sibling lines, which may
    have been imported successfully. ``refused`` is true for rows that the import rejected directly.
    """
    header_key = INTERFACE_ID[HEADER]
    is_header = F.col("record_type") == HEADER
    has_failed = status.has_status(status.IMPORT_ERROR)
    df = staging.by_interface_id(
        "row_id", SHIPMENT, header_key, "process_status", "error_message"
    )
    df = df.withColumn("old_status", F.col("process_status"))
    rejects_df = messages_df.selectExpr(
        *_ERROR_KEY, "error_message AS complaint", "true AS refused"
    )
    df = update_where(
        df.join(rejects_df, list(_ERROR_KEY), "left"),
        F.col("refused"),
        process_status=status.IMPORT_ERROR,
        error_message=F.col("complaint"),
    )
    failure_flags_df = aggregate_per_key(
        df.where(has_failed),
        [header_key],
        F.bool_or(is_header).alias("header_failed"),
        F.bool_or(~is_header).alias("line_failed"),
    )
    df = update_where(
        df.join(failure_flags_df, header_key, "left"),
        F.when(is_header, F.col("line_failed")).otherwise(F.col("header_failed")),
        process_status=status.IMPORT_ERROR,
        error_message=F.when(
            is_header, append_error_message(FAILED_WITH_LINE)
        ).otherwise(append_error_message(FAILED_WITH_HEADER)),
    )
    return df.where(has_failed).select(
        "record_type",
        "row_id",
        SHIPMENT,
        header_key,
        "old_status",
        "process_status",
        "error_message",
        "refused",
    )


def apply_import_failures(
    df: DataFrame, failures_df: DataFrame, record_type: str
) -> DataFrame:
    """Apply statuses and messages from ``propagate_import_failures`` to staged rows. Adds a ``refused`` column."""
    updates_df = failures_df.where(F.col("record_type") == record_type).selectExpr(
        "row_id",
        "refused",
        "process_status AS failure_status",
        "error_message AS failure_message",
    )
    return update_where(
        df.join(updates_df, "row_id", "left"),
        F.isnotnull("failure_status"),
        process_status=F.col("failure_status"),
        error_message=F.col("failure_message"),
    )


def finalize_import_status(
    df: DataFrame, failures_df: DataFrame, record_type: str
) -> DataFrame:
    """Apply a completed import's failures, then mark the remaining interfaced rows as successful and ``imported``."""
    updated_df = apply_import_failures(df, failures_df, record_type)
    is_imported = status.has_exact_status(status.INTERFACED)
    return update_where(
        updated_df.withColumn("imported", is_imported),
        is_imported,
        process_status=status.SUCCESS,
    )
