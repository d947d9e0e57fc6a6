"""Reports on the interface tables and the import process that consumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.labels import all_matching_labels
from carryover.operators.groups import most_frequent, has_multiple_values
from carryover.plans.reconcile import (
    INTERFACE_ROW_KEY,
    get_keyed_errors,
    get_applicable_errors,
)
from carryover.plans.staging import HEADER, LINE, Staging
from carryover.status import has_import_status, has_status


def find_staging_mismatches(staging: Staging, interface_rows: DataFrame) -> DataFrame:
    """Find mismatches between staging and the interface, returning one row per interface id and problem."""
    join_keys = ["record_type", "interface_id"]
    is_line = F.col("record_type") == LINE
    with_id = staging.by_interface_id("process_status", "receipt_quantity").dropna(
        subset="interface_id"
    )
    staged = with_id.groupBy(*join_keys).agg(
        F.count("*").alias("staged_rows"),
        F.bool_or(has_status(status.INTERFACED)).alias("any_interfaced"),
        F.bool_or(has_status(status.VALIDATED)).alias("any_validated"),
        F.bool_or(has_status(status.SUCCESS)).alias("any_success"),
        has_multiple_values("receipt_quantity").alias("mixed"),
        F.max("receipt_quantity").alias("staged_quantity"),
    )
    header_ids = interface_rows.where(F.col("record_type") == HEADER).selectExpr(
        "interface_id AS header_interface_id", "true AS has_header"
    )
    loaded = interface_rows.join(header_ids, "header_interface_id", "left").withColumn(
        "loaded", F.lit(True)
    )
    is_staged = F.isnotnull("staged_rows")
    is_loaded = F.isnotnull("loaded")
    problems = all_matching_labels(
        {
            "not_in_interface": ~is_loaded & F.col("any_interfaced"),
            "not_staged": ~is_staged,
            "status_behind": is_loaded & F.col("any_validated"),
            "false_success": has_import_status("ERROR") & F.col("any_success"),
            "quantity_differs": is_line
            & is_staged
            & is_loaded
            & F.expr("mixed OR NOT staged_quantity <=> quantity"),
            "no_header": is_line & is_loaded & F.isnull("has_header"),
        }
    )
    return staged.join(loaded, join_keys, "full").select(
        *join_keys,
        F.explode(problems).alias("problem"),
        F.zeroifnull("staged_rows").alias("staged_rows"),
    )


def summarize_import_groups(
    interface_rows: DataFrame, import_errors: DataFrame
) -> DataFrame:
    """Summarize each import group: row counts, failures, failures with no error record and the top failing column."""
    is_header = F.col("record_type") == HEADER
    is_line = F.col("record_type") == LINE
    is_failed = has_import_status("ERROR")
    join_keys = list(INTERFACE_ROW_KEY)
    with_group_id = interface_rows.where("group_id IS NOT NULL")
    group_stats = with_group_id.groupBy("group_id").agg(
        F.count_if(is_header).alias("header_count"),
        F.count_if(is_line).alias("line_count"),
        F.count_if(is_header & is_failed).alias("failed_headers"),
        F.count_if(is_line & is_failed).alias("failed_lines"),
        F.count_if(~has_import_status("ERROR", "SUCCESS")).alias("unfinished_rows"),
        (F.count_if(is_failed) / F.count("*")).alias("failure_share"),
    )
    errors_by_column = (
        get_applicable_errors(import_errors.distinct(), with_group_id)
        .groupBy("group_id", "column_name")
        .count()
    )
    error_stats = errors_by_column.groupBy("group_id").agg(
        F.sum("count").alias("error_count"),
        most_frequent("column_name", "count").alias("top_column"),
    )
    error_keys = get_keyed_errors(import_errors).select(*join_keys).distinct()
    unmatched_counts = (
        with_group_id.where(is_failed)
        .join(error_keys, join_keys, "left_anti")
        .groupBy("group_id")
        .count()
    )
    return (
        group_stats.join(error_stats, "group_id", "left")
        .join(unmatched_counts, "group_id", "left")
        .selectExpr(
            *group_stats.columns[:-1],
            "coalesce(error_count, 0) AS error_count",
            "coalesce(count, 0) AS unexplained_rows",
            "top_column",
            "failure_share",
        )
    )
