"""Progress reports and data quality checks for the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.labels import all_matching_labels, first_matching_label
from carryover.functions.text import empty_to_null, mask_digits, split_error_message
from carryover.operators.frames import tagged_union
from carryover.operators.groups import aggregate_per_key, has_multiple_values
from carryover.plans import lookups
from carryover.plans.staging import (
    HEADER,
    LINE,
    RECORD_TYPES,
    SHIPMENT,
    Staging,
    without_attributes,
)
from carryover.plans.target import Target
from carryover.sources.schemas import ATTRIBUTE_BYTES, TEXT_WIDTHS
from carryover.status import has_status

# A shipment is split into multiple headers when any of these columns differ.
_HEADER_GRAIN = (
    "conversion_id",
    "vendor_num",
    "vendor_site_code",
    "ship_to_location_code",
    "payment_terms",
    "employee_name",
)


def summarize_progress(staged_lines: DataFrame) -> DataFrame:
    """Aggregate staged lines by vendor and status, with subtotals for each and a grand total."""
    line_counts = staged_lines.groupBy(
        F.coalesce("vendor_num", F.lit("none")).alias("vendor_num"),
        status.status_label().alias("status"),
        SHIPMENT,
        "po_header_id",
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(has_status(*status.FAILED)).alias("failed"),
        F.count_if(has_status(status.SUCCESS)).alias("succeeded"),
    )
    totals = line_counts.cube("vendor_num", "status").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct(SHIPMENT).alias("shipments"),
        F.count_distinct("po_header_id").alias("po_count"),
        F.sum("failed").alias("failed_lines"),
        (F.sum("succeeded") / F.sum("lines")).alias("success_share"),
    )
    by_vendor = F.isnotnull("vendor_num")
    by_status = F.isnotnull("status")
    grain = first_matching_label(
        {
            "vendor_status": by_vendor & by_status,
            "vendor": by_vendor,
            "status": by_status,
        },
        "total",
    )
    return totals.select(grain.alias("grain"), "*").fillna(
        "all", ["vendor_num", "status"]
    )


def find_state_violations(staging: Staging) -> DataFrame:
    """Find staged rows in a state that no sequence of runs can produce, returning one row per violation."""
    is_header = F.col("record_type") == HEADER
    is_line = F.col("record_type") == LINE
    records = staging.records(
        "row_id",
        SHIPMENT,
        "transaction_id",
        "header_interface_id",
        "interface_transaction_id",
        "process_status",
        "process_stage",
        "error_message",
    )
    shipment_flags = aggregate_per_key(
        records,
        [SHIPMENT],
        (F.bool_and(is_header) | F.bool_and(is_line)).alias("one_sided"),
        F.bool_or(is_header & has_status(status.NEW, status.VALIDATION_ERROR)).alias(
            "header_behind"
        ),
    ).where("one_sided OR header_behind")
    duplicates = aggregate_per_key(
        staging.lines,
        ["transaction_id"],
        F.min("row_id").alias("first_row_id"),
        F.count("*").alias("copies"),
    ).where("copies > 1")
    has_passed = has_status(*status.PASSED)
    has_message = F.isnotnull("error_message")
    expected_stage = first_matching_label(
        {
            name: has_status(*statuses)
            for name, statuses in status.STATUSES_BY_STAGE.items()
        }
    )
    is_missing_id = F.isnull("header_interface_id") | (
        is_line & F.isnull("interface_transaction_id")
    )
    violations = all_matching_labels(
        {
            "unknown_status": ~has_status(*status.KNOWN),
            "wrong_stage": expected_stage.isNotNull()
            & ~expected_stage.eqNullSafe(F.col("process_stage")),
            "no_message": has_status(status.VALIDATION_ERROR, status.LOAD_ERROR)
            & ~has_message,
            "stray_message": has_passed & has_message,
            "no_interface_id": has_passed & is_missing_id,
            "alone": F.col("one_sided"),
            "ahead_of_header": is_line & has_passed & F.col("header_behind"),
            "repeated": F.col("first_row_id") < F.col("row_id"),
        }
    )
    joined = records.join(shipment_flags, SHIPMENT, "left").join(
        duplicates, "transaction_id", "left"
    )
    return joined.select(
        "record_type", "row_id", F.explode(violations).alias("violation"), SHIPMENT
    )


def count_status_transitions(before: Staging, after: Staging) -> DataFrame:
    """Count rows per status transition in one step, and flag whether each transition is ``allowed``."""
    join_keys = ["record_type", "row_id"]
    old = before.records("row_id", "process_status").select(
        *join_keys, status.status_label().alias("old_status")
    )
    new = after.records("row_id", "process_status").select(
        *join_keys, status.status_label().alias("new_status")
    )
    transitions = (
        old.join(new, join_keys)
        .where("old_status <> new_status")
        .groupBy("record_type", "old_status", "new_status")
    )
    is_allowed = has_status(status.IMPORT_ERROR, status.REPROCESS, column="new_status")
    for old_status, new_statuses in status.STATUS_TRANSITIONS.items():
        is_allowed |= has_status(old_status, column="old_status") & has_status(
            *new_statuses, column="new_status"
        )
    return transitions.agg(F.count("*").alias("row_count")).withColumn(
        "allowed", is_allowed
    )


def find_partially_loaded_shipments(staging: Staging) -> DataFrame:
    """Find shipments that were only partially loaded into the interface, as happens after row-level rejects.

    Rows rejected by the import did reach the interface, so they appear in both the ``loaded_*`` and
    ``refused_*`` counts.
    """
    is_header = F.col("record_type") == HEADER
    has_import_error = has_status(status.IMPORT_ERROR)
    is_loaded = has_status(*status.LOADED) | has_import_error
    shipments = (
        staging.records(SHIPMENT, "process_status", "receipt_quantity")
        .groupBy(SHIPMENT)
        .agg(
            F.count_if(is_header & is_loaded).alias("loaded_headers"),
            F.count_if(is_header & ~is_loaded).alias("other_headers"),
            F.count_if(~is_header & is_loaded).alias("loaded_lines"),
            F.count_if(~is_header & ~is_loaded).alias("other_lines"),
            F.zeroifnull(F.sum(F.when(~is_loaded, F.col("receipt_quantity")))).alias(
                "quantity_behind"
            ),
            F.count_if(is_header & has_import_error).alias("refused_headers"),
            F.count_if(~is_header & has_import_error).alias("refused_lines"),
        )
    )
    return shipments.where(
        "loaded_headers + loaded_lines > 0 AND other_headers + other_lines > 0"
    )


def find_oversized_values(staging: Staging) -> DataFrame:
    """Find staged values that exceed their column width, in characters for text and bytes for attributes."""

    def find_width_violations(df: DataFrame) -> DataFrame:
        text_columns = [name for name in df.columns if name in TEXT_WIDTHS]
        attribute_columns = [
            name for name in df.columns if name.startswith("attribute")
        ]
        widths = [f"length({name})" for name in text_columns] + [
            f"octet_length({name})" for name in attribute_columns
        ]
        limits = [
            f"'{name}', {TEXT_WIDTHS.get(name, ATTRIBUTE_BYTES)}"
            for name in text_columns + attribute_columns
        ]
        structs = ", ".join(
            f"struct({limit}, {width})" for limit, width in zip(limits, widths)
        )
        unpivoted = df.selectExpr(
            "row_id",
            f"inline(array({structs})) AS (column_name, max_width, actual_width)",
        )
        return unpivoted.where("actual_width > max_width")

    return tagged_union(
        "record_type",
        {
            record_type: find_width_violations(staging[record_type])
            for record_type in RECORD_TYPES
        },
    )


def explode_error_messages(staging: Staging) -> DataFrame:
    """Explode each staged row's concatenated error message into one row per error, in the ``remark`` column."""
    errors = staging.records(
        "row_id", SHIPMENT, "process_status", "error_message"
    ).where("error_message IS NOT NULL")
    return errors.withColumn(
        "remark", F.explode(split_error_message(F.col("error_message")))
    )


def count_error_patterns(staging: Staging) -> DataFrame:
    """Count staging errors by message pattern, with digits masked."""
    return (
        explode_error_messages(staging)
        .groupBy(
            "record_type",
            status.status_label().alias("status"),
            mask_digits(F.col("remark")).alias("pattern"),
        )
        .agg(
            F.count("*").alias("pieces"),
            F.count_distinct("row_id").alias("staged_rows"),
            F.count_distinct(SHIPMENT).alias("shipments"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_multi_header_shipments(staging: Staging) -> DataFrame:
    """Find shipments with multiple headers, whose lines cannot pass validation, and list the differing columns."""
    diff_columns = F.array_join(
        all_matching_labels(
            {column: has_multiple_values(column) for column in _HEADER_GRAIN}
        ),
        ",",
    )
    shipments = staging.headers.groupBy(SHIPMENT).agg(
        F.count("*").alias("header_rows"),
        F.count_distinct("conversion_id").alias("conversion_ids"),
        F.coalesce(empty_to_null(diff_columns), F.lit("none")).alias(
            "differing_columns"
        ),
    )
    line_counts = staging.lines.groupBy(SHIPMENT).agg(F.count("*").alias("line_rows"))
    return (
        shipments.where("header_rows > 1")
        .join(line_counts, SHIPMENT, "left")
        .selectExpr(
            SHIPMENT,
            "header_rows",
            "conversion_ids",
            "coalesce(line_rows, 0) AS line_rows",
            "differing_columns",
        )
    )


def find_stale_ids(staging: Staging, target: Target) -> DataFrame:
    """Find target ids on validated rows that differ from the current lookup result, returning both values."""

    def recompute_ids(df: DataFrame, *rules: lookups.LookupRule) -> DataFrame:
        outcome_columns = {rule.fills[0]: rule.outcome_column for rule in rules}
        with_stored_ids = df.withColumns(
            {f"stored_{name}": F.col(name) for name in outcome_columns}
        )
        stack_args = ", ".join(
            f"'{name}', stored_{name}, {name}, {outcome}"
            for name, outcome in outcome_columns.items()
        )
        return lookups.apply_rules(with_stored_ids, target, *rules).selectExpr(
            "row_id",
            f"stack({len(rules)}, {stack_args}) AS (column_name, stored_id, fresh_id, outcome)",
        )

    validated = staging.where(has_status(status.VALIDATED)).map(without_attributes)
    common_rules = (lookups.VENDOR, lookups.VENDOR_SITE, lookups.EMPLOYEE)
    ids_by_record_type = {
        HEADER: recompute_ids(validated.headers, *common_rules),
        LINE: recompute_ids(
            validated.lines, *common_rules, lookups.CATEGORY, lookups.PO_HEADER
        ),
    }
    return tagged_union("record_type", ids_by_record_type).where(
        "NOT stored_id <=> fresh_id"
    )
