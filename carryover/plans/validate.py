"""Validate staged rows against the target, assign interface ids, and propagate failures within each shipment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.text import empty_to_null, concat_text
from carryover.operators.frames import union_all
from carryover.operators.groups import aggregate_per_key, hint_sort_merge
from carryover.operators.lineage import materialize
from carryover.operators.ordered import assign_sequential_ids
from carryover.plans.attributes import derive_header_attributes, derive_line_attributes
from carryover.plans.lookups import (
    HEADER_RULES,
    LINE_RULES,
    ORDER_RULES,
    ValidationRule,
    apply_rules,
)
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    SHIPMENT,
    Staging,
    run_for_record_types,
    update_where,
    append_error_message,
    without_attributes,
)
from carryover.plans.target import Target
from carryover.sources.schemas import MESSAGE_WIDTH
from carryover.sources.tables import empty_strings_to_null

# Error messages for checks other than lookups.
PURCHASING_CLOSED = " |Purchasing Period Not Open for the date "
INVENTORY_CLOSED = " |Inventory Accounting period Not Open for the date "
HEADER_FAILED = " Header Failed Validation |"
NO_UNIQUE_HEADER = "Unexpected Error while setting header_interface_id"
FAILED_WITH_SHIPMENT = {
    HEADER: " |Corresponding line(s) failed validation",
    LINE: " |One or More line(s) failed validation for this Header",
}

ROW_COLUMNS = ("row_id", SHIPMENT, "header_interface_id")
STATUS_COLUMNS = ("process_status", "process_stage", "error_message")


def _get_output_columns(rules: Sequence[ValidationRule]) -> list[str]:
    return [name for rule in rules for name in rule.fills]


# Staging columns populated by ``check_headers`` and ``check_lines_alone``.
HEADER_RESULT_COLUMNS = (
    *STATUS_COLUMNS,
    *_get_output_columns(HEADER_RULES),
    "ship_to_organization_id_r12",
    "org_id_r12",
    "created_by",
)
LINE_RESULT_COLUMNS = (
    *STATUS_COLUMNS,
    *_get_output_columns(LINE_RULES),
    "from_organization_id_r12",
    "to_organization_id_r12",
    "org_id_r12",
    "user_id_r12",
)


def _build_error_messages(
    target: Target, rules: Sequence[ValidationRule]
) -> list[Column]:
    run_date = F.upper(F.date_format(target.now.cast("date"), "dd-MMM-yy"))
    period_checks = {
        PURCHASING_CLOSED: target.context.purchasing_open,
        INVENTORY_CLOSED: target.context.inventory_open,
    }
    period_errors = [
        F.concat(F.lit(message), run_date)
        for message, is_open in period_checks.items()
        if not is_open
    ]
    return [*period_errors, *[F.col(rule.error_column) for rule in rules]]


def _resolve_organization_id(target: Target, legacy_column: str) -> Column:
    """Map any non-null legacy organization to the run's single organization; otherwise keep the existing id."""
    existing_id = F.col(f"{legacy_column}_r12")
    return F.when(F.isnotnull(legacy_column), target.id("organization_id")).otherwise(
        existing_id
    )


def _with_validation_status(
    rows: DataFrame, message: Column, **values: Column
) -> DataFrame:
    updated_df = rows.withColumns(
        {
            "error_message": empty_to_null(F.substring(message, 1, MESSAGE_WIDTH)),
            **values,
        }
    )
    process_status = F.when(F.isnull("error_message"), status.VALIDATED).otherwise(
        status.VALIDATION_ERROR
    )
    return updated_df.withColumns(
        {
            "process_status": process_status,
            "process_stage": F.lit(status.VALIDATION_STAGE),
        }
    )


def check_headers(headers: DataFrame, target: Target) -> DataFrame:
    """Apply all header rules, collecting every error for a row in one pass. Sets ``HEADER_RESULT_COLUMNS``."""
    return _with_validation_status(
        apply_rules(headers, target, *HEADER_RULES),
        concat_text(*_build_error_messages(target, HEADER_RULES)),
        ship_to_organization_id_r12=_resolve_organization_id(
            target, "ship_to_organization_id"
        ),
        org_id_r12=target.id("org_id"),
        created_by=target.id("user_id"),
    )


def check_lines_alone(lines: DataFrame, target: Target) -> DataFrame:
    """Apply all header-independent line rules. Sets ``LINE_RESULT_COLUMNS`` and drops the attribute columns."""
    organization_ids = {
        "to_organization_id_r12": _resolve_organization_id(target, "to_organization_id")
    }
    if target.context.org_id is not None:
        organization_ids["from_organization_id_r12"] = _resolve_organization_id(
            target, "from_organization_id"
        )
    # Run the master data lookups first so that later joins shuffle the resolved ids instead of the names.
    master_rules = [rule for rule in LINE_RULES if rule not in ORDER_RULES]
    return _with_validation_status(
        apply_rules(
            apply_rules(without_attributes(lines), target, *master_rules),
            target,
            *ORDER_RULES,
        ),
        concat_text(*_build_error_messages(target, LINE_RULES)),
        org_id_r12=target.id("org_id"),
        user_id_r12=target.id("user_id"),
        **organization_ids,
    )


def summarize_shipments(staging: Staging) -> DataFrame:
    """Aggregate validation status per shipment from all headers and the checked lines.

    Returns ``header_count``, ``header_failed``, ``sole_header_id`` (the interface id, meaningful when there is
    exactly one header) and ``shipment_failed`` (whether any line fails, directly or because of its header).
    """
    is_header = F.col("record_type") == HEADER
    is_failed = status.has_exact_status(status.VALIDATION_ERROR)
    header_count = F.count_if(is_header)
    return aggregate_per_key(
        staging.records(SHIPMENT, "header_interface_id", "process_status"),
        [SHIPMENT],
        header_count.alias("header_count"),
        F.bool_or(is_header & is_failed).alias("header_failed"),
        F.max(F.when(is_header, F.col("header_interface_id"))).alias("sole_header_id"),
        (F.bool_or(~is_header) & (F.bool_or(is_failed) | (header_count != 1))).alias(
            "shipment_failed"
        ),
    )


def inherited_header_id() -> Column:
    """For a line joined to ``summarize_shipments``, return its header's id if unique, else the existing id."""
    return F.expr("if(header_count = 1, sole_header_id, header_interface_id)")


def validate_parent_header(lines: DataFrame) -> DataFrame:
    """Fail checked lines, joined to ``summarize_shipments``, unless they have exactly one header and it passed."""
    combined_errors = concat_text(
        F.when(F.col("header_failed"), HEADER_FAILED), F.col("error_message")
    )
    message = F.when(F.col("header_count") == 1, combined_errors).otherwise(
        NO_UNIQUE_HEADER
    )
    return _with_validation_status(
        lines, message, header_interface_id=inherited_header_id()
    )


def _apply_shipment_failure(rows: DataFrame, record_type: str) -> DataFrame:
    return update_where(
        rows,
        F.col("shipment_failed") & status.has_exact_status(status.VALIDATED),
        process_status=status.VALIDATION_ERROR,
        error_message=append_error_message(FAILED_WITH_SHIPMENT[record_type]),
    )


def propagate_shipment_failures(
    checked: Staging, unchecked: Staging, remaining_headers: DataFrame
) -> tuple[Staging, Staging]:
    """Fail all validated rows of a shipment if any of its lines fails, since shipments are received atomically.

    ``checked`` holds the rows checked in this run. ``unchecked`` holds other rows, including all that previously
    passed or failed validation. Both are returned updated. ``remaining_headers`` holds the headers in neither.
    """

    def union_statuses(*dfs: DataFrame) -> DataFrame:
        return union_all(
            rows.selectExpr(*ROW_COLUMNS, "process_status") for rows in dfs
        )

    headers = union_statuses(checked.headers, unchecked.headers, remaining_headers)
    lines = union_statuses(
        checked.lines,
        unchecked.lines.where(status.has_exact_status(status.VALIDATION_ERROR)),
    )
    summary_df = materialize(summarize_shipments(Staging(headers, lines)))
    failed_shipments = summary_df.where("shipment_failed").select(
        SHIPMENT, "shipment_failed"
    )

    def apply_failures(rows: Staging, joined: Staging) -> Staging:
        return Staging.of(
            lambda kind: _apply_shipment_failure(joined[kind], kind).selectExpr(
                *rows[kind].columns
            )
        )

    with_summary = checked.map(
        lambda rows: rows.join(hint_sort_merge(summary_df), SHIPMENT)
    )
    return (
        apply_failures(
            checked,
            Staging(with_summary.headers, validate_parent_header(with_summary.lines)),
        ),
        apply_failures(
            unchecked,
            unchecked.map(lambda rows: rows.join(failed_shipments, SHIPMENT, "left")),
        ),
    )


def merge_results(staged: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join staged rows to ``results`` on ``row_id``, overwriting shared columns with the result values."""
    return staged.drop(*[name for name in results.columns if name != "row_id"]).join(
        hint_sort_merge(results), "row_id"
    )


def apply_row_level_rules(
    rows: DataFrame, record_type: str, target: Target, last_id: int
) -> DataFrame:
    """Return the row-level validation results and a new interface id for each staged row.

    The inputs to the lookups and id assignment are pruned to the required columns.
    """
    check_rows, result_columns = (
        (check_headers, HEADER_RESULT_COLUMNS)
        if record_type == HEADER
        else (check_lines_alone, LINE_RESULT_COLUMNS)
    )
    checked_df = check_rows(empty_strings_to_null(rows), target).selectExpr(
        *ROW_COLUMNS, *result_columns
    )
    return assign_sequential_ids(
        checked_df, "row_id", INTERFACE_ID[record_type], last_id + 1, rows
    )


def apply_validation_results(
    rows: DataFrame, record_type: str, results: DataFrame
) -> DataFrame:
    """Derive target attributes for full-width staged rows and merge in their validation results."""
    derive_attributes = (
        derive_header_attributes if record_type == HEADER else derive_line_attributes
    )
    return merge_results(derive_attributes(rows), results)


def validate_staging(
    staging: Staging,
    remaining_headers: DataFrame,
    predicate: Column,
    target: Target,
    last_ids: Mapping[str, int],
) -> Staging:
    """Validate and assign ids to rows matching ``predicate``; return all rows after ``propagate_shipment_failures``."""
    selected = staging.where(predicate)
    checked = run_for_record_types(
        staging.lines.sparkSession,
        lambda kind: materialize(
            apply_row_level_rules(selected[kind], kind, target, last_ids[kind])
        ),
    )
    results, unchecked = propagate_shipment_failures(
        Staging(*checked), staging.where(~predicate), remaining_headers
    )
    return Staging.of(
        lambda kind: apply_validation_results(
            selected[kind], kind, results[kind]
        ).unionByName(unchecked[kind])
    )
