"""Queries that extract legacy data into staging and keep it up to date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.jobs import extract as jobs
from carryover.jobs import upkeep
from carryover.jobs.audit import WORK
from carryover.jobs.steps import run_step
from carryover.operators.frames import create_literal_df, union_all
from carryover.plans import extract as plan
from carryover.plans.id_ranges import (
    InvalidSettingError,
    get_configured_range_count,
    count_rows_per_range,
    split_conversion_ids,
)
from carryover.plans.legacy import LegacyTables, get_open_po_lines
from carryover.plans.staging import (
    HEADER,
    LINE,
    RECORD_TYPES,
    SHIPMENT,
    STAGING_TABLE,
    Staging,
)
from carryover.queries.common import CUTOVER_SETTINGS, read, trial, with_old_row_ids
from carryover.settings import Settings
from carryover.sources.schemas import (
    PO_LINE_KEY,
    po_line_attributes,
    shipment_attributes,
    transaction_attributes,
)
from carryover.sources.workspace import Workspace, open_tables

log = logging.getLogger(__name__)


def extract_receipts(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Rebuild the work table and both staging tables; return the staged headers and lines."""
    workspace = Workspace.scratch(spark, folder)
    run_step(workspace, settings, jobs.extract)
    return Staging.read(workspace).records(
        SHIPMENT,
        "conversion_id",
        "transaction_id",
        "vendor_num",
        "vendor_site_code",
        "receipt_quantity",
        "item_id",
        "from_organization_id",
        "to_organization_id",
        "destination_type_code",
        "process_status",
        "process_stage",
        *shipment_attributes("_11i"),
        *transaction_attributes("_11i_txn"),
        *po_line_attributes("_r12_txn"),
    )


def extract_work_rows(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Extract all legacy receipts for open, converted PO lines into the work table."""
    workspace = Workspace.scratch(spark, folder)
    with workspace.transaction():
        jobs.stage_work_rows(workspace, settings)
    return workspace.read("work_rows").select(
        "conversion_id",
        "transaction_id",
        SHIPMENT,
        "shipment_line_id",
        *PO_LINE_KEY,
        "po_number",
        "po_distribution_num",
        "vendor_num",
        "vendor_name",
        "ship_to_location_code",
        "payment_terms",
        "employee_number",
        "employee_name",
        "receipt_quantity",
    )


def quarantined_work_rows(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """List the receipts that extraction quarantines because their PO line has multiple distributions."""
    legacy = LegacyTables.read(open_tables(spark, folder))
    work_rows = plan.work_rows(
        legacy, get_open_po_lines(legacy.po_lines).where(settings.in_range)
    )
    return work_rows.where(~plan.has_unambiguous_distribution()).select(
        "conversion_id",
        "transaction_id",
        SHIPMENT,
        *PO_LINE_KEY,
        "po_number",
        "distribution_count",
        "receipt_quantity",
    )


def extract_receipt_lines(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Stage the latest receipt of every open PO line, with its legacy names and codes."""
    workspace = Workspace.scratch(spark, folder)
    with workspace.transaction():
        jobs.stage_work_rows(workspace, settings)
        jobs.stage_lines(workspace, workspace.read("work_rows"))
    return workspace.read("staged_lines").select(
        "conversion_id",
        SHIPMENT,
        "shipment_line_id",
        "transaction_id",
        "transaction_date",
        *PO_LINE_KEY,
        "po_number",
        "po_line_num",
        "shipment_num",
        "po_distribution_num",
        "vendor_num",
        "vendor_name",
        "vendor_site_code",
        "employee_number",
        "employee_name",
        "category",
        "location_code",
        "deliverto",
        "reason_name",
        "receipt_quantity",
        "uom",
        "process_status",
        "process_stage",
    )


def extract_receipt_headers(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Stage the distinct headers of all shipments that have an extracted line."""
    workspace = Workspace.scratch(spark, folder)
    with workspace.transaction():
        jobs.extract(workspace, settings)
    return workspace.read("staged_headers").select(
        SHIPMENT,
        "conversion_id",
        "last_update_date",
        "vendor_num",
        "vendor_name",
        "vendor_site_code",
        "ship_to_location_id",
        "ship_to_location_code",
        "ship_to_organization_id",
        "payment_terms",
        "employee_number",
        "employee_name",
        "attribute9_11i",
        "process_status",
        "process_stage",
    )


def extract_incremental(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Append the receipts and shipments that are not yet staged; return the appended rows."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, jobs.extract_new)

    def read_appended_rows(table: str) -> DataFrame:
        return workspace.read(
            table,
            sorted(set(workspace.paths(table)) - set(workspace.sources.paths(table))),
        )

    return Staging(
        *[
            read_appended_rows(STAGING_TABLE[record_type])
            for record_type in RECORD_TYPES
        ]
    ).records(
        SHIPMENT,
        "conversion_id",
        "transaction_id",
        "vendor_num",
        "vendor_site_code",
        "ship_to_location_code",
        "receipt_quantity",
    )


def reextract_marked(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Replace shipments marked RE-PROCESS with re-extracted rows; return all resulting staged rows."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, jobs.reextract)
    return with_old_row_ids(workspace).records(
        "old_row_id",
        SHIPMENT,
        "conversion_id",
        "transaction_id",
        "vendor_site_code",
        "receipt_quantity",
        "process_status",
    )


def plan_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split the conversion ids into the configured number of ranges, for each run mode."""
    masters, po_lines, headers = read(
        spark, folder, "target_masters", "converted_po_lines", "staged_headers"
    )
    empty_df = create_literal_df(
        spark,
        [],
        "run_mode string, range_no int, from_id bigint, to_id bigint, row_count bigint",
    )
    try:
        range_count = get_configured_range_count(masters)
    except InvalidSettingError as error:
        log.error("No ranges planned: %s", error)
        return empty_df

    def build_ranges(rows: DataFrame, *modes: str) -> DataFrame:
        split = split_conversion_ids(rows, range_count)
        run_mode = F.explode(F.lit(list(modes))).alias("run_mode")
        return (
            count_rows_per_range(rows, split).select(run_mode, "*")
            if split
            else empty_df
        )

    return union_all(
        [
            build_ranges(po_lines, "EXTRACT"),
            build_ranges(headers, "VALIDATE", "PROCESS"),
        ]
    )


def extract_by_ranges(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Extract with a commit after each conversion id range; return the inserted row counts per range."""
    workspace = Workspace.scratch(spark, folder)
    try:
        completed_ranges = list(jobs.extract_by_ranges(workspace, settings))
    except InvalidSettingError as error:
        log.error("No ranges extracted: %s", error)
        completed_ranges = []
    lower_bounds = F.lit([id_range.low for id_range in completed_ranges]).cast(
        "array<bigint>"
    )
    audit_entries = workspace.read("audit").where("outcome = 'ok'")
    entries_by_range = audit_entries.groupBy(
        F.array_position(lower_bounds, F.col("from_id")).cast("int").alias("range_no"),
        "from_id",
        "to_id",
    )
    return entries_by_range.agg(
        *[
            F.expr(f"sum(if(record_type = '{kind}', record_count, 0)) AS {kind}_rows")
            for kind in (WORK, LINE, HEADER)
        ]
    )


def merge_staging_refresh(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Merge a new extract into the staged lines; return the action taken for each PO line."""
    return upkeep.refresh_lines(trial(spark, folder), settings)


def mark_for_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Mark shipments stuck in load_error as RE-PROCESS, unless some of their rows are loaded already."""
    return upkeep.mark_stuck_shipments(trial(spark, folder))


def merge_split_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a shipment's headers if they all match; return one row per header of multi-header shipments."""
    return upkeep.merge_split_headers(trial(spark, folder))
