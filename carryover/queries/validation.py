"""Queries that run validation end to end or one stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs import validate as jobs
from carryover.jobs.steps import run_step
from carryover.plans import attributes
from carryover.plans.staging import SHIPMENT, Staging
from carryover.plans.target import Target
from carryover.plans.validate import (
    HEADER_RESULT_COLUMNS,
    LINE_RESULT_COLUMNS,
    STATUS_COLUMNS,
    summarize_shipments,
)
from carryover.queries.common import CUTOVER_SETTINGS, read, trial
from carryover.settings import Settings
from carryover.sources.schemas import shipment_attributes, transaction_attributes


def validate_receipts(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Map and validate all pending rows, failing the whole shipment on any error. Return one row per staged row."""
    workspace = trial(spark, folder)
    run_step(workspace, settings, jobs.validate)
    return Staging.read(workspace).records("row_id", SHIPMENT, *STATUS_COLUMNS)


def validate_headers(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Run every header rule on the pending headers and return their target ids and all error messages."""
    workspace = trial(spark, folder)
    with workspace.transaction():
        headers = jobs.validate_staged_headers(workspace, Target(workspace, settings))
    return headers.select("row_id", SHIPMENT, *HEADER_RESULT_COLUMNS)


def validate_lines(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Run every line rule on the pending lines, after header validation but before failure propagation."""
    workspace = trial(spark, folder)
    with workspace.transaction():
        lines = jobs.validate_staged_lines(workspace, Target(workspace, settings))
    return lines.select("row_id", SHIPMENT, *LINE_RESULT_COLUMNS)


def assign_interface_ids(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Assign new consecutive interface ids to pending headers and lines, and copy each header's id to its lines."""
    workspace = trial(spark, folder)
    with workspace.transaction():
        with_ids = jobs.assign_interface_ids(workspace, settings)
    records = with_ids.records(
        "row_id", SHIPMENT, "header_interface_id", "interface_transaction_id"
    )
    return records.join(
        summarize_shipments(Staging(workspace.read("staged_headers"), with_ids.lines)),
        SHIPMENT,
    ).select(
        "record_type",
        "row_id",
        SHIPMENT,
        "header_count",
        F.coalesce("interface_transaction_id", "header_interface_id").alias(
            "interface_id"
        ),
        "header_interface_id",
    )


def derive_header_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the target attributes of the pending headers from their legacy attributes."""
    (headers,) = read(spark, folder, "staged_headers")
    derived = attributes.derive_header_attributes(headers.where(status.is_pending()))
    return derived.select("row_id", *shipment_attributes("_r12"))


def derive_line_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Map the transaction attributes of the pending lines to the target attribute columns."""
    (lines,) = read(spark, folder, "staged_lines")
    derived = attributes.derive_line_attributes(lines.where(status.is_pending()))
    return derived.select("row_id", *transaction_attributes("_r12_txn"))
