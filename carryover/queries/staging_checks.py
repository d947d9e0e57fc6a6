"""Queries that monitor conversion progress and data quality in the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.jobs.process import load
from carryover.jobs.reconcile import reconcile
from carryover.jobs.steps import run_step
from carryover.jobs.validate import validate
from carryover.operators.frames import tagged_union
from carryover.plans.staging import Staging
from carryover.queries.common import (
    CUTOVER_SETTINGS,
    read,
    read_staging,
    read_target,
    trial,
)
from carryover.reports import dependencies, staging_health
from carryover.settings import Settings


def conversion_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged lines by vendor and status, with subtotals."""
    return staging_health.summarize_progress(*read(spark, folder, "staged_lines"))


def staging_state_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rows that violate the conversion's state invariants."""
    return staging_health.find_state_violations(read_staging(spark, folder))


def status_transitions(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Dry-run the reconcile, validate and load steps in order and count each step's status transitions."""
    workspace = trial(spark, folder)
    transitions_by_step = {}
    for step in (reconcile, validate, load):
        before = Staging.read(workspace)
        run_step(workspace, settings, step)
        transitions_by_step[step.__name__] = staging_health.count_status_transitions(
            before, Staging.read(workspace)
        )
    return tagged_union("step", transitions_by_step)


def half_loaded_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """List shipments that were partially loaded into the interface, with the quantity not loaded."""
    return staging_health.find_partially_loaded_shipments(read_staging(spark, folder))


def staging_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """List staged values that exceed their column width and would be rejected by the database."""
    return staging_health.find_oversized_values(read_staging(spark, folder))


def stored_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored error messages by pattern to identify the most common failures."""
    return staging_health.count_error_patterns(read_staging(spark, folder))


def split_header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnose shipments staged with multiple headers, whose lines can never pass validation."""
    return staging_health.find_multi_header_shipments(read_staging(spark, folder))


def stale_target_ids(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Before loading, find validated rows whose stored target ids no longer match the master data."""
    return staging_health.find_stale_ids(
        read_staging(spark, folder), read_target(spark, folder, settings)
    )


def reprocess_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shipments that re-extracting the marked shipments can affect through shared orders."""
    return dependencies.find_reprocess_impact(
        read_staging(spark, folder), *read(spark, folder, "legacy_transactions")
    )
