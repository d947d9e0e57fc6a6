"""Queries for sizing the conversion and partitioning it into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.queries.common import read
from carryover.reports import dependencies, sizing


def independent_conversion_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group orders into batches that can be converted independently without splitting any shipment."""
    return dependencies.assign_conversion_batches(
        *read(spark, folder, "legacy_transactions")
    )


def approx_conversion_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of shipments, orders and PO schedules per month and overall."""
    return sizing.estimate_monthly_volumes(*read(spark, folder, "legacy_transactions"))


def approx_entry_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate receipt entry lag percentiles per vendor, to decide how long to wait before the final extract."""
    return sizing.estimate_entry_lags(*read(spark, folder, "legacy_transactions"))


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys among the vendors, sites, locations, orders and shipments in the legacy transactions."""
    return sizing.find_hot_keys(*read(spark, folder, "legacy_transactions"))


def approx_balanced_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the conversion ids into 12 ranges with approximately equal receipt counts."""
    return sizing.compute_balanced_ranges(
        *read(spark, folder, "converted_po_lines", "legacy_transactions")
    )
