"""Default settings and helpers shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.jobs.ids import max_row_id
from carryover.plans.staging import STAGING_TABLE, Staging, run_for_record_types
from carryover.plans.target import Target
from carryover.settings import Settings
from carryover.sources.workspace import Workspace, open_tables

# Default query settings: the cutover run, covering all conversion ids.
CUTOVER_SETTINGS = Settings(run_time=datetime(2024, 6, 28, 12))


def read(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read the named tables from a folder."""
    return list(map(open_tables(spark, folder).read, tables))


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Read the staged headers and lines from a folder."""
    return Staging.read(open_tables(spark, folder))


def read_target(spark: SparkSession, folder: str, settings: Settings) -> Target:
    """Return a ``Target`` backed by the tables in a folder."""
    return Target(open_tables(spark, folder), settings)


def trial(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace initialized with a folder's staging and interface rows."""
    return Workspace.scratch(spark, folder).adopt_progress()


def with_old_row_ids(workspace: Workspace) -> Staging:
    """Read a trial run's staging with ``old_row_id``: the row id for pre-existing rows, null for new rows."""

    def read_with_old_row_id(record_type: str) -> DataFrame:
        table = STAGING_TABLE[record_type]
        is_existing = F.col("row_id") <= max_row_id(workspace.sources, table)
        return workspace.read(table).withColumn(
            "old_row_id", F.when(is_existing, F.col("row_id"))
        )

    return Staging(*run_for_record_types(workspace.spark, read_with_old_row_id))
