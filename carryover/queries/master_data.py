"""Queries for preparing the target's master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.jobs.upkeep import rebuild_crosswalk
from carryover.queries.common import CUTOVER_SETTINGS, read_staging, read_target
from carryover.reports import master_data
from carryover.settings import Settings
from carryover.sources.workspace import Workspace


def master_crosswalk(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Build the crosswalk from legacy master ids to target ids, with the dependent transaction count for each."""
    return rebuild_crosswalk(Workspace.scratch(spark, folder), settings)


def master_data_gaps(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Rank missing and ambiguous target master records by the number of pending shipments they block."""
    return master_data.rank_gaps_by_impact(
        read_staging(spark, folder), read_target(spark, folder, settings)
    )


def master_fix_plan(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Greedily select 20 master data fixes, taking the one that unblocks the most shipments at each step."""
    return master_data.plan_master_fixes(
        read_staging(spark, folder), read_target(spark, folder, settings)
    )


def suggest_master_matches(
    spark: SparkSession, folder: str, settings: Settings = CUTOVER_SETTINGS
) -> DataFrame:
    """Suggest fuzzy matches among target vendors and people for names that validation cannot resolve."""
    return master_data.suggest_similar_names(
        read_staging(spark, folder), read_target(spark, folder, settings)
    )
