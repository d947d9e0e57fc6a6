"""Table partitioning schemes that let each step rewrite only the partitions it can modify."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.operators.ranges import EvenSplit
from carryover.plans.staging import STAGING_TABLE
from carryover.sources.workspace import PartitionSpec, Workspace, WriteResult

OTHER = "other"

STATUS_PARTITIONS = {name: name.lower().replace(" ", "_") for name in status.KNOWN}


def status_partition_sql(column: str) -> str:
    """Build a SQL expression that maps a status column to its partition value, ignoring case."""
    cases = " ".join(
        f"WHEN '{name.upper()}' THEN '{partition}'"
        for name, partition in STATUS_PARTITIONS.items()
    )
    return f"CASE upper({column}) {cases} ELSE '{OTHER}' END"


BY_STATUS = PartitionSpec("status", status_partition_sql("process_status"))
BY_IMPORT_STATUS = PartitionSpec(
    "import_status",
    f"if(upper(processing_status_code) = 'PENDING', 'pending', '{OTHER}')",
)
BY_OUTCOME = PartitionSpec("part", "outcome")


def range_layout(split: EvenSplit, condition: str) -> PartitionSpec:
    """Build a spec that partitions rows matching a SQL condition by conversion id range start; the rest go to ``OTHER``."""
    is_eligible = (
        f"({condition}) AND conversion_id BETWEEN {split.low} AND {split.covered.high}"
    )
    range_start = (
        f"string(conversion_id - pmod(conversion_id - ({split.low}), {split.width}))"
    )
    return PartitionSpec(
        f"ids_{split.low}_{split.width}_{split.parts}",
        f"if({is_eligible}, {range_start}, '{OTHER}')",
    )


def partitions_for_statuses(*statuses: str) -> set[str]:
    """Return the ``BY_STATUS`` partition values for the given statuses."""
    return {STATUS_PARTITIONS[name] for name in statuses}


def partitions_for_rows(rows: DataFrame) -> set[str]:
    """Return the distinct ``BY_STATUS`` partition values of the given staged rows."""
    return set(rows.agg(F.collect_set(BY_STATUS.column)).first()[0])


def detach_staged_partitions(
    workspace: Workspace, record_type: str, partitions: Collection[str]
) -> DataFrame:
    """Detach at least the given status partitions from staging and return their rows to rewrite with ``write_staged_rows``."""
    return workspace.take(STAGING_TABLE[record_type], BY_STATUS, partitions)


def write_staged_rows(
    workspace: Workspace, record_type: str, rows: DataFrame, **metrics: Column
) -> WriteResult:
    """Append rows to a staging table, partitioned by status."""
    return workspace.append(
        STAGING_TABLE[record_type], rows, BY_STATUS.column, **metrics
    )
