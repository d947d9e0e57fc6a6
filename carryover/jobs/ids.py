"""Allocate ids using high-water marks so they are never reused, even after rows are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.jobs.interface import read_interface_rows
from carryover.jobs.layouts import BY_STATUS, write_staged_rows
from carryover.operators.frames import union_all
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    RECORD_TYPES,
    STAGING_TABLE,
)
from carryover.sources.tables import Tables
from carryover.sources.workspace import PartitionSpec, Workspace, WriteResult


def max_row_id(tables: Tables, table: str) -> int:
    """Return the maximum row id in a staging table, or 0 if it is empty."""
    if not tables.paths(table):
        return 0
    ((max_id,),) = (
        tables.read_as_stored(table).selectExpr("coalesce(max(row_id), 0)").collect()
    )
    return max_id


def append_staged_rows(
    workspace: Workspace,
    record_type: str,
    df: DataFrame,
    partition_spec: PartitionSpec = BY_STATUS,
) -> WriteResult:
    """Append rows to a staging table, assigning row ids above its high-water mark.

    Row ids only need to be unique, so they are generated without a shuffle. They are stable once written,
    and a retried task stays within its own block of ids.
    """
    table = STAGING_TABLE[record_type]
    last_id = get_row_id_high_water_mark(workspace, record_type)
    numbered_df = df.withColumn(
        "row_id", F.monotonically_increasing_id() + (last_id + 1)
    )
    write_result = workspace.append(
        table, numbered_df, partition_spec.column, last=F.max("row_id")
    )
    record_high_water_mark(workspace, f"{table}.row_id", write_result.metrics["last"])
    return write_result


def get_row_id_high_water_mark(workspace: Workspace, record_type: str) -> int:
    """Return the highest row id ever used in a staging table. An adopted table is scanned once to initialize it."""
    table = STAGING_TABLE[record_type]
    mark_key = f"{table}.row_id"
    if mark_key not in workspace.state.marks:
        workspace.state.marks[mark_key] = max_row_id(workspace, table)
    return workspace.state.marks[mark_key]


def retain_staged_rows(workspace: Workspace, record_type: str, df: DataFrame) -> None:
    """Overwrite a staging table with a subset of its rows; the ids of deleted rows are not reused."""
    get_row_id_high_water_mark(workspace, record_type)
    workspace.keep(STAGING_TABLE[record_type])
    write_staged_rows(workspace, record_type, df)


def get_interface_id_high_water_marks(workspace: Workspace) -> dict[str, int]:
    """Return the highest interface id per record type across staging, the interface and earlier allocations."""
    header_id = INTERFACE_ID[HEADER]
    line_id = INTERFACE_ID[LINE]
    used_ids_df = union_all(
        [
            workspace.read_as_stored(STAGING_TABLE[HEADER]).select(header_id),
            workspace.read_as_stored(STAGING_TABLE[LINE]).select(header_id, line_id),
            read_interface_rows(workspace).selectExpr(
                f"greatest({header_id}, if(record_type = '{HEADER}', interface_id, NULL)) AS {header_id}",
                f"if(record_type = '{LINE}', interface_id, NULL) AS {line_id}",
            ),
        ]
    )
    (max_stored_ids,) = used_ids_df.agg(
        F.max(header_id).alias(HEADER), F.max(line_id).alias(LINE)
    ).collect()
    return {
        record_type: _max_id(
            max_stored_ids[record_type],
            workspace.state.marks.get(INTERFACE_ID[record_type]),
        )
        for record_type in RECORD_TYPES
    }


def get_group_id_high_water_mark(workspace: Workspace) -> int:
    """Return the highest import group id across the interface and earlier allocations, or 0 if there is none."""
    ((max_stored_id,),) = (
        read_interface_rows(workspace).agg(F.max("group_id")).collect()
    )
    return _max_id(max_stored_id, workspace.state.marks.get("group_id"))


def record_high_water_mark(
    workspace: Workspace, id_column: str, max_id: int | None
) -> None:
    """Advance an id column's high-water mark to at least ``max_id``."""
    if max_id is not None:
        workspace.state.marks[id_column] = _max_id(
            max_id, workspace.state.marks.get(id_column)
        )


def _max_id(*ids: int | None) -> int:
    return max((value for value in ids if value is not None), default=0)
