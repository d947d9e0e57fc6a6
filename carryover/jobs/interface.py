"""A unified view of the interface tables: pre-existing rows plus rows loaded from the workspace."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from carryover.jobs.layouts import BY_IMPORT_STATUS
from carryover.operators.frames import union_all
from carryover.plans.load import INTERFACES
from carryover.session import run_concurrently
from carryover.sources.schemas import SCHEMAS
from carryover.sources.tables import Tables
from carryover.sources.workspace import Workspace

# SQL expressions that add the common interface key columns missing from each table.
_KEY_COLUMNS = {
    "interface_rows": (),
    **{
        spec.table: (
            f"'{spec.record_type}' AS record_type",
            f"{spec.id_column} AS interface_id",
        )
        for spec in INTERFACES
    },
}


def read_interface_rows(tables: Tables) -> DataFrame:
    """Union all interface tables in a directory or workspace using the ``interface_rows`` schema."""
    populated_tables = [
        spec.table
        for spec in INTERFACES
        if isinstance(tables, Workspace) and tables.paths(spec.table)
    ]
    keyed_dfs = (
        tables.read(table).selectExpr("*", *_KEY_COLUMNS[table])
        for table in ("interface_rows", *populated_tables)
    )
    columns = SCHEMAS["interface_rows"].names
    return union_all(
        df.selectExpr(*filter(df.columns.__contains__, columns)) for df in keyed_dfs
    )


def rewrite_pending(
    workspace: Workspace, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the interface table partitions that may contain pending rows.

    Its input always includes ``record_type`` and ``interface_id``. It must leave non-pending rows unchanged.
    """

    def rewrite_table(table: str) -> None:
        df = workspace.take(table, BY_IMPORT_STATUS, {"pending"}).selectExpr(
            "*", *_KEY_COLUMNS[table]
        )
        workspace.append(table, transform(df), BY_IMPORT_STATUS.column)

    run_concurrently(
        workspace.spark,
        *[
            partial(rewrite_table, table)
            for table in _KEY_COLUMNS
            if workspace.paths(table)
        ],
    )
