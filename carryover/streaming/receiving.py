"""Streaming jobs that run while the legacy system is still receiving goods.

Receipt records can arrive weeks late and more than once, so none of these streams sets a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carryover import status
from carryover.functions.dates import SECONDS_PER_DAY, seconds_between
from carryover.jobs.ids import append_staged_rows, get_row_id_high_water_mark
from carryover.operators.frames import conform_to_schema
from carryover.operators.groups import hint_sort_merge
from carryover.plans import extract
from carryover.plans.legacy import LegacyTables, is_receipt, get_open_po_lines
from carryover.plans.staging import LINE
from carryover.plans.target import Target
from carryover.plans.validate import check_headers
from carryover.settings import Settings
from carryover.sources.schemas import PO_LINE_KEY, SCHEMAS, STAGED_LINES
from carryover.sources.workspace import Workspace
from carryover.streaming.sink import (
    Batch,
    Pace,
    upsert_totals,
    compact,
    append_new_rows,
    start_stream,
)


def extract_lines(
    workspace: Workspace, settings: Settings, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert the latest receipt for each open PO line into ``staged_lines``, until validation begins.

    ``latest_receipts`` tracks the latest transaction for each PO line even if it produced no staged line, so an
    older receipt that arrives out of order cannot replace it.
    """
    if (
        not workspace.read("staged_lines")
        .where(status.has_status(*status.LOADED))
        .isEmpty()
    ):
        raise RuntimeError(
            "Some staged lines are loaded already; replacing them could send their receipts twice"
        )
    legacy = LegacyTables.read(workspace)
    join_keys = list(PO_LINE_KEY)
    partition_spec = pace.blocks_of("po_header_id")

    def process_batch(batch_df: DataFrame) -> None:
        batch_tables = legacy.around(batch_df)
        work_df = extract.work_rows(
            batch_tables,
            get_open_po_lines(batch_tables.po_lines).where(settings.in_range),
        )
        work_batch = Batch.of(
            work_df.where(extract.has_unambiguous_distribution()), partition_spec
        )
        existing_df = workspace.read_part(
            "latest_receipts", partition_spec, work_batch.parts
        ).toDF(*join_keys, "known_id")
        latest_ids_df = work_batch.rows.groupBy(*join_keys).agg(
            F.max("transaction_id").alias("transaction_id")
        )
        newer_ids_df = latest_ids_df.join(existing_df, join_keys, "left").where(
            "known_id IS NULL OR known_id < transaction_id"
        )
        upsert_batch = Batch.of(newer_ids_df.drop("known_id"), partition_spec)

        def take_unchanged_rows(table: str) -> DataFrame:
            return workspace.take(table, partition_spec, upsert_batch.parts).join(
                upsert_batch.rows, join_keys, "left_anti"
            )

        get_row_id_high_water_mark(workspace, LINE)
        workspace.append(
            "latest_receipts",
            take_unchanged_rows("latest_receipts").unionByName(upsert_batch.rows),
            partition_spec.column,
        )
        workspace.append(
            "staged_lines", take_unchanged_rows("staged_lines"), partition_spec.column
        )
        latest_df = work_batch.spread_by("transaction_id").join(
            hint_sort_merge(upsert_batch.rows), "transaction_id", "left_semi"
        )
        lines_df = extract.to_staged_lines(latest_df, legacy.masters)
        append_staged_rows(
            workspace,
            LINE,
            conform_to_schema(lines_df, STAGED_LINES).distinct(),
            partition_spec,
        )

    receipts_df = workspace.sources.stream(
        "legacy_transactions", pace.files_per_batch
    ).where(is_receipt())
    return start_stream(workspace, "extract_lines", receipts_df, process_batch, pace)


def validate_headers(
    workspace: Workspace, settings: Settings, pace: Pace = Pace()
) -> StreamingQuery:
    """Validate headers arriving in the source folder and route them to ``passed_headers`` or ``failed_headers``."""
    target = Target(workspace, settings)
    output_tables = ("passed_headers", "failed_headers")

    def process_batch(batch_df: DataFrame) -> None:
        is_valid = status.has_exact_status(status.VALIDATED)
        workspace.route(
            check_headers(batch_df, target), is_valid, *output_tables, order="row_id"
        )
        for table in output_tables:
            compact(workspace, table)

    headers_df = workspace.sources.stream("staged_headers", pace.files_per_batch)
    pending_df = headers_df.where(status.is_pending() & settings.in_range)
    return start_stream(workspace, "validate_headers", pending_df, process_batch, pace)


def daily_receipts(workspace: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Maintain control totals per day and vendor in ``daily_receipts``; late receipts update their transaction day."""

    def process_batch(batch_df: DataFrame) -> None:
        new_batch, _ = append_new_rows(
            workspace, "counted_receipts", batch_df, pace.blocks_of("transaction_id")
        )
        increments_df = new_batch.rows.select(
            F.col("transaction_date").cast("date").alias("receipt_day"),
            "vendor_id",
            F.lit(1).alias("receipts"),
            F.zeroifnull("quantity").alias("total_quantity"),
            (seconds_between("transaction_date", "creation_date") > SECONDS_PER_DAY)
            .cast("int")
            .alias("late_receipts"),
            F.col("transaction_id").alias("last_transaction_id"),
        )
        aggregations = dict.fromkeys(
            ["receipts", "total_quantity", "late_receipts"], F.sum
        ) | {"last_transaction_id": F.max}
        upsert_totals(
            workspace,
            "daily_receipts",
            increments_df,
            ["receipt_day", "vendor_id"],
            **aggregations,
        )

    receipts_df = workspace.sources.stream(
        "legacy_transactions", pace.files_per_batch
    ).where(is_receipt())
    projected_df = receipts_df.select(*SCHEMAS["counted_receipts"].names)
    return start_stream(workspace, "daily_receipts", projected_df, process_batch, pace)
