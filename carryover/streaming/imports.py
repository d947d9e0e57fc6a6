"""Streaming jobs that run during the target system's import. Late-arriving errors are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carryover import status
from carryover.functions.dates import SECONDS_PER_DAY, seconds_between
from carryover.operators.groups import distinct_keys
from carryover.operators.lineage import materialize
from carryover.plans import reconcile
from carryover.plans.staging import STAGING_TABLE, Staging, run_for_record_types
from carryover.sources.schemas import SCHEMAS
from carryover.sources.workspace import Workspace
from carryover.streaming.sink import (
    Batch,
    Pace,
    upsert_totals,
    compact,
    partition_by_period,
    append_new_rows,
    start_stream,
)


def reconcile_errors(workspace: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Incrementally update the status and error message of staged rows that failed the import.

    A failure propagates only within a header and its lines, so each micro-batch recomputes just the affected headers
    from their accumulated errors and ``import_baseline``, the statuses at the stream's first start. The result is
    therefore independent of arrival order. RECONCILE finalizes the import using the same baseline.
    """
    header_key = "header_interface_id"
    header_spec = pace.blocks_of(header_key)
    interface_spec = pace.blocks_of("interface_id")

    def apply_failures(
        baseline: Staging, errors_df: DataFrame, current: Staging
    ) -> None:
        failures_df = materialize(
            reconcile.propagate_import_failures(
                baseline, reconcile.aggregate_error_messages(errors_df)
            )
        )
        updated = Staging.of(
            lambda record_type: reconcile.apply_import_failures(
                current[record_type], failures_df, record_type
            )
        )
        run_for_record_types(
            workspace.spark,
            lambda record_type: workspace.append(
                STAGING_TABLE[record_type], updated[record_type], header_spec.column
            ),
        )

    def initialize_state() -> None:
        staging = Staging.read_as_stored(workspace)
        failed_df = workspace.sources.read("interface_rows").where(
            status.has_import_status("ERROR")
        )
        workspace.replace(
            "import_baseline",
            staging.records(*SCHEMAS["import_baseline"].names[1:]),
            header_spec.column,
        )
        workspace.replace("failed_interface_rows", failed_df, interface_spec.column)
        for table in ("import_complaints", *STAGING_TABLE.values()):
            workspace.keep(table)
        apply_failures(staging, workspace.read("import_complaints"), staging)

    def process_batch(batch_df: DataFrame) -> None:
        error_batch = Batch.of(reconcile.get_keyed_errors(batch_df), interface_spec)
        failed_df = workspace.read_part(
            "failed_interface_rows", interface_spec, error_batch.parts
        )
        new_batch, existing_df = append_new_rows(
            workspace,
            "import_complaints",
            reconcile.get_applicable_errors(error_batch.rows, failed_df),
            header_spec,
        )
        if not new_batch.parts:
            return
        affected_keys_df = distinct_keys(new_batch.rows, header_key)
        baseline_df = workspace.read_part(
            "import_baseline", header_spec, new_batch.parts
        ).join(affected_keys_df, header_key, "left_semi")
        apply_failures(
            Staging.of(
                lambda record_type: baseline_df.where(
                    F.col("record_type") == record_type
                )
            ),
            existing_df.join(affected_keys_df, header_key, "left_semi").unionByName(
                new_batch.rows
            ),
            Staging.of(
                lambda record_type: workspace.take(
                    STAGING_TABLE[record_type], header_spec, new_batch.parts
                )
            ),
        )

    if not workspace.paths("import_baseline"):
        with workspace.transaction():
            initialize_state()
    errors_df = workspace.sources.stream("import_errors", pace.files_per_batch)
    return start_stream(workspace, "reconcile_errors", errors_df, process_batch, pace)


def error_rates(workspace: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Count distinct errors per column in ``import_error_rates``, over one-hour windows sliding every 15 minutes."""
    errors_df = reconcile.filter_receiving_errors(
        workspace.sources.stream("import_errors", pace.files_per_batch)
    )
    # Messages can be long, so store a hash of each error for deduplication.
    hashed_df = errors_df.dropna(subset="creation_date").select(
        F.sha2(
            F.to_json(
                F.struct(*[F.col(name).cast("string") for name in errors_df.columns])
            ),
            256,
        ).alias("digest"),
        "creation_date",
        "table_name",
        F.coalesce("column_name", F.lit("none")).alias("blamed_column"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_batch, _ = append_new_rows(
            workspace,
            "counted_errors",
            batch_df,
            partition_by_period("creation_date", "yyyy-MM-dd"),
        )
        increments_df = new_batch.rows.select(
            F.window("creation_date", "1 hour", "15 minutes").start.alias(
                "period_start"
            ),
            "blamed_column",
            F.lit(1).alias("error_count"),
            F.col("table_name")
            .eqNullSafe(reconcile.HEADER_TABLE_NAME)
            .cast("int")
            .alias("header_errors"),
            F.col("table_name")
            .eqNullSafe(reconcile.LINE_TABLE_NAME)
            .cast("int")
            .alias("line_errors"),
        )
        aggregations = dict.fromkeys(
            ["error_count", "header_errors", "line_errors"], F.sum
        )
        upsert_totals(
            workspace,
            "import_error_rates",
            increments_df,
            ["period_start", "blamed_column"],
            **aggregations,
        )

    return start_stream(workspace, "error_rates", hashed_df, process_batch, pace)


def feedback(workspace: Workspace, pace: Pace = Pace()) -> StreamingQuery:
    """Append each error raised within a day of its interface row's load to ``import_feedback``, exactly once.

    Either side may arrive first and with unbounded delay, so a stream-stream join could never evict state,
    and all errors for one row would be skewed into a single task. Both sides are stored in a table instead,
    and each micro-batch is joined to the partitions that contain the same IDs.
    """
    join_keys = list(reconcile.INTERFACE_ROW_KEY)
    interface_df = workspace.sources.stream("interface_rows", pace.files_per_batch)
    loads_df = interface_df.selectExpr(*join_keys, "creation_date AS load_time")
    errors_df = reconcile.get_keyed_errors(
        workspace.sources.stream("import_errors", pace.files_per_batch)
    )
    errors_df = errors_df.selectExpr(
        *join_keys, "creation_date AS error_time", "error_message"
    ).dropna(subset="error_time")
    events_df = loads_df.unionByName(errors_df, allowMissingColumns=True).dropna(
        subset=join_keys
    )

    def join_loads_to_errors(
        load_events_df: DataFrame, error_events_df: DataFrame
    ) -> DataFrame:
        load_times_df = load_events_df.where("load_time IS NOT NULL").select(
            *join_keys, "load_time"
        )
        delay = seconds_between("load_time", "error_time")
        joined_df = (
            error_events_df.where("error_time IS NOT NULL")
            .drop("load_time")
            .join(load_times_df, join_keys)
        )
        return joined_df.where(delay.between(0, SECONDS_PER_DAY)).withColumn(
            "delay_seconds", F.floor(delay)
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_batch, existing_df = append_new_rows(
            workspace, "import_events", batch_df, pace.blocks_of("interface_id")
        )
        workspace.append(
            "import_feedback",
            join_loads_to_errors(
                existing_df.union(new_batch.rows), new_batch.rows
            ).union(join_loads_to_errors(new_batch.rows, existing_df)),
        )
        compact(workspace, "import_feedback")

    return start_stream(workspace, "feedback", events_df, process_batch, pace)
