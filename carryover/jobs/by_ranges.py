"""Validate and load one conversion id range at a time, with the same result as a single full run.

Row-level validation runs independently per range. Cross-row rules, which can span ranges, are resolved before
any range is loaded: shipment-level failures and deduplication by interface id. Eligible rows are partitioned
by range, so each range reads and rewrites only its own partition. The target's orders and receipts are
assigned to ranges up front to avoid re-aggregating all of them for every range.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.jobs.audit import Counts
from carryover.jobs.ids import get_interface_id_high_water_marks, record_high_water_mark
from carryover.jobs.layouts import BY_OUTCOME, range_layout
from carryover.jobs.process import (
    UNSETTLED_WATERMARK,
    assign_groups,
    apply_load_outcomes,
    log_load_outcomes,
)
from carryover.jobs.steps import StepSummary, run_per_range, run_step
from carryover.jobs.validate import validation_counts
from carryover.operators.lineage import materialize, short_lived_results
from carryover.operators.ranges import EvenSplit
from carryover.plans import validate as plan
from carryover.plans.id_ranges import get_configured_range_count, split_conversion_ids
from carryover.plans.load import INTERFACES, InterfaceSpec
from carryover.plans.lookups import get_candidates_by_partition
from carryover.plans.staging import (
    HEADER,
    INTERFACE_ID,
    LINE,
    RECORD_TYPES,
    STAGING_TABLE,
    Staging,
    run_for_record_types,
)
from carryover.plans.target import Target
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.workspace import PartitionSpec, Workspace

_RANGE_COLUMN = "range_start"


@dataclass(frozen=True)
class RangedRunResult:
    """The id ranges and summaries of a completed run: the validation summary, then one per loaded range."""

    split: EvenSplit
    summaries: list[StepSummary]


def validate_and_load_by_ranges(
    workspace: Workspace, settings: Settings
) -> RangedRunResult | None:
    """Validate and load the staged headers' id ranges, skipping completed ones. Return None if there are no headers."""
    range_count = get_configured_range_count(workspace.read("target_masters"))
    split = split_conversion_ids(workspace.read(STAGING_TABLE[HEADER]), range_count)
    if not split:
        return None
    steps = _RangeSteps(split, Target(workspace, replace(settings, ids=split.covered)))
    with short_lived_results(workspace.spark):
        run_per_range(
            workspace, settings, steps.with_candidates(workspace).check_range, split
        )
    validation_summary = run_step(workspace, steps.target.settings, steps.settle_ranges)
    load_summaries = run_per_range(workspace, settings, steps.load_range, split)
    run_step(workspace, steps.target.settings, assign_groups)
    return RangedRunResult(split, [validation_summary, *load_summaries.values()])


@dataclass(frozen=True)
class _RangeSteps:
    split: EvenSplit
    target: Target
    candidates: tuple[DataFrame, ...] = ()

    @cached_property
    def layout(self) -> PartitionSpec:
        eligible_statuses = ", ".join(
            f"'{name.upper()}'" for name in (*status.PENDING, status.VALIDATED)
        )
        return range_layout(
            self.split, f"upper(process_status) IN ({eligible_statuses})"
        )

    def with_candidates(self, workspace: Workspace) -> _RangeSteps:
        pending_df = workspace.read(STAGING_TABLE[LINE]).where(
            status.is_pending() & self.target.settings.in_range
        )
        candidate_dfs = get_candidates_by_partition(
            pending_df.withColumn(_RANGE_COLUMN, self.layout.column),
            _RANGE_COLUMN,
            self.target,
        )
        actions = [
            partial(materialize, df.sortWithinPartitions(_RANGE_COLUMN))
            for df in candidate_dfs
        ]
        return replace(
            self, candidates=tuple(run_concurrently(workspace.spark, *actions))
        )

    def check_range(self, workspace: Workspace, settings: Settings) -> StepSummary:
        high_water_marks = workspace.state.marks
        is_selected = status.is_pending() & settings.in_range
        target = self.target.narrowed(
            *[
                df.where(F.col(_RANGE_COLUMN) == str(settings.ids.low))
                for df in self.candidates
            ]
        )
        if UNSETTLED_WATERMARK not in high_water_marks:
            for record_type, last_id in get_interface_id_high_water_marks(
                workspace
            ).items():
                record_high_water_mark(workspace, INTERFACE_ID[record_type], last_id)
            high_water_marks[UNSETTLED_WATERMARK] = high_water_marks[INTERFACE_ID[LINE]]

        def validate_rows(record_type: str) -> None:
            table = STAGING_TABLE[record_type]
            id_column = INTERFACE_ID[record_type]
            range_df = workspace.take(table, self.layout, {str(settings.ids.low)})
            results = plan.apply_row_level_rules(
                range_df.where(is_selected),
                record_type,
                target,
                high_water_marks[id_column],
            )
            updated_df = plan.apply_validation_results(
                range_df.where(is_selected), record_type, results
            ).unionByName(range_df.where(~is_selected))
            write_result = workspace.append(
                table, updated_df, self.layout.column, greatest_id=F.max(id_column)
            )
            record_high_water_mark(
                workspace, id_column, write_result.metrics["greatest_id"]
            )

        run_for_record_types(workspace.spark, validate_rows)
        return StepSummary()

    def settle_ranges(self, workspace: Workspace, settings: Settings) -> StepSummary:
        ranges = {
            str(id_range.low): id_range
            for id_range in map(self.split.part, range(1, self.split.parts + 1))
        }
        staging = Staging.of(
            lambda record_type: workspace.take(
                STAGING_TABLE[record_type], self.layout, ranges
            )
        )
        is_above_watermark = (
            F.col(INTERFACE_ID[LINE]) > workspace.state.marks.pop(UNSETTLED_WATERMARK)
        ).eqNullSafe(True)
        in_range = staging.where(settings.in_range)
        out_of_range = staging.where(~settings.in_range)
        checked, remaining = plan.propagate_shipment_failures(
            Staging(in_range.headers, in_range.lines.where(is_above_watermark)),
            Staging(out_of_range.headers, in_range.lines.where(~is_above_watermark)),
            workspace.read_as_stored(STAGING_TABLE[HEADER]),
        )
        remaining = Staging(
            remaining.headers, remaining.lines.unionByName(out_of_range.lines)
        )

        def write_and_count(interface: InterfaceSpec) -> dict[str, list[int]]:
            record_type = interface.record_type
            table = STAGING_TABLE[interface.record_type]
            write_result = workspace.append(
                table,
                checked[record_type].unionByName(remaining[record_type]),
                self.layout.column,
            )
            log_load_outcomes(workspace, settings, interface)
            totals_df = (
                workspace.read(table, write_result.paths)
                .groupBy(self.layout.column)
                .agg(*validation_counts().values())
            )
            return {
                range_start: row_counts
                for range_start, *row_counts in totals_df.collect()
            }

        totals = run_concurrently(
            workspace.spark,
            *[partial(write_and_count, interface) for interface in INTERFACES],
        )
        counts = [
            Counts(
                "VALIDATE",
                record_type,
                *counts_by_range.get(range_start, (0, 0)),
                id_range.low,
                id_range.high,
            )
            for range_start, id_range in ranges.items()
            for record_type, counts_by_range in zip(RECORD_TYPES, totals)
        ]
        return StepSummary(
            counts, self.target.context.warnings, self.target.context.errors
        )

    def load_range(self, workspace: Workspace, settings: Settings) -> StepSummary:
        def read_load_log(record_type: str, *outcomes: str) -> DataFrame:
            matches_run_and_type = (F.col("run_id") == self.target.settings.run_id) & (
                F.col("record_type") == record_type
            )
            return workspace.read_part("load_log", BY_OUTCOME, outcomes).where(
                matches_run_and_type
            )

        def load_interface(interface: InterfaceSpec) -> Counts:
            record_type = interface.record_type
            range_df = workspace.take(
                STAGING_TABLE[record_type], self.layout, {str(settings.ids.low)}
            )
            return apply_load_outcomes(
                workspace,
                settings,
                interface,
                range_df,
                partial(read_load_log, record_type),
                self.layout,
            )

        return StepSummary(
            run_concurrently(
                workspace.spark,
                *[partial(load_interface, interface) for interface in INTERFACES],
            )
        )
