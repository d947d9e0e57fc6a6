"""Dry run: count the rows that would pass and fail each stage, without modifying the current tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from carryover.jobs.extract import extract
from carryover.jobs.process import load
from carryover.jobs.reconcile import reconcile
from carryover.jobs.steps import Step, StepSummary
from carryover.jobs.validate import validate
from carryover.plans.staging import STAGING_TABLE
from carryover.session import run_concurrently
from carryover.settings import Settings
from carryover.sources.workspace import Workspace


def rehearse(workspace: Workspace, settings: Settings) -> StepSummary:
    """Run the four stages concurrently, each in a temporary workspace fork, and return only their counts."""

    def dry_run_step(step: Step) -> StepSummary:
        fork = workspace.fork()
        try:
            with fork.transaction():
                for table in STAGING_TABLE.values() if step is extract else ():
                    fork.keep(table)
                return step(fork, settings)
        finally:
            fork.files.delete(fork.folder)

    summaries = run_concurrently(
        workspace.spark,
        *[partial(dry_run_step, step) for step in (extract, validate, load, reconcile)],
    )
    return StepSummary(
        [
            replace(counts, trial=True)
            for summary in summaries
            for counts in summary.counts
        ]
    )
