"""Entry point for the conversion pipeline."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from enum import IntEnum

from carryover.jobs.audit import write_summary
from carryover.jobs.extract import extract, extract_new, reextract
from carryover.jobs.process import assign_groups, load
from carryover.jobs.reconcile import reconcile, reconcile_verdicts, take_verdicts
from carryover.jobs.rehearsal import rehearse
from carryover.jobs.steps import Step, StepSummary, run_step
from carryover.jobs.validate import validate
from carryover.settings import Settings
from carryover.sources.workspace import Workspace

log = logging.getLogger(__name__)

MODES: dict[str, tuple[Step, ...]] = {
    "EXTRACT": (extract,),
    "EXTRACT-NEW": (extract_new,),
    "RE-EXTRACT": (reextract,),
    "VALIDATE": (validate,),
    "PROCESS": (load, assign_groups),
    "RECONCILE": (reconcile,),
    "ALL": (extract, validate, load, assign_groups),
    "RESUME": (reextract, extract_new, validate, load, assign_groups),
    "REHEARSE": (rehearse,),
}

# Upstream steps whose output can require a completed step to rerun.
_UPSTREAM_STEPS: dict[Step, tuple[Step, ...]] = {
    reextract: (reconcile,),
    extract_new: (reextract, reconcile),
    validate: (extract, extract_new, reextract, reconcile),
    load: (validate,),
    assign_groups: (load,),
    reconcile: (load,),
}


class RunStatus(IntEnum):
    """The final status of a run; the value is its exit code."""

    SUCCESS = 0
    WARNING = 1
    ERROR = 2


@dataclass(frozen=True)
class RunResult:
    """The result of a run: its status, message, summary text and the exception that aborted it, if any."""

    status: RunStatus
    message: str
    summary: str = ""
    failure: Exception | None = None

    def raise_if_stopped(self) -> None:
        """Re-raise the exception that aborted the run, if any."""
        if self.failure:
            raise self.failure


def convert(workspace: Workspace, mode: str, settings: Settings) -> RunResult:
    """Run the conversion in one of the ``MODES`` (case-insensitive).

    Each step commits independently. Rerunning with the same run time and id range resumes at the first
    step that is incomplete or has new upstream input. Failed rows result in a warning; an exception or
    invalid configuration results in an error.
    """
    try:
        if mode.upper() not in MODES:
            raise ValueError(
                f"Unknown run mode {mode!r}; choose from {', '.join(MODES)}"
            )
        summaries = [
            run_step(workspace, settings, step, _UPSTREAM_STEPS.get(step, ()))
            for step in MODES[mode.upper()]
        ]
        return RunResult(
            *determine_run_status(summaries), write_summary(workspace, settings)
        )
    except Exception as error:
        log.exception("Run %s stopped", settings.run_id)
        return RunResult(RunStatus.ERROR, f"The run stopped: {error}", failure=error)


def resume_and_retry(
    workspace: Workspace, settings: Settings
) -> dict[str, StepSummary]:
    """Resume the run, apply the import results to all pending rows, then revalidate and reload the rejected rows.

    Each phase is audited as a separate run, and a restart skips completed steps. Returns the summaries
    keyed by phase and step, such as 'first/load'.
    """
    phases = {
        "first": (*MODES["RESUME"], take_verdicts, reconcile_verdicts),
        "retry": (validate, load, assign_groups),
    }
    return {
        f"{phase}/{step.__name__}": run_step(
            workspace, replace(settings, run_name=f"{settings.name}-{phase}"), step
        )
        for phase, steps in phases.items()
        for step in steps
    }


def determine_run_status(summaries: list[StepSummary]) -> tuple[RunStatus, str]:
    """Derive the status and message of a completed run from its step summaries."""
    errors = [error for summary in summaries for error in summary.errors]
    warnings = [warning for summary in summaries for warning in summary.warnings]
    warnings += [
        f"{counts.run_mode} failed {counts.failed} {counts.record_type} rows"
        for summary in summaries
        for counts in summary.counts
        if counts.failed
    ]
    if errors or warnings:
        return RunStatus.ERROR if errors else RunStatus.WARNING, "; ".join(
            errors + warnings
        )
    return RunStatus.SUCCESS, "All rows passed"
