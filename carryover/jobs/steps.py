"""Run restartable steps. Each step commits its tables, audit entries and summary in a single transaction."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from carryover.jobs.audit import Counts, append_audit
from carryover.operators.lineage import short_lived_results
from carryover.operators.ranges import EvenSplit, IdRange
from carryover.settings import Settings
from carryover.sources.workspace import Workspace

log = logging.getLogger(__name__)


class RangeFailed(RuntimeError):
    """Raised when a step fails for a conversion id range. Earlier ranges are already committed."""


@dataclass
class StepSummary:
    """The result of a step: audit row counts, warnings, errors and the commit version."""

    counts: list[Counts] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    version: int = 0

    def ok(self, record_type: str) -> int:
        """Return the number of rows of one record type that passed the step."""
        return sum(
            counts.ok for counts in self.counts if counts.record_type == record_type
        )


Step = Callable[[Workspace, Settings], StepSummary]


def run_step(
    workspace: Workspace,
    settings: Settings,
    step: Step,
    upstream_steps: Collection[Step] = (),
) -> StepSummary:
    """Run a step unless it has already completed in this run, and return its summary in either case.

    A completed step is rerun if any of ``upstream_steps`` has committed since, in any run.
    """
    key = f"{settings.run_id}/{step.__name__}"
    completed_steps = workspace.state.steps
    upstream_suffixes = tuple(f"/{upstream.__name__}" for upstream in upstream_steps)
    upstream_version = max(
        (
            entry.get("version", 0)
            for name, entry in completed_steps.items()
            if name.endswith(upstream_suffixes)
        ),
        default=0,
    )
    if (
        key in completed_steps
        and completed_steps[key].get("version", 0) >= upstream_version
    ):
        log.info("Step %s is finished already", key)
        return StepSummary(
            **completed_steps[key]
            | {
                "counts": [
                    Counts(**counts) for counts in completed_steps[key]["counts"]
                ]
            }
        )
    log.info("Starting step %s", key)
    with short_lived_results(workspace.spark), workspace.transaction():
        summary = replace(
            step(workspace, settings), version=workspace.state.version + 1
        )
        append_audit(workspace, settings, step.__name__, summary.counts)
        workspace.state.steps[key] = asdict(summary)
    log_issues(summary.warnings, summary.errors)
    return summary


def run_per_range(
    workspace: Workspace, settings: Settings, step: Step, split: EvenSplit
) -> dict[IdRange, StepSummary]:
    """Run a step sequentially for each id range in ``split``, committing after each range."""
    summaries = {}
    for id_range in map(split.part, range(1, split.parts + 1)):
        try:
            summaries[id_range] = run_step(
                workspace, replace(settings, ids=id_range), step
            )
        except Exception as error:
            raise RangeFailed(
                f"{step.__name__} failed for conversion ids {id_range.low} to {id_range.high}: {error}"
            ) from error
    return summaries


def log_issues(warnings: list[str], errors: list[str]) -> None:
    """Log warnings and errors at their respective levels."""
    for warning in warnings:
        log.warning(warning)
    for error in errors:
        log.error(error)
