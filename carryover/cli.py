"""Carry open purchase-order receipts from a legacy ERP over to a new one."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from carryover.functions.dates import timestamp_ntz_lit
from carryover.jobs import upkeep
from carryover.jobs.by_ranges import validate_and_load_by_ranges
from carryover.jobs.conversion import (
    MODES,
    RunStatus,
    convert,
    determine_run_status,
    resume_and_retry,
)
from carryover.jobs.extract import extract_by_ranges
from carryover.jobs.steps import StepSummary
from carryover.learning import error_routing, import_risk, master_links
from carryover.operators.ranges import IdRange
from carryover.plans.staging import HEADER, LINE
from carryover.queries.catalog import QUERIES
from carryover.queries.common import CUTOVER_SETTINGS
from carryover.session import build_session
from carryover.settings import Settings
from carryover.sources.database import Database, Snapshot
from carryover.sources.export import land_export
from carryover.sources.workspace import Workspace
from carryover.streaming import imports, receiving
from carryover.streaming.sink import Pace

_MAINTENANCE_JOBS = {
    "refresh": upkeep.refresh_lines,
    "mark": upkeep.mark_stuck_shipments,
    "merge-headers": upkeep.merge_split_headers,
    "withdraw": upkeep.withdraw_pending_load,
    "crosswalk": upkeep.rebuild_crosswalk,
    "trace": upkeep.rebuild_receipt_trace,
}
_TRAINERS = {
    import_risk.MODEL: import_risk.predict_failures,
    error_routing.MODEL: error_routing.classify_errors,
    master_links.MODEL: lambda workspace, _: master_links.propose_links(workspace),
}
_SCORERS = {
    import_risk.MODEL: import_risk.score_waiting_lines,
    error_routing.MODEL: error_routing.route_unnamed_errors,
}
_STREAMS = {
    "extract-lines": receiving.extract_lines,
    "validate-headers": receiving.validate_headers,
    "daily-receipts": receiving.daily_receipts,
    "reconcile-errors": imports.reconcile_errors,
    "error-rates": imports.error_rates,
    "feedback": imports.feedback,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carryover").setLevel(logging.INFO)
    try:
        return int(options.command(options) or 0)
    except Exception:
        logging.getLogger(__name__).exception("The command stopped")
        return int(RunStatus.ERROR)


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        run_time=options.run_time,
        ids=IdRange(options.from_id, options.to_id),
        run_name=options.run_name,
        user_name=options.user,
        fallback_user_id=options.fallback_user_id,
        operating_unit=options.operating_unit,
        organization_code=options.organization,
        import_group_size=options.group_size,
    )


def _open_workspace(options: argparse.Namespace) -> Workspace:
    workspace = Workspace(build_session(), options.workspace, options.sources)
    return workspace.adopt_progress() if options.adopt else workspace


def _call_job(
    job: Callable[..., Any], options: argparse.Namespace, *arguments: Any, **named: Any
) -> Any:
    """Call a job, with the run's settings if it takes any."""
    if "settings" in inspect.signature(job).parameters:
        named["settings"] = _build_settings(options)
    return job(*arguments, **named)


def _run(options: argparse.Namespace) -> int:
    """Run a mode of the conversion. Exits with 0 on success, 1 on a warning and 2 on an error."""
    result = convert(_open_workspace(options), options.mode, _build_settings(options))
    print(f"{result.summary}{result.status.name}: {result.message}")
    return result.status


def _ranges(options: argparse.Namespace) -> None:
    """Extract with a commit after each conversion id range."""
    for ids, summary in extract_by_ranges(
        _open_workspace(options), _build_settings(options)
    ).items():
        print(
            f"{ids.low} to {ids.high}: {summary.ok(HEADER)} headers, {summary.ok(LINE)} lines"
        )


def _load_ranges(options: argparse.Namespace) -> int:
    """Validate and then load with a commit after each conversion id range."""
    run = validate_and_load_by_ranges(
        _open_workspace(options), _build_settings(options)
    )
    return _report_run_status(run.summaries if run else [])


def _retry(options: argparse.Namespace) -> int:
    """Resume, take the import's verdict from the table import_refusals, and load the refused rows again."""
    return _report_run_status(
        list(
            resume_and_retry(
                _open_workspace(options), _build_settings(options)
            ).values()
        )
    )


def _report_run_status(summaries: list[StepSummary]) -> int:
    run_status, message = determine_run_status(summaries)
    print(f"{run_status.name}: {message}")
    return run_status


def _upkeep(options: argparse.Namespace) -> None:
    """Repair staging, withdraw a pending load, or rebuild the master crosswalk or the trace of receipts."""
    _call_job(_MAINTENANCE_JOBS[options.job], options, _open_workspace(options)).show(
        truncate=False
    )


def _train(options: argparse.Namespace) -> None:
    """Train a model and keep it in the workspace."""
    _output_result(
        _TRAINERS[options.model](
            _open_workspace(options), timestamp_ntz_lit(options.learn_before)
        ),
        options,
    )


def _score(options: argparse.Namespace) -> None:
    """Apply a kept model: to the lines that wait to be loaded, or to the errors that name no column."""
    _output_result(_SCORERS[options.model](_open_workspace(options)), options)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a stream."""
    pace = Pace(options.interval, options.files_per_batch, options.ids_per_block)
    _call_job(
        _STREAMS[options.name], options, _open_workspace(options), pace=pace
    ).awaitTermination()


def _land(options: argparse.Namespace) -> None:
    """Land a delimited export of legacy transactions."""
    land_export(_open_workspace(options), options.export).groupBy(
        "outcome"
    ).count().show()


def _snapshot(options: argparse.Namespace) -> None:
    """Copy the legacy tables out of their database, or resume such a copy."""
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    database = Database(options.url, jdbc_options, options.as_of)
    Snapshot(_open_workspace(options), database, options.name).take().show(
        truncate=False
    )


def _query(options: argparse.Namespace) -> None:
    """Run a report, or a trial of a job, on a table folder or a workspace, which stays unchanged."""
    _output_result(
        _call_job(QUERIES[options.name], options, build_session(), options.folder),
        options,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carryover", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[..., Any], *option_groups: Callable[..., None]
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        for add_options in option_groups:
            add_options(added)
        return added

    in_workspace = (_workspace_options, _run_time_option, _settings_options)
    command(_run, *in_workspace).add_argument("mode", type=str.upper, choices=MODES)
    command(_ranges, *in_workspace)
    command(_load_ranges, *in_workspace)
    command(_retry, *in_workspace)
    command(_upkeep, *in_workspace).add_argument("job", choices=_MAINTENANCE_JOBS)

    stream = command(_stream, *in_workspace)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends when it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--ids-per-block",
        type=int,
        default=Pace.ids_per_block,
        help="ids per folder of its tables",
    )

    train = command(_train, _workspace_options, _output_options)
    train.add_argument("model", choices=_TRAINERS)
    train.add_argument(
        "--learn-before",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="hold later rows back",
    )
    command(_score, _workspace_options, _output_options).add_argument(
        "model", choices=_SCORERS
    )

    command(_land, _workspace_options).add_argument(
        "export", help="folder of the export files"
    )

    snapshot = command(_snapshot, _workspace_options)
    snapshot.add_argument(
        "name", help="name of the snapshot; give the same one to resume it"
    )
    snapshot.add_argument("--url", required=True, help="JDBC address of the database")
    snapshot.add_argument(
        "--as-of",
        default="",
        help="the database's clause for reading a table at a fixed moment",
    )
    snapshot.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file with further options, such as the login",
    )

    query = command(_query, _settings_options, _output_options)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("folder")
    query.add_argument(
        "--run-time", type=datetime.fromisoformat, default=CUTOVER_SETTINGS.run_time
    )

    command(_list)
    return parser


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    parser.add_argument("--rows", type=int, default=20)


def _workspace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        help="folder in which the conversion keeps its tables",
    )
    parser.add_argument(
        "--sources",
        help="folder of the source tables; needed when the workspace is new",
    )
    parser.add_argument(
        "--adopt",
        action="store_true",
        help="start from the staging that lies with the sources",
    )


def _run_time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="give the same to resume a run",
    )


def _settings_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-name", help="tells a new run from a finished one with the same run time"
    )
    parser.add_argument("--from-id", type=int, help="least conversion id")
    parser.add_argument("--to-id", type=int, help="greatest conversion id")
    parser.add_argument("--user", default=Settings.user_name)
    parser.add_argument(
        "--fallback-user-id", type=int, help="used if the target has no such user"
    )
    parser.add_argument("--operating-unit", default=Settings.operating_unit)
    parser.add_argument("--organization", default=Settings.organization_code)
    parser.add_argument("--group-size", type=int, default=Settings.import_group_size)
