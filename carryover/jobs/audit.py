"""Write the audit table and generate run summaries from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.operators.frames import create_literal_df
from carryover.settings import Settings
from carryover.sources.workspace import Workspace

WORK = "work"

_RECORD_TYPE_LABELS = {
    WORK: "Work rows",
    "header": "Receipt headers",
    "line": "Receipt lines",
}
_RESULT_LABELS = {
    "EXTRACT": {"ok": "extracted", "failed": "set aside at extraction"},
    "RE-EXTRACT": {"ok": "extracted again", "failed": "set aside at re-extraction"},
    "VALIDATE": {"ok": "that passed validation", "failed": "that failed validation"},
    "PROCESS": {
        "ok": "loaded into the interface",
        "failed": "rejected by the interface",
    },
    "IMPORT": {"ok": "taken by the import", "failed": "refused by the import"},
}
_DESCRIPTION_WIDTH = 50
_COUNT_WIDTH = 10


@dataclass(frozen=True)
class Counts:
    """Passed and failed row counts for one record type and run mode.

    ``from_id`` and ``to_id`` default to the run's id range. ``trial`` marks a dry run that modified no tables.
    """

    run_mode: str
    record_type: str
    ok: int
    failed: int = 0
    from_id: int | None = None
    to_id: int | None = None
    trial: bool = False


def append_audit(
    workspace: Workspace, settings: Settings, step: str, counts: Sequence[Counts]
) -> None:
    """Append an ok and a failed audit entry for each item in ``counts``, assigning sequential ids in input order."""
    entries = [
        {
            "run_mode": item.run_mode,
            "record_type": item.record_type,
            "outcome": outcome,
            "description": f"{'Trial: ' * item.trial}{_RECORD_TYPE_LABELS[item.record_type]} {result_label}",
            "record_count": getattr(item, outcome),
            "from_id": settings.ids.low if item.from_id is None else item.from_id,
            "to_id": settings.ids.high if item.to_id is None else item.to_id,
        }
        for item in counts
        for outcome, result_label in _RESULT_LABELS[item.run_mode].items()
    ]
    if not entries:
        return
    last_id = workspace.state.marks.get("audit_id", 0)
    audit_df = create_literal_df(
        workspace.spark,
        [
            {"audit_id": audit_id, **entry}
            for audit_id, entry in enumerate(entries, last_id + 1)
        ],
        "audit_id bigint, run_mode string, record_type string, outcome string, description string, "
        "record_count bigint, from_id bigint, to_id bigint",
    )
    run_columns = {
        "run_id": F.lit(settings.run_id),
        "step": F.lit(step),
        "entity": F.lit("Receipt"),
        "user_name": F.lit(settings.user_name),
        "run_time": settings.now,
    }
    workspace.append("audit", audit_df.withColumns(run_columns))
    workspace.state.marks["audit_id"] = last_id + len(entries)


def get_run_entries(workspace: Workspace, settings: Settings) -> DataFrame:
    """Return the run's audit entries, each with a 1-based entry number and a fixed-width summary line."""
    entries_df = workspace.read("audit").where(F.col("run_id") == settings.run_id)
    # Use format_string because lpad would truncate counts wider than the field.
    summary_line = F.concat(
        F.rpad("description", _DESCRIPTION_WIDTH, " "),
        F.format_string(f"%{_COUNT_WIDTH}d", "record_count"),
    )
    entry_no = F.row_number().over(Window.partitionBy("run_id").orderBy("audit_id"))
    return entries_df.withColumns({"entry_no": entry_no, "summary_line": summary_line})


def write_summary(workspace: Workspace, settings: Settings) -> str:
    """Write a summary of the run's steps so far to a text file and return the text."""
    rows = sorted(
        get_run_entries(workspace, settings)
        .select("audit_id", "summary_line")
        .collect()
    )
    text = "".join(f"{row.summary_line}\n" for row in rows)
    path = (
        f"{workspace.folder}/summaries/{settings.run_id}-{workspace.state.version}.txt"
    )
    if not workspace.files.exists(path):
        workspace.files.publish_text(path, text)
    return text
