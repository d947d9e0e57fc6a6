"""Streaming results match batch results despite out-of-order input, restarts and mid-batch crashes."""

import random

import pyarrow.parquet as pq
import pytest

from carryover.jobs.reconcile import reconcile
from carryover.jobs.steps import run_step
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.sources.files import HadoopFileSystem
from carryover.sources.tables import SchemaMismatchError
from carryover.sources.workspace import Workspace
from carryover.status import IMPORT_ERROR, has_status
from carryover.streaming import imports, receiving
from carryover.streaming.sink import Pace, compact, append_new_rows
from tests.support import (
    INPUT_TABLES,
    SimulatedCrash,
    to_multiset,
    read_table,
    write_table,
)
from tests.world import NOW, SourceDataBuilder

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Query name -> (function that starts the stream, input tables, output tables).
STREAMS = {
    "stream_extract_lines": (
        lambda workspace, options: receiving.extract_lines(
            workspace, CUTOVER_SETTINGS, options
        ),
        ["legacy_transactions"],
        ["staged_lines"],
    ),
    "stream_validate_headers": (
        lambda workspace, options: receiving.validate_headers(
            workspace, CUTOVER_SETTINGS, options
        ),
        ["staged_headers"],
        ["passed_headers", "failed_headers"],
    ),
    "stream_daily_receipts": (
        receiving.daily_receipts,
        ["legacy_transactions"],
        ["daily_receipts"],
    ),
    "stream_reconcile_import": (
        lambda workspace, options: imports.reconcile_errors(
            workspace.adopt_progress(), options
        ),
        ["import_errors"],
        ["staged_headers", "staged_lines"],
    ),
    "stream_import_error_rates": (
        imports.error_rates,
        ["import_errors"],
        ["import_error_rates"],
    ),
    "stream_import_feedback": (
        imports.feedback,
        ["import_errors", "interface_rows"],
        ["import_feedback"],
    ),
}


def split_into_batches(folder, table):
    """Split a table into three shuffled batches, adding duplicate rows to the last if the table allows them."""
    rows = read_table(folder, table)
    random.Random(table).shuffle(rows)
    duplicates = (
        rows[: len(rows) // 10]
        if table in ("legacy_transactions", "import_errors")
        else []
    )
    return [rows[0::3], rows[1::3], rows[2::3] + duplicates]


def crash_after_next_commit(monkeypatch):
    """Simulate a crash after the workspace commits a batch but before Spark checkpoints it, forcing a replay."""
    original_publish = HadoopFileSystem.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        monkeypatch.setattr(HadoopFileSystem, "publish_text", original_publish)
        raise SimulatedCrash()

    monkeypatch.setattr(HadoopFileSystem, "publish_text", publish_and_crash)


def test_extraction_stream_rejects_staging_with_loaded_lines(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_line(1, process_status="Interfaced")
    with pytest.raises(RuntimeError, match="loaded already"):
        receiving.extract_lines(trial(spark, builder.write(tmp_path)), CUTOVER_SETTINGS)


def test_stream_accepts_empty_source_but_rejects_missing_column(spark, tmp_path):
    folder = tmp_path / "legacy_transactions.parquet"
    folder.mkdir()
    (folder / "_SUCCESS").touch()
    receiving.daily_receipts(Workspace.scratch(spark, tmp_path)).awaitTermination()
    write_table(folder / "0.parquet", "legacy_transactions", [{"transaction_id": 1}])
    pq.write_table(
        pq.read_table(folder / "0.parquet").drop_columns("quantity"),
        folder / "0.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="quantity is missing"):
        receiving.daily_receipts(Workspace.scratch(spark, tmp_path))


def test_batch_without_receipts_stages_no_rows(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.add("legacy_transactions", transaction_id=1, transaction_type="DELIVER")
    workspace = Workspace.scratch(spark, builder.write(tmp_path))
    receiving.extract_lines(workspace, CUTOVER_SETTINGS).awaitTermination()
    assert (
        workspace.state.marks["stream.extract_lines"] == 0
        and workspace.read("staged_lines").isEmpty()
    )


def test_compaction_preserves_rows_and_skips_compacted_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("carryover.streaming.sink._MOST_FOLDERS_PER_PART", 2)
    workspace = Workspace.scratch(spark, SourceDataBuilder().write(tmp_path))
    path_history = []
    with workspace.transaction():
        for number in range(7):
            workspace.append(
                "import_feedback", spark.range(number, number + 1).toDF("interface_id")
            )
            compact(workspace, "import_feedback")
            path_history.append(workspace.paths("import_feedback"))
    assert (
        list(map(len, path_history)) == [1, 1, 2, 1, 2, 2, 3]
        and path_history[3][0] in path_history[6]
    )
    assert to_multiset(workspace.read("import_feedback"), "interface_id") == {
        (number,): 1 for number in range(7)
    }


def test_small_batch_rewrites_only_affected_staging_block(spark, tmp_path):
    builder = SourceDataBuilder()
    options = Pace(ids_per_block=10)
    for header_id in (1, 11, 21):
        loaded_fields = {
            "process_status": "interfaced",
            "header_interface_id": header_id,
        }
        builder.staged_header(header_id, **loaded_fields)
        for line_id in (header_id, header_id + 1):
            builder.staged_line(
                line_id, header_id, interface_transaction_id=line_id, **loaded_fields
            )
        ids = {
            "interface_id": header_id,
            "header_interface_id": header_id,
            "group_id": 5,
        }
        builder.add(
            "interface_rows",
            record_type="line",
            processing_status_code="ERROR",
            creation_date=NOW,
            **ids,
        )
    source_dir = tmp_path / "sources"
    for table in set(INPUT_TABLES) - {"import_errors"}:
        write_table(source_dir / f"{table}.parquet", table, builder.tables[table])
    workspace = trial(spark, source_dir)

    def reject_line(line_id):
        error = {
            "table_name": "RCV_TRANSACTIONS_INTERFACE",
            "interface_type": "RCV-856",
            "batch_id": 5,
        }
        error |= {"interface_line_id": line_id, "error_message": "no"}
        write_table(
            source_dir / "import_errors.parquet" / f"{line_id}.parquet",
            "import_errors",
            [error],
        )
        imports.reconcile_errors(workspace, options).awaitTermination()
        return set(workspace.paths("staged_lines"))

    def get_statuses():
        return dict(
            to_multiset(
                workspace.read("staged_lines"), "row_id", "process_status"
            ).keys()
        )

    first_paths = reject_line(1)
    second_paths = reject_line(21)
    assert (
        len(first_paths) == len(second_paths) == 3
        and len(first_paths & second_paths) == 2
    )
    assert get_statuses() == dict.fromkeys(
        [2, 11, 12, 22], "interfaced"
    ) | dict.fromkeys([1, 21], "import error")
    run_step(workspace, CUTOVER_SETTINGS, reconcile)
    assert get_statuses() == dict.fromkeys([2, 11, 12, 22], "success") | dict.fromkeys(
        [1, 21], "import error"
    )


def test_append_new_rows_reads_and_compacts_only_affected_blocks(spark, tmp_path):
    workspace = Workspace.scratch(spark, SourceDataBuilder().write(tmp_path))
    blocks = Pace(ids_per_block=100).blocks_of("transaction_id")
    with workspace.transaction():
        append_new_rows(
            workspace,
            "counted_receipts",
            spark.range(500, 510).toDF("transaction_id"),
            blocks,
        )
        for max_id in range(10):
            appended, existing_df = append_new_rows(
                workspace,
                "counted_receipts",
                spark.range(max_id + 1).toDF("transaction_id"),
                blocks,
            )
    assert (
        to_multiset(appended.rows, "transaction_id") == {(9,): 1}
        and existing_df.count() == 9
    )
    assert (
        len(workspace.paths("counted_receipts")) == 4
        and workspace.read("counted_receipts").count() == 20
    )
