"""Physical plan tests: large tables are never broadcast and wide rows are not shuffled unnecessarily."""

import re
from dataclasses import replace

import pytest

from carryover.jobs.by_ranges import validate_and_load_by_ranges
from carryover.jobs.extract import stage_lines, stage_work_rows
from carryover.jobs.upkeep import refresh_lines
from carryover.operators.lineage import materialize
from carryover.plans import validate
from carryover.plans.extract import build_receipt_headers, work_rows
from carryover.plans.legacy import LegacyTables
from carryover.plans.target import Target
from carryover.queries.common import CUTOVER_SETTINGS, trial
from carryover.queries.conversion import reconcile_after_resume
from carryover.reports import legacy_quality
from carryover.sources.export import land_export, write_export
from carryover.sources.tables import Tables
from carryover.sources.workspace import Workspace
from carryover.streaming.sink import Batch, Pace
from tests.support import to_multiset, configured
from tests.world import SourceDataBuilder


@pytest.fixture
def nodes_of(capsys):
    """Return a function that extracts node descriptions of a given type from a DataFrame's physical plan."""

    def get_plan_nodes(df, node_type):
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {node_type}\b.*?\n\n",
            capsys.readouterr().out,
            re.MULTILINE | re.DOTALL,
        )

    return get_plan_nodes


@pytest.fixture
def world():
    builder = SourceDataBuilder()
    for receipt_id in range(1, 7):
        builder.receipt(receipt_id, quantity=100 if receipt_id == 6 else 10)
    return builder


def filter_nodes_by_column(nodes, column):
    return [node for node in nodes if re.search(rf"\b{column}#", node)]


def test_quantity_outlier_check_does_not_broadcast_shipment_lines(
    spark, world, tmp_path, monkeypatch, nodes_of
):
    materialized_dfs = []
    monkeypatch.setattr(
        legacy_quality,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    legacy = LegacyTables.read(Tables(spark, world.write(tmp_path)))
    outliers_df = legacy_quality.find_quantity_outliers(
        legacy.transactions, legacy.shipment_lines
    )
    assert to_multiset(outliers_df, "transaction_id", "direction") == {(6, "high"): 1}
    assert materialized_dfs and not any(
        filter_nodes_by_column(nodes_of(df, "BroadcastExchange"), "shipment_line_id")
        for df in materialized_dfs
    )


def test_retry_cycle_writes_zstd_and_does_not_broadcast_staging(
    spark, world, tmp_path, nodes_of
):
    world.add(
        "import_refusals",
        shipment_header_id=1,
        shipment_line_id=1,
        error_message="closed",
    )
    reconciled_df = reconcile_after_resume(spark, world.write(tmp_path))
    statuses = to_multiset(reconciled_df, "import_status", "process_status")
    assert statuses == {("import error", "interfaced"): 2, ("success", "success"): 10}
    data_files = [path for path in reconciled_df.inputFiles() if "/data/" in path]
    assert data_files and all(path.endswith(".zstd.parquet") for path in data_files)
    assert not nodes_of(reconciled_df, "BroadcastExchange")


@pytest.fixture
def appended(monkeypatch):
    """Capture the DataFrames appended to any workspace, keyed by table name."""
    dfs_by_table = {}
    original_append = Workspace.append

    def append_spy(workspace, table, rows, *args, **kwargs):
        dfs_by_table.setdefault(table, []).append(rows)
        return original_append(workspace, table, rows, *args, **kwargs)

    monkeypatch.setattr(Workspace, "append", append_spy)
    return dfs_by_table


def test_staging_new_receipts_shuffles_attributes_once(
    spark, world, tmp_path, appended, nodes_of
):
    world.staged_line(1)
    workspace = trial(spark, world.write(tmp_path))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), workspace.transaction():
        stage_work_rows(workspace, CUTOVER_SETTINGS)
        assert stage_lines(workspace, workspace.read("work_rows")) == 5
        wide_shuffles = filter_nodes_by_column(
            nodes_of(appended["staged_lines"][0], "Exchange"),
            "(transaction_attributes|attribute1_11i_txn)",
        )
    assert (
        len(
            [
                node
                for node in wide_shuffles
                if re.search(r"hashpartitioning\(.*transaction_id#", node)
            ]
        )
        == 1
    )


def test_orphan_check_uses_fixed_size_partitions(spark, world, tmp_path, nodes_of):
    world.old("item", 1)
    for transaction_id in (7, 8):
        world.transaction(transaction_id, po=1, shipment=1, parent_transaction_id=99)
    world.tables["legacy_transactions"] *= 2
    legacy = LegacyTables.read(Tables(spark, world.write(tmp_path)))
    orphans_df = legacy_quality.find_orphan_references(legacy)
    assert to_multiset(orphans_df) == {
        ("legacy_transactions", "parent_transaction_id", 99, 4, 7): 1
    }
    large_df = spark.range(200_000_000).selectExpr("id AS po_line_location_id")
    shuffles = nodes_of(
        legacy_quality.find_orphan_references(replace(legacy, po_lines=large_df)),
        "Exchange",
    )
    assert any(", 400), REPARTITION_BY_NUM" in node for node in shuffles)


def test_build_work_rows_broadcasts_only_master_data_and_does_not_shuffle_names(
    spark, world, tmp_path, nodes_of
):
    legacy = LegacyTables.read(Tables(spark, world.write(tmp_path)))
    work_df = work_rows(legacy, legacy.po_lines)
    shuffles = nodes_of(work_df, "Exchange")
    assert shuffles and not filter_nodes_by_column(
        shuffles, "(vendor_name|employee_name|payment_terms|ship_to_location_code)"
    )
    assert not filter_nodes_by_column(
        nodes_of(work_df, "BroadcastExchange"), "(po_line_id|shipment_header_id)"
    )
    materialized_df = materialize(work_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        headers_df = build_receipt_headers(materialized_df, materialized_df)
        assert (
            len(
                filter_nodes_by_column(
                    nodes_of(headers_df, "Exchange"), "header_attributes"
                )
            )
            == 1
        )
    assert to_multiset(headers_df, "vendor_name", "ship_to_location_code") == {
        ("Acme Mills", "123"): 6
    }


def test_each_range_reads_only_its_own_orders_and_receipts(
    spark, world, tmp_path, monkeypatch
):
    world.new("value_map", 1, name="THREADS", code="RECEIPTS", code2="2")
    line_numbers = {"po_line_num": 1, "shipment_num": 1, "po_distribution_num": 1}
    for row_id, po_reference in [
        (1, {"po_number": "R1"}),
        (2, {"po_header_id_r12": 9002}),
    ]:
        world.staged_header(row_id, conversion_id=10 * row_id)
        world.staged_line(
            row_id, conversion_id=10 * row_id, **po_reference, **line_numbers
        )
    po_ids = dict.fromkeys(
        ["po_header_id", "po_line_id", "po_line_location_id", "po_distribution_id"],
        9002,
    )
    world.add("target_receipts", transaction_id=1, interface_source_line_id=2, **po_ids)
    calls = []
    original_check = validate.check_lines_alone

    def check_spy(lines, target):
        calls.append(
            (to_multiset(target.po_lines, "po_header_id"), target.receipts.count())
        )
        return original_check(lines, target)

    monkeypatch.setattr(validate, "check_lines_alone", check_spy)
    workspace = trial(spark, world.write(tmp_path))
    validate_and_load_by_ranges(workspace, CUTOVER_SETTINGS)
    assert calls == [({(9001,): 1}, 0), ({(9002,): 1}, 1)]
    lines = to_multiset(
        workspace.read("staged_lines"), "po_distribution_id_r12", "process_status"
    )
    assert lines == {(9001, "interfaced"): 1, (9002, "validation error"): 1}


def test_large_batch_uses_more_partitions_and_is_not_broadcast(
    spark, world, tmp_path, nodes_of
):
    legacy = LegacyTables.read(Tables(spark, world.write(tmp_path)))
    key_exprs = [
        f"id % 3 AS {key}"
        for key in ("po_line_location_id", "shipment_header_id", "shipment_line_id")
    ]
    filtered_legacy = legacy.around(spark.range(1_000_000).selectExpr(*key_exprs))
    assert not nodes_of(filtered_legacy.shipment_lines, "BroadcastExchange")
    assert to_multiset(filtered_legacy.shipment_lines, "shipment_line_id") == {
        (1,): 1,
        (2,): 1,
    }
    repartitioned_df = Batch.of(
        spark.range(1_000_000), Pace().blocks_of("id")
    ).spread_by("id")
    partition_sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.where("count > 60000").isEmpty()


def test_refresh_shuffles_new_lines_once_and_does_not_broadcast_keys(
    spark, world, tmp_path, appended, nodes_of
):
    world.staged_line(1, process_status="success")
    world.staged_line(2)
    world.staged_line(3, receipt_quantity=6)
    world.staged_line(9)
    workspace = trial(spark, world.write(tmp_path))
    actions = to_multiset(refresh_lines(workspace, CUTOVER_SETTINGS), "action")
    assert actions == {
        ("locked",): 1,
        ("replace",): 1,
        ("keep",): 1,
        ("delete",): 1,
        ("insert",): 3,
    }
    lines = to_multiset(
        workspace.read("staged_lines"), "transaction_id", "receipt_quantity"
    )
    assert lines == {
        (transaction_id, 1 if transaction_id == 1 else 6): 1
        for transaction_id in range(1, 7)
    }
    retained_df, new_df = appended["staged_lines"]
    assert not filter_nodes_by_column(
        nodes_of(retained_df, "BroadcastExchange")
        + nodes_of(new_df, "BroadcastExchange"),
        "po_line_id",
    )
    assert (
        len(
            filter_nodes_by_column(
                nodes_of(new_df, "Exchange"),
                "(transaction_attributes|attribute1_11i_txn)",
            )
        )
        == 1
    )


def test_line_validation_does_not_broadcast_orders_or_shuffle_names(
    spark, world, tmp_path, nodes_of
):
    world.staged_line(
        1, po_number="R9", vendor_num="100", vendor_name="Acme Mills", uom="XX"
    )
    tables = Tables(spark, world.write(tmp_path))
    validated_df = validate.apply_row_level_rules(
        tables.read("staged_lines"), "line", Target(tables, CUTOVER_SETTINGS), 0
    )
    assert not filter_nodes_by_column(
        nodes_of(validated_df, "BroadcastExchange"),
        "(_po_header|_po_line|existing_rows)",
    )
    assert not filter_nodes_by_column(
        nodes_of(validated_df, "Exchange"), "(vendor_name|employee_name|reason_name)"
    )
    message = (
        " |po number R9 is not converted to r12 |UOM codeXX is not converted to r12"
    )
    assert to_multiset(validated_df, "vendor_id_r12", "error_message") == {
        (511, message): 1
    }


def test_land_export_shuffles_transactions_once(
    spark, world, tmp_path, appended, nodes_of
):
    workspace = Workspace.scratch(spark, world.write(tmp_path / "sources"))
    write_export(
        workspace.read_as_stored("legacy_transactions"), str(tmp_path / "export")
    )
    land_export(workspace, str(tmp_path / "export"))
    assert workspace.read("landed_transactions").count() == 6
    assert len(nodes_of(appended["landed_transactions"][0], "Exchange")) == 1
