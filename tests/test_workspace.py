from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from carryover.jobs.ids import append_staged_rows
from carryover.session import scratch_path
from carryover.sources.tables import SchemaMismatchError, Tables
from carryover.sources.workspace import Workspace, open_tables
from tests.support import SimulatedCrash, to_multiset
from tests.world import SourceDataBuilder


@pytest.fixture
def workspace(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_header(1, vendor_num="")
    return Workspace(spark, tmp_path / "workspace", builder.write(tmp_path / "sources"))


def headers(spark, *row_ids):
    return spark.range(1).select(F.explode(F.lit(list(row_ids))).alias("row_id"))


def row_ids(tables):
    return sorted(
        row_id
        for (row_id,) in to_multiset(tables.read("staged_headers"), "row_id").elements()
    )


def test_staging_starts_empty_unless_progress_is_adopted(workspace):
    assert row_ids(workspace) == []
    assert to_multiset(
        workspace.adopt_progress().read("staged_headers"), "row_id", "vendor_num"
    ) == {(1, None): 1}


def test_commit_is_visible_to_new_readers(spark, workspace):
    with workspace.transaction():
        workspace.replace("staged_headers", headers(spark, 1, 2))
        assert workspace.append(
            "staged_headers", headers(spark, 3), last=F.max("row_id")
        ).metrics == {"last": 3}
    reopened = open_tables(spark, workspace.folder)
    assert row_ids(reopened) == [1, 2, 3]
    assert reopened.read("legacy_masters").count() == 5


def test_failed_transaction_rolls_back(spark, workspace):
    with workspace.transaction():
        workspace.replace("staged_headers", headers(spark, 1))
    with pytest.raises(SimulatedCrash), workspace.transaction():
        workspace.replace("staged_headers", headers(spark, 2))
        raise SimulatedCrash()
    assert row_ids(workspace) == row_ids(Workspace(spark, workspace.folder)) == [1]


def test_second_concurrent_writer_fails_to_commit(spark, workspace):
    concurrent_writer = Workspace(spark, workspace.folder, workspace.sources.folder)
    with workspace.transaction():
        workspace.replace("staged_headers", headers(spark, 1))
    with pytest.raises(FileExistsError), concurrent_writer.transaction():
        concurrent_writer.replace("staged_headers", headers(spark, 2))
    assert row_ids(Workspace(spark, workspace.folder)) == [1]


def test_writes_require_transaction(spark, workspace):
    with pytest.raises(RuntimeError):
        workspace.append("staged_headers", headers(spark, 1))


def test_missing_source_column_raises_schema_mismatch(spark, workspace):
    (path,) = workspace.paths("legacy_masters")
    pq.write_table(pq.read_table(path).drop_columns("code"), path)
    with pytest.raises(SchemaMismatchError, match="code is missing"):
        Tables(spark, workspace.sources.folder).verify("legacy_masters")


def test_task_retries_preserve_row_counts_and_unique_ids(spark, workspace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    df = (
        spark.range(0, 50_000, numPartitions=2)
        .mapInArrow(fail_first_attempt, "id long")
        .selectExpr("id AS conversion_id")
    )
    with workspace.transaction():
        assert [
            append_staged_rows(workspace, "header", df).count for _ in range(2)
        ] == [50_000, 50_000]
    assert len(set(row_ids(workspace))) == len(row_ids(workspace)) == 100_000


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")
