"""Transactional storage for a conversion's tables.

Parquet cannot be updated in place, and most steps modify several tables that must stay consistent. Each write
therefore goes to a new folder, and a step finishes by publishing one small commit file listing each table's
folders. A step that stops before committing has no visible effect. Data is never overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.frames import conform_to_schema
from carryover.operators.lineage import MetricsObserver
from carryover.session import scratch_path
from carryover.sources.files import HadoopFileSystem
from carryover.sources.schemas import PROGRESS_TABLES, SCHEMAS, SOURCE_TABLES
from carryover.sources.tables import Tables, empty_strings_to_null

_COMMITS_DIR = "_commits"


@dataclass
class Commit:
    """A snapshot of a workspace's persisted state.

    ``steps`` holds the summary of each completed step, ``marks`` the high-water marks for IDs and batch numbers,
    and ``models`` the path and quality metrics of each trained model.
    """

    sources: str
    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, Any] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    models: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The output paths, row count and requested metrics of a single write."""

    paths: list[str]
    count: int
    metrics: dict[str, Any]


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions rows into ``name=value`` folders, so updates rewrite only the affected partitions.

    ``value`` is a SQL expression that is never null. Specs with the same name must partition rows identically.
    """

    name: str
    value: str

    @property
    def column(self) -> Column:
        """The partition column to use when writing."""
        return F.expr(self.value).cast("string").alias(self.name)

    def may_hold(self, path: str, values: Collection[str]) -> bool:
        """Return whether a path may contain any of the partition values. Paths not using this spec may hold any."""
        name, _, value = path.rpartition("/")[2].partition("=")
        return bool(values) and (name != self.name or value in values)


def partition_of(path: str) -> str | None:
    """Return the partition value of a folder such as ``month=2024-01``, or None if it is not a partition."""
    _, separator, value = path.rpartition("/")[2].partition("=")
    return value if separator else None


def open_tables(spark: SparkSession, folder: str, strict: bool = False) -> Tables:
    """Open a folder as a ``Workspace`` if it has a commit log, otherwise as plain ``Tables``."""
    is_workspace = HadoopFileSystem(spark, str(folder)).exists(
        f"{folder}/{_COMMITS_DIR}"
    )
    return Workspace(spark, folder) if is_workspace else Tables(spark, folder, strict)


class Workspace(Tables):
    """A conversion's tables as of the latest commit, together with the source tables it reads.

    ``sources`` is the source table folder. It is stored in each commit, so only a new workspace requires it.
    Only one writer is supported at a time; a concurrent writer fails on commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sources: str | None = None
    ) -> None:
        super().__init__(spark, folder, strict=True)
        self.files = HadoopFileSystem(spark, self.folder)
        self._in_transaction = False
        commit_files = self.files.names(f"{self.folder}/{_COMMITS_DIR}/*.json")
        if commit_files:
            self.state = self._commit(int(commit_files[-1].removesuffix(".json")))
            self.state.sources = str(sources or self.state.sources)
        elif sources:
            self.state = Commit(str(sources))
        else:
            raise ValueError(
                f"{folder} is a new workspace and needs a folder of source tables"
            )
        self.sources = open_tables(spark, self.state.sources, strict=True)

    @classmethod
    def scratch(cls, spark: SparkSession, sources: str) -> Workspace:
        """Create an empty workspace in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "workspace"), sources)

    def fork(self) -> Workspace:
        """Create a zero-copy scratch clone of this workspace's tables and high-water marks, for dry runs."""
        clone = Workspace.scratch(self.spark, self.state.sources)
        clone.state.tables, clone.state.marks = copy.deepcopy(
            (self.state.tables, self.state.marks)
        )
        return clone

    def as_of(self, version: int) -> Workspace:
        """Return a snapshot of the workspace at an earlier commit version, for time-travel reads."""
        snapshot = copy.copy(self)
        snapshot.state = self._commit(version)
        return snapshot

    def adopt_progress(self) -> Workspace:
        """Initialize the staging and interface tables from the sources, unless the workspace already has them."""
        for table in PROGRESS_TABLES:
            self.state.tables.setdefault(table, self.sources.paths(table))
        return self

    def paths(self, table: str) -> list[str]:
        """Return a table's workspace paths, falling back to the source paths for source tables."""
        if table in self.state.tables:
            return list(self.state.tables[table])
        return self.sources.paths(table) if table in SOURCE_TABLES else []

    def read(self, table: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table or a subset of its paths. Reads within a transaction see its uncommitted writes."""
        return empty_strings_to_null(
            self._scan(table, self.paths(table) if paths is None else paths), table
        )

    def read_part(
        self, table: str, spec: PartitionSpec, values: Collection[str]
    ) -> DataFrame:
        """Read a table, pruning folders that cannot contain the given partition values."""
        return self.read(
            table, [path for path in self.paths(table) if spec.may_hold(path, values)]
        )

    def take(
        self, table: str, spec: PartitionSpec, values: Collection[str]
    ) -> DataFrame:
        """Detach the folders ``read_part`` would read and return their raw rows, to be updated and re-appended."""
        paths = self.paths(table)
        self.keep(table, [path for path in paths if not spec.may_hold(path, values)])
        return self._scan(
            table, [path for path in paths if spec.may_hold(path, values)]
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back on failure."""
        previous_state = copy.deepcopy(self.state)
        self._in_transaction = True
        try:
            yield
            self.state.version += 1
            self.files.publish_text(
                self._commit_file(self.state.version),
                json.dumps(asdict(self.state), indent=1),
            )
        except BaseException:
            self.state = previous_state
            raise
        finally:
            self._in_transaction = False

    def keep(self, table: str, paths: Collection[str] = ()) -> None:
        """Set a table's paths, truncating it if none are given. This is a metadata-only operation."""
        self._require_transaction()
        self.state.tables[table] = list(paths)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Append rows to a table, optionally partitioned by the aliased column ``partition_by``.

        The rows are conformed to the table's schema; ``metrics`` are aggregates observed on the input rows.
        """
        observer = MetricsObserver(rows, **metrics)
        output_df = conform_to_schema(observer.rows, SCHEMAS[table])
        paths = self._write(
            table,
            output_df if partition_by is None else output_df.select("*", partition_by),
            partition_by is not None,
        )
        row_count, observed_metrics = observer.reading()
        result = WriteResult(paths if row_count else [], row_count, observed_metrics)
        self.state.tables.setdefault(table, []).extend(result.paths)
        return result

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Column | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Replace a table's contents with ``rows``, which may be derived from its current contents."""
        self.keep(table)
        return self.append(table, rows, partition_by, **metrics)

    def route(
        self,
        rows: DataFrame,
        condition: Column,
        passed_table: str,
        failed_table: str,
        order: str,
    ) -> tuple[int, int]:
        """Append each row to one of two same-schema tables in a single pass; return the passed and failed counts.

        Files are sorted by ``order`` to enable data skipping when readers filter on that column.
        """
        observer = MetricsObserver(rows, passed=F.count_if(condition))
        routed_df = observer.rows.withColumn(
            "table", F.when(condition, passed_table).otherwise(failed_table)
        )
        output_df = routed_df.selectExpr(
            *SCHEMAS[passed_table].names, "table"
        ).sortWithinPartitions("table", order)
        for path in self._write(passed_table, output_df, partitioned=True):
            self.state.tables.setdefault(partition_of(path), []).append(path)
        row_count, observed_metrics = observer.reading()
        return observed_metrics["passed"], row_count - observed_metrics["passed"]

    def new_path(self, name: str) -> str:
        """Generate a unique data folder path in the workspace."""
        return f"{self.folder}/data/{name}-{uuid.uuid4().hex}"

    def _write(self, table: str, rows: DataFrame, partitioned: bool) -> list[str]:
        """Write rows to a new folder, optionally partitioned by the last column, and return the data paths."""
        self._require_transaction()
        path = self.new_path(table)
        rows.write.parquet(
            path,
            partitionBy=rows.columns[-1] if partitioned else None,
            compression="zstd",
        )
        return (
            [f"{path}/{name}" for name in self.files.names(f"{path}/*=*")]
            if partitioned
            else [path]
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/{_COMMITS_DIR}/{version:010d}.json"

    def _commit(self, version: int) -> Commit:
        return Commit(**json.loads(self.files.read_text(self._commit_file(version))))

    def _require_transaction(self) -> None:
        if not self._in_transaction:
            raise RuntimeError(
                "Tables can only be changed within Workspace.transaction()"
            )
