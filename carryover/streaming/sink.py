"""Write micro-batches into workspace tables exactly once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carryover.operators.frames import conform_to_schema
from carryover.operators.groups import repartition_by_keys
from carryover.operators.lineage import short_lived_results, store
from carryover.sources.schemas import SCHEMAS
from carryover.sources.workspace import PartitionSpec, Workspace, partition_of

_MOST_FOLDERS_PER_PART = 8
_COMPACTION_LEVEL_KEY = "merges"
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Pace:
    """Streaming query options. Without a trigger ``interval``, the query processes the available data and stops.

    Tables are range-partitioned into blocks of ``ids_per_block`` consecutive ids. Ids increase over time, so a batch
    touches few partitions and its cost does not grow with the table's history.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    ids_per_block: int = 1_000_000

    def blocks_of(self, column: str) -> PartitionSpec:
        """Return a spec that range-partitions a table by the given id column."""
        return PartitionSpec(
            f"{column}_by_{self.ids_per_block}",
            f"coalesce({column}, 0) div {self.ids_per_block}",
        )


def start_stream(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame], object],
    options: Pace,
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint, processing each micro-batch in one transaction.

    The batch id is committed together with the batch's changes, so a batch that Spark replays after a restart
    is skipped if it was already committed.
    """
    commit_key = f"stream.{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= workspace.state.marks.get(commit_key, -1):
            return
        with short_lived_results(workspace.spark), workspace.transaction():
            process_batch(batch_df)
            workspace.state.marks[commit_key] = batch_id

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{workspace.folder}/streams/{name}"
    ).start()


@dataclass(frozen=True)
class Batch:
    """A materialized DataFrame with its partition values (``parts``) and row count."""

    rows: DataFrame
    parts: set[str]
    count: int

    @classmethod
    def of(cls, rows: DataFrame, partition_spec: PartitionSpec) -> Batch:
        """Materialize ``rows`` and collect their partition values in the same pass."""
        materialized = store(rows, parts=F.collect_set(partition_spec.column))
        return cls(
            materialized.rows, set(materialized.metrics["parts"]), materialized.count
        )

    def spread_by(self, key: str) -> DataFrame:
        """Repartition by ``key``, which must not be skewed, so larger batches get more tasks instead of larger ones."""
        return repartition_by_keys(self.rows, self.count // _ROWS_PER_TASK, key)


def partition_by_period(time_column: str, date_pattern: str) -> PartitionSpec:
    """Return a spec that partitions a table by ``time_column``, formatted with a date pattern such as yyyy-MM."""
    return PartitionSpec(
        "period", f"date_format(CAST({time_column} AS DATE), '{date_pattern}')"
    )


def append_new_rows(
    workspace: Workspace, table: str, rows: DataFrame, partition_spec: PartitionSpec
) -> tuple[Batch, DataFrame]:
    """Append distinct rows not yet in the table. Return them and the pre-existing rows of the affected partitions.

    Duplicates are combined map-side before the shuffle, and only the affected partitions are read. A partition
    that has accumulated too many directories is compacted into one.
    """
    incoming = Batch.of(
        conform_to_schema(rows, SCHEMAS[table]).distinct(), partition_spec
    )
    dir_counts = Counter(map(partition_of, workspace.paths(table)))
    if fragmented := {
        partition
        for partition in incoming.parts
        if dir_counts[partition] >= _MOST_FOLDERS_PER_PART
    }:
        workspace.append(
            table,
            workspace.take(table, partition_spec, fragmented),
            partition_spec.column,
        )
    existing_df = workspace.read_part(table, partition_spec, incoming.parts)
    added = workspace.append(
        table, incoming.rows.subtract(existing_df), partition_spec.column
    )
    return (
        Batch(
            workspace.read(table, added.paths),
            set(map(partition_of, added.paths)),
            added.count,
        ),
        existing_df,
    )


def compact(workspace: Workspace, table: str) -> None:
    """Run tiered compaction on an append-only table, merging directories at the same compaction level.

    Both the directory count and the write amplification grow logarithmically with the number of batches.
    """
    for level in count():
        paths = workspace.paths(table)
        level_paths = [path for path in paths if _get_compaction_level(path) == level]
        if len(level_paths) < _MOST_FOLDERS_PER_PART:
            return
        workspace.keep(table, [path for path in paths if path not in level_paths])
        workspace.append(
            table,
            workspace.read(table, level_paths),
            F.lit(level + 1).alias(_COMPACTION_LEVEL_KEY),
        )


def _get_compaction_level(path: str) -> int:
    return (
        int(partition_of(path))
        if path.rpartition("/")[2].startswith(f"{_COMPACTION_LEVEL_KEY}=")
        else 0
    )


def upsert_totals(
    workspace: Workspace,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    **aggregates: Callable[[str], Column],
) -> None:
    """Upsert aggregates by ``keys``, the first of which is a time column. Only the affected months are rewritten."""

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in aggregates.items()]
        )

    month_spec = partition_by_period(keys[0], "yyyy-MM")
    updates = Batch.of(aggregate_by_keys(rows), month_spec)
    merged_df = aggregate_by_keys(
        workspace.take(table, month_spec, updates.parts).unionByName(updates.rows)
    )
    workspace.append(
        table, merged_df.repartition(F.expr(month_spec.value)), month_spec.column
    )
