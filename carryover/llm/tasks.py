"""Run numpy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.llm.arrays import lengths_to_offsets, run_start_indices, run_offsets
from carryover.operators.lineage import MaterializedFrame, store
from carryover.session import scratch_path
from carryover.sources.files import HadoopFileSystem

SLICE_BYTES = 4 << 20

Columns = Sequence[Any]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with an operator's column names."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty("text"))


def apply_with_passthrough(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or modifies ``text``, passing the other columns through in a struct."""
    passthrough_cols = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    transformed_df = transform(
        docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))
    )
    return transformed_df.select("text", "others.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip via shared storage, so that executors can import it without installing it."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, 'library')}.zip"
    HadoopFileSystem(spark, path).publish(path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def materialize_and_clean_shuffle(
    df: DataFrame, **metrics: Column
) -> MaterializedFrame:
    """Materialize a DataFrame to shared storage, and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return store(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of about ``SLICE_BYTES``; it must return the output columns in schema order."""
    return map_partitions(
        df,
        lambda batches: (
            func(batch_slice) for batch in batches for batch_slice in slice_batch(batch)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each slice, replacing existing columns with the same names."""
    computed_names = StructType.fromDDL(schema).names
    passthrough_schema = StructType(
        [
            field
            for field in df.schema.toNullable()
            if field.name.lower() not in computed_names
        ]
    )
    passthrough_names = passthrough_schema.names
    return map_slices(
        df,
        lambda batch: (*batch.select(passthrough_names).columns, *func(batch)),
        f"{passthrough_schema.toDDL()}, {schema}",
    )


def map_grouped_slices(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_slices``, but never split a group across slices. Intended for many small groups of bounded size."""
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df, lambda batches: map(func, _iter_grouped_slices(batches, key)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    to_batch = make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    to_batch = make_batch_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a batch with ``schema`` from Arrow arrays, numpy arrays or lists."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(map(_to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def slice_batch(
    batch: pa.RecordBatch, key: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Slice a batch by the byte size of its string, binary and list columns, never splitting a row or run of ``key``."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 4 * pc.list_value_length(column).fill_null(
                0
            ).to_numpy().astype(np.int64)
    slice_ids = lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES
    if key:
        slice_ids = slice_ids[run_start_indices(batch[key].to_numpy())]
    for start, end in pairwise(run_offsets(slice_ids)):
        yield batch.slice(start, end - start)


def _iter_grouped_slices(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_run_start := run_offsets(batch[key].to_numpy())[-2]:
            yield from slice_batch(
                pa.concat_batches([*pending, batch.slice(0, last_run_start)]), key
            )
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield from slice_batch(pa.concat_batches(pending), key)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
