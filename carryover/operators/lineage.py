"""Truncate lineage by writing a DataFrame to shared storage and reading it back.

The files survive executor loss, allow column pruning downstream, and give the optimizer accurate size
statistics for deciding whether to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carryover.session import scratch_path
from carryover.sources.files import HadoopFileSystem

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame read back from storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


class MetricsObserver:
    """Collects the row count and other metrics while ``rows`` is written, without an extra pass."""

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        self._observation = Observation()
        aggregates = [column.alias(name) for name, column in metrics.items()]
        self.rows = rows.observe(
            self._observation, F.expr("count(*) AS _rows"), *aggregates
        )

    def reading(self) -> tuple[int, dict[str, Any]]:
        """Return the row count and the metrics by name, once the write has finished."""
        metrics = dict(self._observation.get)
        return metrics.pop("_rows"), metrics


def store(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write ``rows`` to the shared scratch directory, collecting metrics during the write."""
    spark = rows.sparkSession
    observer = MetricsObserver(rows, **metrics)
    path = scratch_path(spark, "rows")
    observer.rows.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return MaterializedFrame(
        spark.read.schema(rows.schema).parquet(path), *observer.reading()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read several times or must not change between reads."""
    return store(rows).rows


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that ``store`` created within this context."""
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            HadoopFileSystem(spark, path).delete(path)
