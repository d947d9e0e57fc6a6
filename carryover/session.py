"""Spark session setup, shared scratch paths, and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Shuffled hash joins avoid sorting wide rows; AQE picks them only when every partition fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Id columns compress so well that estimates based on file size would let oversized tables be broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Staging is partitioned by status; one concurrent writer per partition avoids sorting its wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # A run has hundreds of stages, many of them similar, and builds thousands of column expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Row counts are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the conversion; ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("carryover").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join(spark: SparkSession) -> None:
    """Apply the skew join defaults to an externally created session without overriding explicit settings."""
    for key, value in SESSION_DEFAULTS.items():
        if "skew" in key.lower() and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused path in the folder that all executors share (``spark.checkpoint.dir``).

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carryover-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/carryover/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently for better cluster utilization; return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
