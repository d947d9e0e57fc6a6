"""Shared vector search helpers: input validation, sharding, and searching shards with blocks of queries.

Shards and query blocks are hash-partitioned by id, so duplicate vectors cannot cause skew. Nothing is
broadcast: each task holds one shard and one block, and returns only its top-k rows per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import (
    from_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_indices,
)
from carryover.llm.tasks import Columns, make_batch_builder
from carryover.operators.groups import top_n_per_key


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (doubles) for rows with an id and a finite ``embedding``, deduplicated by id."""
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT)", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.where(F.isnotnull("vec_id") & is_finite).dropDuplicates(["vec_id"])


def part_of(num_partitions: int) -> Column:
    """Return a row's shard or block index by hash-partitioning on ``vec_id``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows of length ``width`` (default: the longest). Zero padding preserves inner products."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)), values.dtype)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    """Return the ``k`` highest-scoring hits per query, excluding self-matches and breaking ties by smallest id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[np.arange(len(order)) - run_start_indices(query_ids[order]) < k]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]


def search_shards(
    sharded_vectors: DataFrame,
    num_shards: int,
    queries: DataFrame,
    queries_per_block: int,
    search_fn: Callable[[pa.Table, pa.Table], Columns],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search_fn`` to get the ``top_k_hits`` of each (shard, query block) pair, then rank the global top k."""
    num_blocks = queries.count() // queries_per_block + 1
    to_batch = make_batch_builder(
        queries.sparkSession, f"query_id long, vec_id long, score {score_type}"
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            to_batch(
                search_fn(shard, block) if len(shard) and len(block) else ([], [], [])
            )
        )

    def explode_partition_ids(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    replicated_queries = queries.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        part_of(num_blocks).alias("block"),
        explode_partition_ids(num_shards).alias("shard"),
    )
    replicated_shards = sharded_vectors.withColumn(
        "block", explode_partition_ids(num_blocks)
    )
    cogrouped = replicated_shards.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )
    ranked = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
