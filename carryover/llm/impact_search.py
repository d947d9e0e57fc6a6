"""Exact top-k inner-product search using an impact-ordered index and score-at-a-time evaluation.

See Anh and Moffat, "Pruned query evaluation using pre-computed impacts", 2006. Each segment lists the rows that
share a quantization level in one dimension. A query processes segments in descending order of impact and terminates
early once score bounds leave only a few top-k candidates. These are rescored with exact integer arithmetic.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import concat_ranges, run_offsets
from carryover.llm.tasks import Columns
from carryover.llm.vectors import (
    top_k_hits,
    to_padded_matrix,
    part_of,
    search_shards,
    get_valid_vectors,
)
from carryover.operators.lineage import materialize, store

SCALE = 1024
SHARD_SIZE = 8192
QUERIES_PER_BLOCK = 1024

_LEVELS = 64
_PROOF_ATTEMPTS = 12
_RESCORED_PER_HIT = 32
# Squared norms below this limit guarantee that every inner product fits in int64.
_MAX_SQUARED_LENGTH = 9.2e18


class ImpactIndex:
    """Impact-ordered index over integer vectors. Each posting segment summarizes its values by their min and max."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        levels = values // (np.abs(values).max(initial=0) // _LEVELS + 1)
        order = np.lexsort((levels, dimensions))
        offsets = run_offsets(dimensions[order], levels[order])
        self._postings = rows[order]
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._dimensions = dimensions[order[self._starts]]
        minima, maxima = (
            ufunc.reduceat(values[order], self._starts)
            for ufunc in (np.minimum, np.maximum)
        )
        self._middles = (maxima + minima) / 2
        self._radii = (maxima - minima) / 2

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate rows guaranteed to include the top ``k`` and all rows tied with the k-th."""
        accumulators = np.zeros(len(self.vectors))
        candidates = np.arange(len(self.vectors))
        weights = query[self._dimensions]
        impacts = weights * self._middles
        errors = np.abs(weights) * self._radii
        # Per-segment bound on how far a row's score can exceed its accumulator: the full contribution until the
        # segment is processed, then only the quantization error.
        residual_bounds = impacts + errors
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        batch_ids = (
            np.cumsum(self._lengths[order])
            * _PROOF_ATTEMPTS
            // (self._lengths[order].sum() + 1)
        )
        tolerance = 1e-12 * np.abs(impacts).sum()
        for segments in np.split(order, run_offsets(batch_ids)[1:-1]):
            if len(candidates) <= _RESCORED_PER_HIT * k:
                break
            lengths = self._lengths[segments]
            postings = self._postings[concat_ranges(self._starts[segments], lengths)]
            accumulators += np.bincount(
                postings, np.repeat(impacts[segments], lengths), len(accumulators)
            )
            residual_bounds[segments] = errors[segments]
            dimension_bounds = np.zeros(len(query))
            np.maximum.at(dimension_bounds, self._dimensions, residual_bounds)
            threshold = (
                self.vectors[np.argpartition(-accumulators, k)[:k]] @ query
            ).min()
            candidates = np.flatnonzero(
                accumulators + dimension_bounds.sum() + tolerance >= threshold
            )
        return candidates


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantize each component x to floor(scale * x), dropping vectors that are invalid or could overflow int64."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) * scale + 1, 2)
    )
    valid_vectors = get_valid_vectors(embeddings).where(
        squared_norm < _MAX_SQUARED_LENGTH
    )
    return valid_vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    shard_size: int = SHARD_SIZE,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` rows for each query, excluding self-matches.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``, the integer inner product of the quantized
    vectors. Ties are broken by lowest id. The result is empty if either input is empty.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows are deduplicated by id, and short
    vectors are zero-padded. Rows with a null id, a null vector, null or non-finite components, or a squared norm
    that would overflow int64 are dropped.
    """
    vectors = store(quantize(embeddings, scale))
    num_shards = vectors.count // shard_size + 1
    sharded = vectors.rows.withColumn("shard", part_of(num_shards))
    query_vectors = materialize(quantize(queries, scale))
    return search_shards(
        sharded,
        num_shards,
        query_vectors,
        queries_per_block,
        partial(_search_shard, k=k),
        k,
        "long",
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> Columns:
    index = ImpactIndex(to_padded_matrix(shard["vector"]))
    vec_ids = shard["vec_id"].to_numpy()
    hits = []
    for query_id, query in zip(
        block["query_id"].to_numpy(),
        to_padded_matrix(block["query"], index.vectors.shape[1]),
    ):
        # Request one extra candidate, since the query may match its own row.
        rows = index.possible_members(query, k + 1)
        hits.append(
            top_k_hits(
                np.full(len(rows), query_id),
                vec_ids[rows],
                index.vectors[rows] @ query,
                k,
            )
        )
    return [np.concatenate(column) for column in zip(*hits)]
