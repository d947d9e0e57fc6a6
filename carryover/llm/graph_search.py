"""Approximate nearest-neighbour search by inner product, using beam search over one robust-pruned graph per shard.

Every row is indexed, and the index is materialized to shared storage for reuse across searches. Duplicate vectors
within a shard are collapsed into one node, since they would otherwise fill each other's neighbour lists and the beam.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from carryover.llm.pruned_graph import beam_search, build_graph
from carryover.llm.tasks import Columns, map_groups
from carryover.llm.vectors import (
    top_k_hits,
    to_padded_matrix,
    part_of,
    search_shards,
    get_valid_vectors,
)
from carryover.operators.lineage import materialize

SHARD_SIZE = 8192
QUERIES_PER_BLOCK = 2048

_LONGEST_FIRST = 64


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index for approximate nearest-neighbour search.

    ``nodes`` has columns ``shard``, ``node``, ``vec_ids`` (all ids sharing the vector), ``vector`` and ``neighbours``.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 48,
        width: int = 32,
        alpha: float = 1.2,
        shard_size: int = SHARD_SIZE,
    ) -> GraphIndex:
        """Index (``vec_id``, ``embedding``) rows with ``degree`` edges per node and a beam width of ``width``.

        Rows are deduplicated by id, and short vectors are zero-padded. Rows with a null id, a null or zero vector,
        or null or non-finite components are dropped. Other columns are ignored.
        """
        num_shards = embeddings.count() // shard_size + 1
        sharded = _nonzero_vectors(embeddings).withColumn("shard", part_of(num_shards))
        schema = "shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
        index_shard = partial(_index_shard, degree=degree, width=width, alpha=alpha)
        return cls(
            materialize(map_groups(sharded, "shard", index_shard, schema)), num_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        width: int = 128,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding self-matches.

        Queries follow the same schema and validation rules as indexed rows. The result has ``query_id``, ``rank``,
        ``vec_id`` and ``score``, the double-precision inner product of the original vectors. Ties are broken by
        lowest id. The result is empty if the index is empty or there are no queries.
        """
        return self._ranked(
            queries,
            partial(_search_graph, k=k, width=max(width, k + 1)),
            k,
            queries_per_block,
        )

    def recall(self, queries: DataFrame, k: int, width: int = 128) -> float:
        """Compute the recall@k of ``search`` against a brute-force scan of every shard."""
        approx_hits = self.search(queries, k, width).select(
            "query_id", "vec_id", F.lit(1.0).alias("found")
        )
        exact_hits = self._ranked(queries, partial(_scan, k=k), k, QUERIES_PER_BLOCK)
        recall = (
            exact_hits.join(approx_hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.zeroifnull("found")))
            .first()[0]
        )
        return 1.0 if recall is None else recall

    def _ranked(
        self, queries: DataFrame, search_fn: partial, k: int, queries_per_block: int
    ) -> DataFrame:
        valid_queries = materialize(_nonzero_vectors(queries))
        return search_shards(
            self.nodes,
            self.shards,
            valid_queries,
            queries_per_block,
            search_fn,
            k,
            "double",
        )


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return get_valid_vectors(embeddings).where(
        F.exists("vector", lambda component: component != 0)
    )


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors to a median L-infinity norm of 1, regardless of input scale, then clip and cast to float32."""
    return np.clip(vectors / np.median(np.abs(vectors).max(1)), -1e15, 1e15).astype(
        np.float32
    )


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Project vectors stereographically onto the unit sphere for graph construction.

    High-norm vectors, which have the largest inner products, cluster near the pole and become well-connected hubs
    (Zhou et al., "Möbius transformation for fast inner product search on graph", 2019). Distance ordering is
    preserved among vectors of equal norm.
    """
    squared_norms = (_scale_vectors(vectors) ** 2).sum(1, keepdims=True)
    return np.hstack([2 * _scale_vectors(vectors), squared_norms - 1]) / (
        squared_norms + 1
    )


def _index_shard(shard: pa.Table, degree: int, width: int, alpha: float) -> Columns:
    distinct, inverse = np.unique(
        to_padded_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    # The first nodes are the search entry points: the highest-norm vectors, which are the top hits for many queries,
    # followed by a random sample.
    order = np.argsort(-np.linalg.norm(_scale_vectors(distinct), axis=1), kind="stable")
    np.random.default_rng(0).shuffle(order[_LONGEST_FIRST:])
    vectors = distinct[order]
    row_to_node = np.argsort(order)[inverse.ravel()]
    vec_ids = shard["vec_id"].to_numpy()
    graph = build_graph(_project_to_sphere(vectors), degree, width, alpha)
    row_offsets = np.arange(len(vectors) + 1)
    return (
        shard["shard"][: len(vectors)],
        row_offsets[:-1],
        to_list_array(
            vec_ids[np.lexsort((vec_ids, row_to_node))],
            lengths_to_offsets(np.bincount(row_to_node)),
        ),
        to_list_array(vectors.ravel(), row_offsets * vectors.shape[1]),
        to_list_array(graph.ravel(), row_offsets * graph.shape[1]),
    )


def _search_graph(shard: pa.Table, block: pa.Table, k: int, width: int) -> Columns:
    shard = shard.sort_by("node")
    vectors = to_padded_matrix(shard["vector"])
    queries = to_padded_matrix(block["query"], vectors.shape[1])
    scaled_queries = queries / np.abs(queries).max(
        1, keepdims=True, initial=np.finfo(float).tiny
    )
    candidates = beam_search(
        _scale_vectors(vectors),
        to_padded_matrix(shard["neighbours"]),
        scaled_queries.astype(np.float32),
        width,
    )
    return _rescore_candidates(shard, block, candidates, k)


def _scan(shard: pa.Table, block: pa.Table, k: int) -> Columns:
    vectors = to_padded_matrix(shard["vector"])
    nearest = [
        np.argsort(-(vectors @ query))[: k + 1].copy()
        for query in to_padded_matrix(block["query"], vectors.shape[1])
    ]
    return _rescore_candidates(shard, block, np.array(nearest), k)


def _rescore_candidates(
    shard: pa.Table, block: pa.Table, candidates: np.ndarray, k: int
) -> Columns:
    """Rescore each query's candidate nodes and return the top ``k`` hits.

    Scores are summed in component order so that identical vectors get exactly the same score.
    """
    vectors = to_padded_matrix(shard["vector"])
    scores = np.zeros(candidates.shape)
    for components, weights in zip(
        vectors.T, to_padded_matrix(block["query"], vectors.shape[1]).T
    ):
        scores += components[candidates] * weights[:, None]
    vec_ids, offsets = from_list_array(shard["vec_ids"])
    # A node's ids are sorted and share one score, so only the first k + 1 can be in a query's top k.
    id_counts = np.minimum(np.diff(offsets), k + 1)[candidates]
    query_ids = np.repeat(block["query_id"].to_numpy(), id_counts.sum(1))
    rows = concat_ranges(offsets[candidates.ravel()], id_counts.ravel())
    return top_k_hits(
        query_ids, vec_ids[rows], np.repeat(scores.ravel(), id_counts.ravel()), k
    )
