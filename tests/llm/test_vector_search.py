import numpy as np
import pytest

from carryover.llm import queries
from carryover.llm.graph_search import GraphIndex
from carryover.llm.impact_search import ImpactIndex, exact_top_k
from tests.support import to_multiset, read_table, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [-float("inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def brute_force_knn(vectors, query_ids, k):
    """Yield (query_id, rank, vec_id, score) for each query's top k, summing dot products in component order."""
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        )


def compute_recall(hits, vectors, query_ids, k):
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(vectors, query_ids, k)
    }
    assert len(hits) == len(expected)
    return len(
        expected & {(hit["query_id"], hit["vec_id"], hit["score"]) for hit in hits}
    ) / len(expected)


@pytest.mark.parametrize(
    ("spread", "density"), [(2, 1.0), (300, 1.0), (300, 0.1), (10**8, 0.5)]
)
def test_early_termination_keeps_all_top_k_results(spread, density):
    rng = np.random.default_rng(spread)
    vectors = (
        rng.normal(0, spread, (3000, 16)) * (rng.random((3000, 16)) < density)
    ).astype(np.int64)
    index, candidate_counts = ImpactIndex(vectors), []
    for query in [*vectors[:40], *-np.abs(vectors[:10])]:
        scores = vectors @ query
        candidates = index.possible_members(query, 5)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates)
        candidate_counts.append(len(candidates))
    assert np.median(candidate_counts) <= 160


def test_exact_search_handles_shards_query_blocks_and_duplicates(spark):
    vectors = np.random.default_rng(1).normal(0, 0.3, (3000, 12))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, vectors)
    result_df = exact_top_k(
        embeddings_df,
        embeddings_df.where("vec_id % 50 = 0"),
        k=4,
        shard_size=700,
        queries_per_block=25,
    )
    expected = brute_force_knn(
        np.floor(1024 * vectors).astype(np.int64), range(0, 3000, 50), 4
    )
    assert to_multiset(result_df) == dict.fromkeys(expected, 1)


def test_exact_and_graph_search_handle_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (2, [-1.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [1.0, 2.0, 9.0]),
        (6, [1e30]),
    ]
    embeddings_df = spark.createDataFrame(
        rows + INVALID_EMBEDDINGS, EMBEDDINGS_SCHEMA
    ).selectExpr("*", "1 AS vector", "2 AS shard")
    query_df = embeddings_df.where("vec_id = 1 OR vec_id >= 90")
    empty_df = embeddings_df.limit(0)
    exact_df = exact_top_k(embeddings_df, query_df, 10, scale=1)
    assert sorted(to_multiset(exact_df)) == [
        (1, 1, 5, 5),
        (1, 2, 3, 0),
        (1, 3, 4, 0),
        (1, 4, 2, -1),
    ]
    assert sorted(
        to_multiset(GraphIndex.build(embeddings_df).search(query_df, 10))
    ) == [(1, 1, 6, 1e30), (1, 2, 5, 5), (1, 3, 2, -1)]
    assert (
        exact_top_k(empty_df, query_df, 3).count()
        == GraphIndex.build(empty_df).search(query_df, 3).count()
        == 0
    )
    assert GraphIndex.build(query_df).search(query_df, 3).count() == 0


def test_graph_search_recall_on_sample_data(spark, medium):
    rows = sorted(read_table(medium, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_rows(queries.search_graph(spark, medium)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        > 0.97
    )


def test_graph_search_handles_varying_norms_clusters_and_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.02, (1000, 32))
    embeddings_df = create_embeddings_df(spark, vectors)
    index = GraphIndex.build(embeddings_df, shard_size=4000)
    query_df = embeddings_df.where("vec_id % 47 = 0")
    recall = compute_recall(
        collect_rows(index.search(query_df, 10, queries_per_block=50)),
        vectors,
        range(0, 6000, 47),
        10,
    )
    assert recall > 0.95 and index.recall(query_df, 10) == pytest.approx(recall)
