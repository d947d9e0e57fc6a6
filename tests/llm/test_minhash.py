import random
import string
from itertools import combinations

import pyarrow as pa
import pytest

from carryover.llm import linking, minhash
from carryover.llm.arrays import from_binary_array
from carryover.llm.components import connected_components
from carryover.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    words_of,
)
from tests.support import to_multiset, read_table

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    words = words_of((text or "").translate(TO_LOWER))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x & y and 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return {
        (i, len(shingles), component_ids[i], component_ids[i] == i): 1
        for i, shingles in enumerate(shingle_sets)
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def test_clusters_match_brute_force_when_buckets_are_split(spark, tiny, monkeypatch):
    monkeypatch.setattr(minhash, "_TEXTS_PER_BLOCK", 32)
    monkeypatch.setattr(minhash, "_SHINGLES_PER_BLOCK", 3000)
    rng = random.Random(5)
    base = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 80)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    overlapping = [
        passage + generate_words(rng, rng.randint(4, 30)) for _ in range(100)
    ]
    short_doc = generate_words(rng, 13)
    boundary_cases = [
        short_doc,
        short_doc[:11],
        short_doc[:9],
        ["One"],
        ["É"],
        ["é"],
        ["a", "b"],
        ["a", "b", "c"],
    ]
    texts = [
        " ".join(words)
        for words in chain + variants + overlapping + boundary_cases + [chain[9]] * 50
    ] + EDGE_CASE_TEXTS * 2
    texts += [row["text"] for row in read_table(tiny, "documents")]
    rng.shuffle(texts)
    actual = near_duplicate_classes(
        create_documents_df(spark, texts), MinHash(shingle_words=4)
    )
    assert to_multiset(actual) == brute_force_clusters(texts, 4)


def test_shared_passage_alone_does_not_trigger_cross_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_TEXTS_PER_BLOCK", 4)
    original_tiles = linking._straggler_tiles
    straggler_counts = []
    rng = random.Random(6)

    def spy_straggler_tiles(rows, block_weight):
        straggler_counts.append(rows.select("node").distinct().count())
        return original_tiles(rows, block_weight)

    monkeypatch.setattr(linking, "_straggler_tiles", spy_straggler_tiles)
    passage = generate_words(rng, 40)
    docs = create_documents_df(
        spark, [" ".join(passage + generate_words(rng, 80)) for _ in range(1000)]
    ).coalesce(2)
    assert near_duplicate_classes(docs).where("kept").count() == 1000
    assert straggler_counts and max(straggler_counts) <= 10


def test_signatures_estimate_jaccard_similarity():
    rng, texts = random.Random(2), []
    for _ in range(500):
        words = generate_words(rng, 104, vocabulary=10**9)
        texts += [" ".join(words), " ".join(words[:84])]
    *_, signatures, _ = MinHash().sign(
        pa.record_batch({"doc_id": range(1000), "text": texts})
    )
    min_hashes = from_binary_array(signatures, "<u4")[0].reshape(500, 2, -1)
    estimates = (min_hashes[:, 0] == min_hashes[:, 1]).mean(1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(300, 700)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    )
    assert to_multiset(actual) == {
        pair: 1 for pair in component_ids.items() if pair[0] != pair[1]
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  B"),
        (None, "a b"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "false AS kept", "*", "7 AS node"
    )
    assert to_multiset(drop_near_duplicates(docs)) == {
        (False, 2, "a b", 7): 1,
        (False, None, "a b", 7): 2,
        (False, 4, None, 7): 1,
        (False, 5, None, 7): 1,
    }
    assert drop_near_duplicates(docs.limit(0)).count() == 0
