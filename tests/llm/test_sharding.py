import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest

from carryover.llm import queries, sharding
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_texts,
)
from tests.support import to_multiset, read_table, collect_rows


def check_shard_sizes(manifest):
    """Assert that shards are contiguous in digest order and slots are consecutive, and return bytes per shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    sorted_rows = sorted(manifest, key=lambda row: (row["digest"], row["slot"]))
    for row in sorted_rows:
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    for prev_row, curr_row in pairwise(sorted_rows):
        assert curr_row["shard"] - prev_row["shard"] in (
            (0,) if prev_row["digest"] == curr_row["digest"] else (0, 1)
        )
    return shard_sizes


@pytest.mark.parametrize("seed", range(20))
def test_split_points_minimize_max_shard_size(seed):
    rng = random.Random(seed)
    prefix_sums = list(
        accumulate((rng.choice([1, 2, 5, 9, 40]) for _ in range(10)), initial=0)
    )

    def get_max_shard_size(splits):
        return max(
            prefix_sums[end] - prefix_sums[start]
            for start, end in pairwise([0, *splits])
        )

    actual = sharding.greedy_split_points(
        prefix_sums, sharding.find_min_capacity(prefix_sums, 4), 4
    )
    assert actual[-1] == 10
    assert get_max_shard_size(actual) == min(
        get_max_shard_size([*splits, 10]) for splits in combinations(range(1, 10), 3)
    )


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_distributed_sharding_achieves_optimal_capacity(spark, shards):
    texts = generate_texts(6000, longest=40)
    manifest = collect_rows(
        sharding.assign_shards(
            create_documents_df(spark, texts + texts[:500] + EDGE_CASE_TEXTS), shards
        )
    )
    size_by_digest = Counter()
    for row in sorted(manifest, key=lambda row: row["digest"]):
        size_by_digest[row["digest"]] += row["size"]
    shard_sizes = check_shard_sizes(manifest)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == sharding.find_min_capacity(
        list(accumulate(size_by_digest.values(), initial=0)), shards
    )


def test_hot_key_is_isolated_and_other_shards_stay_balanced(spark):
    docs = create_documents_df(
        spark, generate_texts(2000, longest=20) + ["the same " * 8] * 1000
    )
    *other_sizes, hot_size = sorted(
        check_shard_sizes(collect_rows(sharding.assign_shards(docs, 8))).values()
    )
    assert (
        hot_size == 73_000
        and len(other_sizes) == 7
        and max(other_sizes) < 1.4 * sum(other_sizes) / 7
    )


def test_manifest_sizes_and_checksums_match_sample_data(spark, tiny):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table(tiny, "documents")
    }
    actual = to_multiset(
        queries.shard_documents(spark, tiny),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "")], DOCUMENTS_SCHEMA
    )
    docs = docs.selectExpr("*", "9 AS shard", "'x' AS digest")
    manifest = sharding.assign_shards(docs, 16)
    assert sorted(check_shard_sizes(collect_rows(manifest)).values()) == [2, 2, 4]
    sharding.write_shards(docs, manifest, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(written, "doc_id", "shard", "slot") == to_multiset(
        manifest, "doc_id", "shard", "slot"
    )
    assert to_multiset(written, "doc_id", "text") == {
        (1, "a"): 2,
        (None, "b"): 1,
        (2, ""): 1,
        (3, ""): 1,
    }
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0
