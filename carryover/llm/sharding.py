"""Split a corpus into shards of similar byte size, colocating identical texts (a minimax contiguous partition).

Groups of identical texts are ordered by digest, which also randomizes the corpus order. Binary search finds the
minimum capacity at which greedy packing, in that order, fits within the requested number of shards.

The search avoids collecting every group. It works on buckets of groups that share a digest prefix, and uses Spark
to refine only the buckets at greedy split points. Once each of those holds a single group, the split points match
those of the full group list, and the capacity is the exact minimum. Each pass collects at most 256 buckets per
shard and probed capacity, and the number of passes is logarithmic in the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.tasks import select_id_and_text
from carryover.operators.lineage import materialize
from carryover.operators.ordered import RunningWindow

_PROBES = 4


class _PrefixBucket(NamedTuple):
    prefix: str
    size: int
    is_one_group: bool


def greedy_split_points(
    offsets: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's exclusive end index, given ``offsets``, the cumulative item sizes starting at 0.

    An item larger than the capacity gets its own shard, so it does not inflate the capacity of all other shards.
    """
    splits, split = [], 0
    for _ in range(num_shards):
        split = min(
            max(bisect_right(offsets, offsets[split] + capacity) - 1, split + 1),
            len(offsets) - 1,
        )
        splits.append(split)
    return splits


def find_min_capacity(offsets: Sequence[int], num_shards: int) -> int:
    """Return the minimum capacity at which ``greedy_split_points`` assigns every item to a shard."""
    return bisect_left(
        range(offsets[-1]),
        len(offsets) - 1,
        key=lambda capacity: greedy_split_points(offsets, capacity, num_shards)[-1],
    )


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Build the manifest: ``doc_id``, ``size``, ``text_crc32``, ``digest``, ``shard`` and ``slot`` (0-based) per row.

    The size is the text's UTF-8 byte length plus one for a separator. Null text is treated as empty. Every row
    gets a slot, including duplicates and rows with a null id; identical texts are ordered by id. A shard is empty
    only if there are fewer distinct texts than shards. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    metadata_df = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            (F.octet_length("text").cast("long") + 1).alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            _text_digest(),
        )
    )
    slot_window = RunningWindow(["shard"], ["digest", "doc_id"])
    sharded_df = slot_window.slice(
        metadata_df.withColumn(
            "shard",
            F.expr(_shard_lookup_sql(_find_boundary_prefixes(metadata_df, num_shards))),
        )
    )
    return slot_window.earlier_sum(sharded_df, F.lit(1), "slot").select(
        *metadata_df.columns, "shard", "slot"
    )


def write_shards(docs: DataFrame, manifest_df: DataFrame, folder: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as Parquet to a new folder, partitioned by shard and sorted by slot."""
    texts_df = (
        select_id_and_text(docs)
        .select("*", _text_digest())
        .dropDuplicates(["doc_id", "digest"])
    )
    joined_df = manifest_df.withColumn("key", F.struct("doc_id", "digest")).join(
        texts_df.select(F.struct("doc_id", "digest").alias("key"), "text"), "key"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "doc_id", "text").write.partitionBy(
        "shard"
    ).parquet(folder)


def _text_digest() -> Column:
    return F.substring(F.sha2("text", 256), 1, 32).alias("digest")


def _find_boundary_prefixes(df: DataFrame, num_shards: int) -> list[str]:
    """Return the starting digest prefix of each shard after the first."""
    buckets = _split_buckets(df, [""])
    while True:
        offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
        capacity = find_min_capacity(offsets, num_shards)
        splits = _avoid_empty_shards(
            greedy_split_points(offsets, capacity, num_shards), len(buckets)
        )
        candidate_splits = [
            0,
            *splits,
            *greedy_split_points(offsets, capacity, num_shards),
            *greedy_split_points(offsets, capacity - 1, num_shards),
        ]
        if not _prefixes_to_refine(buckets, candidate_splits):
            return [buckets[split].prefix for split in splits if split < len(buckets)]
        # Finer buckets can lower the capacity as far as the mean. Refining split points in that range saves passes.
        mean_size = min(offsets[-1] // num_shards, capacity)
        for probe in range(_PROBES):
            candidate_splits += greedy_split_points(
                offsets,
                mean_size + (capacity - mean_size) * probe // _PROBES,
                num_shards,
            )
        coarse_prefixes = _prefixes_to_refine(buckets, candidate_splits)
        buckets = sorted(
            [bucket for bucket in buckets if bucket.prefix not in coarse_prefixes]
            + _split_buckets(df, coarse_prefixes)
        )


def _avoid_empty_shards(splits: list[int], num_items: int) -> list[int]:
    return [
        min(split, max(num_items - len(splits), 0) + shard + 1)
        for shard, split in enumerate(splits)
    ]


def _prefixes_to_refine(buckets: list[_PrefixBucket], splits: list[int]) -> set[str]:
    return {
        buckets[split].prefix
        for split in splits
        if split < len(buckets) and not buckets[split].is_one_group
    }


def _split_buckets(df: DataFrame, prefixes: Collection[str]) -> list[_PrefixBucket]:
    """Return the child buckets formed by extending each prefix by two hex digits."""
    child_prefixes = [
        F.when(
            F.substring("digest", 1, length).isin(list(prefixes)),
            F.substring("digest", 1, length + 2),
        )
        for length in set(map(len, prefixes))
    ]
    # Comparing numbers rather than strings keeps this a hash aggregate.
    halves = [
        F.conv(F.substring("digest", start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]
    is_one_group = (F.min(halves[0]) == F.max(halves[0])) & (
        F.min(halves[1]) == F.max(halves[1])
    )
    matched_df = df.withColumn("prefix", F.coalesce(*child_prefixes)).where(
        "prefix IS NOT NULL"
    )
    return sorted(
        map(
            _PrefixBucket._make,
            matched_df.groupBy("prefix").agg(F.sum("size"), is_one_group).collect(),
        )
    )


def _shard_lookup_sql(prefixes: Sequence[str], first_shard: int = 0) -> str:
    """Build a SQL expression that finds a digest's shard by binary search over the boundary prefixes."""
    if not prefixes:
        return str(first_shard)
    middle = len(prefixes) // 2
    lower = _shard_lookup_sql(prefixes[:middle], first_shard)
    upper = _shard_lookup_sql(prefixes[middle + 1 :], first_shard + middle + 1)
    return f"if(digest < '{prefixes[middle]}', {lower}, {upper})"
