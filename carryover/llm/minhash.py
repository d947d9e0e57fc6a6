"""Near-duplicate detection using MinHash with LSH banding.

1. Compute each text's MinHash signature by applying universal hash functions to its word shingles. Texts with
   identical shingle sets are reduced to one representative.
2. Bucket texts that match on a whole band, then verify their signatures within each bucket. The connected
   components of the verified pairs are the candidate clusters.
3. Confirm edges within each candidate cluster by exact Jaccard similarity. Each text is therefore shuffled once,
   however many buckets it is in, and no edge depends on an estimate.
4. The duplicate classes are the connected components of the confirmed edges.

Bucket sizes are not capped (see ``linking``). With the default settings, the combined false negative rate of banding
and verification is below one in five million for a pair at the threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    is_run_start,
    to_binary_array,
)
from carryover.llm.components import connected_components
from carryover.llm.fingerprints import Occurrences, map_shared_occurrences
from carryover.llm.linking import UnionFind, link_within_groups
from carryover.llm.tasks import (
    Columns,
    select_id_and_text,
    map_slices,
    materialize_and_clean_shuffle,
)
from carryover.llm.words import WordSpans

_TEXTS_PER_BLOCK = 1024
_SHINGLES_PER_BLOCK = 1 << 19
_SHINGLES_PER_PRODUCT = 2048
_VERIFICATION_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Links texts whose shingle sets (``shingle_words``-grams) have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values, set so a pair at the threshold almost always passes."""
        threshold, size = self.percent / 100, self.size
        binomial_pmf = (
            math.comb(size, count)
            * threshold**count
            * (1 - threshold) ** (size - count)
            for count in range(size)
        )
        return sum(cdf <= _VERIFICATION_MISS_RATE for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as a flat array of 64-bit hashes, with per-text offsets."""
        words = WordSpans(pc.ascii_lower(texts))
        is_shingle_start = (
            words.remaining
            >= np.minimum(words.counts, self.shingle_words)[words.owners]
        )
        hashes = words.sequence_hashes(self.shingle_words)[is_shingle_start]
        text_indices = words.owners[is_shingle_start]
        for text_hashes in np.split(hashes, run_offsets(text_indices)):
            text_hashes.sort()
        is_distinct = is_run_start(text_indices, hashes)
        return hashes[is_distinct], lengths_to_offsets(
            np.bincount(text_indices[is_distinct], minlength=len(texts))
        )

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's id, shingle count, 128-bit set digest, signature and sketch (the signature's low bytes)."""
        hashes, offsets = self.shingle_sets(batch["text"])
        non_empty = np.flatnonzero(np.diff(offsets))
        digests = np.zeros((len(batch), 2), "<u8")
        signatures = np.zeros((len(batch), self.size), "<u4")
        digests[non_empty] = np.transpose(
            [
                np.add.reduceat(part, offsets[non_empty])
                for part in (hashes, mix64(hashes))
            ]
        )
        keys = hashes.astype(np.uint32)
        values = np.empty(len(hashes), np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.size, 2), dtype=np.uint32
        )
        for hash_index, (factor, addend) in enumerate(coefficients):
            np.add(
                np.multiply(keys, factor | np.uint32(1), out=values), addend, out=values
            )
            signatures[non_empty, hash_index] = np.minimum.reduceat(
                values, offsets[non_empty]
            )
        row_offsets = np.arange(len(batch) + 1)
        packed = [
            to_binary_array(matrix, row_offsets * matrix.shape[1])
            for matrix in (digests, signatures, signatures.astype("u1"))
        ]
        return batch["doc_id"], np.diff(offsets), *packed

    def minimum_sets(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert each signature to a set of hashed (position, value) pairs; return the flat hashes and offsets."""
        min_hashes, offsets = from_binary_array(signatures, "<u4")
        return (
            mix64(
                (min_hashes.reshape(-1, self.size) + (np.arange(self.size) << 32))
                .astype(np.uint64)
                .ravel()
            ),
            offsets,
        )

    def link_by_sketch(
        self, sketches: pa.Array, cell_offsets: np.ndarray, union_find: UnionFind
    ) -> None:
        """Union rows in a cell with enough matching sketch values, comparing each to the rows 1, 2, 3... ahead."""
        matrix = from_binary_array(sketches, "u1")[0].reshape(-1, self.size)
        sizes = np.diff(cell_offsets)
        row_to_cell = lengths_to_parent_indices(sizes)
        min_lag = 1
        while len(
            pending := np.intersect1d(
                union_find.open_cells(cell_offsets), np.flatnonzero(sizes > min_lag)
            )
        ):
            rows = concat_ranges(cell_offsets[pending], sizes[pending])
            transposed = np.ascontiguousarray(matrix[rows].T)
            for lag in range(min_lag, min(2 * min_lag, sizes[pending].max())):
                matches = (transposed[:, lag:] == transposed[:, :-lag]).view(np.uint8)
                similar = np.flatnonzero(
                    matches.sum(0, np.min_scalar_type(self.size))
                    >= self.least_agreement
                )
                left, right = rows[similar], rows[similar + lag]
                same_cell = row_to_cell[left] == row_to_cell[right]
                union_find.unite(left[same_cell], right[same_cell])
            min_lag *= 2

    def link_by_set(
        self, texts: pa.Array, cell_offsets: np.ndarray, union_find: UnionFind
    ) -> None:
        """Union rows in a cell whose exact Jaccard similarity meets the threshold."""
        hashes, offsets = self.shingle_sets(texts)
        for cell in union_find.open_cells(cell_offsets):
            set_offsets = offsets[cell_offsets[cell] : cell_offsets[cell + 1] + 1]
            sizes = np.diff(set_offsets)
            intersections = _intersection_sizes(
                hashes[set_offsets[0] : set_offsets[-1]], sizes
            )
            adjacency = intersections * (100 + self.percent) >= np.add.outer(
                sizes * self.percent, sizes * self.percent
            )
            # Union one edge per row in each iteration to merge a clique without enumerating its pairs.
            while True:
                roots = union_find.roots[cell_offsets[cell] : cell_offsets[cell + 1]]
                adjacency &= roots[:, None] != roots
                if not len(rows := np.flatnonzero(adjacency.any(1))):
                    break
                union_find.unite(
                    cell_offsets[cell] + rows,
                    cell_offsets[cell] + adjacency.argmax(1)[rows],
                )


def near_duplicate_classes(
    docs_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its class) and ``kept`` for each row.

    Matching ignores ASCII case. A text shorter than a shingle has one shingle; a null text or one with no words has
    none and matches nothing. Rows with a null id are kept without being compared. Rows that share an id count as
    one document, but each is returned. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = select_id_and_text(docs_df)
    schema = (
        "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"
    )
    signatures_df = materialize_and_clean_shuffle(
        map_slices(texts_df, minhash.sign, schema)
    ).rows
    is_comparable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    set_aggs = [
        F.any_value(column).alias(column)
        for column in ("n_shingles", "signature", "sketch")
    ]
    sets_df = (
        signatures_df.where(is_comparable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *set_aggs)
    )
    sets_df = materialize_and_clean_shuffle(sets_df).rows

    candidates_df = connected_components(_link_by_sketch_similarity(sets_df, minhash))
    components_df = connected_components(
        _link_by_exact_jaccard(candidates_df, sets_df, texts_df, minhash)
    )

    classes_df = sets_df.join(components_df, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component_id"
    )
    compared_df = (
        signatures_df.where(is_comparable)
        .join(classes_df, "digest")
        .select("doc_id", "n_shingles", "component_id")
    )
    all_docs_df = compared_df.union(
        signatures_df.where(~is_comparable).select("doc_id", "n_shingles", "doc_id")
    )
    return all_docs_df.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, plus rows with a null id. All columns are preserved."""
    duplicates_df = (
        near_duplicate_classes(docs_df, minhash).where("NOT kept").select("doc_id")
    )
    deduplicated_df = (
        docs_df.where("doc_id IS NOT NULL")
        .join(duplicates_df, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs_df.where("doc_id IS NULL").unionByName(deduplicated_df)


def _link_by_sketch_similarity(sets_df: DataFrame, minhash: MinHash) -> DataFrame:
    band_bytes = 4 * minhash.band_rows
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(minhash.bands)
    ]
    buckets_df = sets_df.select(
        F.explode(F.array(*bucket_keys)).alias("group"),
        "node",
        F.lit(1).alias("weight"),
    )
    sketches_df = sets_df.selectExpr("node", "sketch AS payload")

    def prefilter(nodes_df: DataFrame) -> DataFrame:
        signatures_df = sets_df.join(nodes_df, "node", "left_semi").selectExpr(
            "node", "signature AS payload"
        )
        shared_df = _count_shared(
            signatures_df,
            minhash.minimum_sets,
            nodes_df.distinct().count() * minhash.size,
        )
        return shared_df.where(F.col("shared") >= minhash.least_agreement)

    return link_within_groups(
        buckets_df, sketches_df, minhash.link_by_sketch, prefilter, _TEXTS_PER_BLOCK
    )


def _link_by_exact_jaccard(
    candidates_df: DataFrame, sets_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    roots_df = candidates_df.selectExpr("component AS node", "component").distinct()
    weight = F.greatest(
        "n_shingles", F.lit(_SHINGLES_PER_BLOCK // _TEXTS_PER_BLOCK)
    ).alias("weight")
    members_df = (
        candidates_df.union(roots_df)
        .join(sets_df, "node")
        .select(F.col("component").alias("group"), "node", weight)
    )
    members_df = materialize_and_clean_shuffle(members_df).rows
    payloads_df = texts_df.selectExpr("doc_id AS node", "text AS payload")

    def prefilter(nodes_df: DataFrame) -> DataFrame:
        sizes = sets_df.join(nodes_df, "node", "left_semi").select("node", "n_shingles")
        sizes = materialize_and_clean_shuffle(sizes, total=F.sum("n_shingles"))
        node_texts_df = payloads_df.join(sizes.rows, "node", "left_semi")
        shared_df = _count_shared(
            node_texts_df, minhash.shingle_sets, sizes.metrics["total"]
        ).join(sizes.rows, "node")
        return shared_df.where(
            100 * F.col("shared") >= minhash.percent * F.col("n_shingles")
        )

    return link_within_groups(
        members_df, payloads_df, minhash.link_by_set, prefilter, _SHINGLES_PER_BLOCK
    )


def _count_shared(
    payloads_df: DataFrame,
    to_sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_elements: int,
) -> DataFrame:
    """Count each ``node``'s ``shared`` set elements, an upper bound on its intersection with any other set."""

    def find_occurrences(batch: pa.RecordBatch) -> Occurrences:
        hashes, offsets = to_sets(batch["payload"])
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        return Occurrences(hashes, nodes, np.zeros_like(nodes))

    def count_by_node(shared: Occurrences, _: Occurrences) -> Columns:
        return np.unique(shared.doc_id, return_counts=True)

    counts_df = map_shared_occurrences(
        payloads_df,
        find_occurrences,
        n_elements,
        count_by_node,
        "node long, shared long",
    )
    return counts_df.groupBy("node").agg(F.sum("shared").alias("shared"))


def _intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as an incidence matrix product over shingles in more than one set."""
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    rows = lengths_to_parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = lengths_to_parent_indices(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    bounds = run_offsets(columns // _SHINGLES_PER_PRODUCT)
    for chunk in map(slice, bounds[:-1], bounds[1:]):
        chunk_columns = columns[chunk] % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        intersections += incidence @ incidence.T
    return intersections
