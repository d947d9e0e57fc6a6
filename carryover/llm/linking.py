"""Link similar members within arbitrarily large groups, preserving connectivity without materializing all pairs.

Each task processes cells (sets of rows to compare, with bounded total weight) and returns only a spanning forest
per cell. A small group fits in one cell. A large group is partitioned into blocks, with a few pivot members
replicated to every block, so a large cluster of near-duplicates merges in a single linear-time pass. If a group
still has multiple components, a linear-time prefilter drops members that cannot match any other, such as texts that
only share a frequent passage. Only the candidates outside the group's largest component are then compared with all
other candidates, one block pair at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.arrays import run_start_indices, run_offsets
from carryover.llm.tasks import (
    Columns,
    map_grouped_slices,
    materialize_and_clean_shuffle,
)
from carryover.operators.groups import aggregate_per_key

# Approximate ratio of one block's weight to the total weight of its group's pivots.
_BLOCK_TO_PIVOTS = 16


class UnionFind:
    """Vectorized union-find over the rows of a batch. ``roots`` maps each row to the lowest row in its component."""

    def __init__(self, roots: np.ndarray) -> None:
        self.roots = roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def open_cells(self, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of the cells that still have more than one component."""
        return np.flatnonzero(
            np.maximum.reduceat(self.roots, offsets[:-1]) != offsets[:-1]
        )


# Callback that takes payloads, cell offsets and a union-find, and merges the similar rows within each cell.
Linker = Callable[[pa.Array, np.ndarray, UnionFind], None]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    prefilter: Callable[[DataFrame], DataFrame],
    block_weight: int,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all similar within-group pairs.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and the ``payload`` to compare.
    ``prefilter`` must return every input node that is similar to another input node; false positives are allowed.
    """

    def link(cells: DataFrame) -> DataFrame:
        joined = cells.select(
            "cell", "group", "node", "weight", "blocks", "is_pivot", "root"
        ).join(payloads, "node")
        schema = "group long, node long, weight long, blocks long, root long"
        return map_grouped_slices(
            joined, "cell", lambda batch: _link_cells(batch, linker), schema
        )

    linked = materialize_and_clean_shuffle(
        link(_blocks(members, block_weight)), split=F.count_if(F.col("blocks") > 1)
    )
    forest = linked.rows
    if linked.metrics["split"]:
        multi_block = forest.where("blocks > 1")
        disconnected = aggregate_per_key(
            multi_block, ["group"], F.expr("min(root) < max(root) AS divided")
        ).where("divided")
        unresolved = materialize_and_clean_shuffle(
            multi_block.join(disconnected, "group", "left_semi")
        )
        if unresolved.count:
            candidates = materialize_and_clean_shuffle(
                unresolved.rows.join(
                    prefilter(unresolved.rows.select("node")), "node", "left_semi"
                )
            )
            forest = forest.union(link(_straggler_tiles(candidates.rows, block_weight)))
    return forest.where("node <> root").selectExpr("node", "root AS neighbour")


def _blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Partition each multi-member group into blocks, one cell per block, replicating pivots to every block."""
    group_stats = aggregate_per_key(
        members,
        ["group"],
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.least(F.ceil(F.sum("weight") / block_weight), F.count("*")).alias("blocks"),
    )
    is_pivot_expr = (
        f"node = first OR pmod(xxhash64(node, 1), blocks * {_BLOCK_TO_PIVOTS}) = 0"
    )
    blocks_expr = (
        "if(is_pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    return (
        members.join(group_stats.where("first < last"), "group")
        .withColumn("is_pivot", F.expr(is_pivot_expr))
        .withColumn("block", F.explode(F.expr(blocks_expr)))
        .withColumns({"cell": F.xxhash64("group", "block"), "root": F.col("node")})
    )


def _straggler_tiles(linked: DataFrame, block_weight: int) -> DataFrame:
    """Build one cell per pair of blocks in a group where at least one block is outside the largest component."""
    components = linked.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    group_stats = aggregate_per_key(
        components,
        ["group"],
        F.max_by("root", "weight").alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
        F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
    )
    block_expr = "if(root = main, stray_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), stray_blocks))"
    paired_blocks_expr = (
        "sequence(0, if(root = main, stray_blocks, stray_blocks + main_blocks) - 1)"
    )
    cell_id = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    # Pairs within a block are compared in the cells it shares with other blocks, so it is not paired with itself.
    return (
        linked.join(group_stats.where("stray_blocks > 0"), "group")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner", F.explode(F.expr(f"array_remove({paired_blocks_expr}, block)"))
        )
        .withColumns(
            {"cell": cell_id, "blocks": F.lit(1), "is_pivot": F.expr("root = main")}
        )
    )


def _link_cells(batch: pa.RecordBatch, linker: Linker) -> Columns:
    """Assign each row the root of its component, preferring a pivot as the root.

    Rows whose root is unchanged are dropped unless ``blocks`` is greater than 1.
    """
    batch = batch.sort_by(
        [("cell", "ascending"), ("is_pivot", "descending"), ("root", "ascending")]
    )
    cell_ids = batch["cell"].to_numpy()
    previous_roots = batch["root"].to_numpy()
    union_find = UnionFind(run_start_indices(cell_ids, previous_roots))
    linker(batch["payload"], run_offsets(cell_ids), union_find)
    roots = previous_roots[union_find.roots]
    keep_mask = (roots != previous_roots) | (batch["blocks"].to_numpy() > 1)
    return (
        *batch.select(["group", "node", "weight", "blocks"]).filter(keep_mask).columns,
        roots[keep_mask],
    )
