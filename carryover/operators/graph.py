"""Join-based graph algorithms. Iterations are materialized, so plans stay small and executor loss reruns one task."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.operators.frames import union_all
from carryover.operators.groups import aggregate_per_key
from carryover.operators.lineage import materialize, store

LINKS_PER_TASK = 250_000


def find_bridging_links(links: DataFrame) -> DataFrame:
    """Given distinct links (``node``, ``via``), return those whose ``via`` is shared by multiple nodes.

    Adds ``hub``, the smallest node for that ``via``. Connecting each node to its hub gives the same connectivity
    as connecting all pairs, with only one edge per link.
    """
    hubs = aggregate_per_key(
        links, ["via"], F.min("node").alias("hub"), F.count("*").alias("nodes")
    ).where("nodes > 1")
    return links.join(hubs.drop("nodes"), "via")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``node``, ``neighbour``) with its ``component``, a representative node id.

    Each iteration relabels every node with the lowest-hashing id among itself and its neighbours, then contracts
    nodes with the same label. The graph shrinks by a constant factor per iteration regardless of shape, so long
    chains need only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). ``lineage`` lists a node's labels, latest first; sorting by it co-locates nearby nodes.
    """
    symmetric_edges = edges.where("node <> neighbour").selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
    graph, label_history = store(symmetric_edges), []
    while graph.count:
        seed = len(label_history)
        candidate = f"min_by(neighbour, xxhash64({seed}, neighbour))"
        label = F.expr(
            f"if(xxhash64({seed}, {candidate}) < xxhash64({seed}, node), {candidate}, node) AS component"
        )
        labels = aggregate_per_key(graph.rows, ["node"], label)
        label_history.append(labels)
        contracted_edges = (
            graph.rows.join(labels, "node")
            .join(
                labels.selectExpr("node AS neighbour", "component AS other"),
                "neighbour",
            )
            .where("component <> other")
        )
        graph = store(
            contracted_edges.selectExpr(
                "component AS node", "other AS neighbour"
            ).distinct()
        )
    components = graph.rows.selectExpr(
        "node", "node AS component", "array(node) AS lineage"
    ).limit(0)
    for labels in reversed(label_history):
        final_labels = components.selectExpr(
            "node AS component", "component AS final", "lineage"
        )
        components = labels.join(final_labels, "component", "left").selectExpr(
            "node",
            "coalesce(final, component) AS component",
            "array_append(coalesce(lineage, array()), component) AS lineage",
        )
    return components


def find_nearest_origins(
    bridges: DataFrame, seeds: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each reachable ``node``, the ``hops`` to its nearest seed, and the smallest ``origin`` at that distance.

    ``bridges`` comes from ``find_bridging_links``; ``seeds`` has one ``origin`` per ``node``. Links are
    range-partitioned into equal-sized blocks that co-locate nearby nodes, regardless of component or hub size. In
    each iteration, a block extends new paths as far as its local links allow, covering many hops, and blocks with
    no updates are skipped (Tian et al., "From 'think like a vertex' to 'think like a graph'", VLDB 2013).
    """
    num_blocks = max(
        bridges.sparkSession.sparkContext.defaultParallelism,
        bridges.count() // links_per_task,
    )
    labelled = materialize(
        bridges.join(
            connected_components(bridges.selectExpr("node", "hub AS neighbour")), "node"
        )
    )
    partitioned = labelled.repartitionByRange(num_blocks, "lineage", "node", "via")
    links = materialize(
        partitioned.select(F.spark_partition_id().alias("block"), "node", "via")
    )
    # Nodes and vias form a bipartite graph, so each link is one step, or half a hop.
    endpoints = "inline(array(struct(false AS is_via, node AS id), struct(true AS is_via, via AS id)))"
    vertex_blocks = materialize(links.selectExpr("block", endpoints).distinct())
    vertex_key = ["is_via", "id"]
    paths = seeds.selectExpr(
        "false AS is_via",
        "node AS id",
        "0 AS steps",
        "origin",
        "true AS is_new",
        "-1 AS found_in",
    )
    while (
        frontier := store(
            paths.where("is_new")
            .join(vertex_blocks, vertex_key)
            .where("block <> found_in")
        )
    ).count:
        active_links = links.join(
            frontier.rows.select("block").distinct(), "block", "left_semi"
        )
        new_paths = (
            active_links.groupBy("block")
            .cogroup(frontier.rows.groupBy("block"))
            .applyInArrow(*_build_block_dijkstra())
        )
        candidates = paths.withColumn("is_new", F.lit(False)).unionByName(
            new_paths.withColumn("is_new", F.lit(True))
        )
        shortest = candidates.groupBy(*vertex_key).agg(
            F.min(F.struct("steps", "origin", "is_new", "found_in")).alias("best")
        )
        paths = materialize(shortest.select(*vertex_key, "best.*"))
    return paths.where("NOT is_via").selectExpr(
        "id AS node", "origin", "CAST(steps div 2 AS INT) AS hops"
    )


def _build_block_dijkstra() -> (
    tuple[Callable[[pa.Table, pa.Table], pa.Table], StructType]
):
    """Return a per-block Dijkstra search and its schema. It is a closure so executors do not need this library."""
    schema = StructType.fromDDL(
        "is_via boolean, id bigint, steps int, origin bigint, found_in int"
    )
    arrow_schema = to_arrow_schema(schema)

    def search(links, frontier):
        neighbours, visited = defaultdict(list), {}
        for node, via in zip(links["node"].to_pylist(), links["via"].to_pylist()):
            neighbours[False, node].append(via)
            neighbours[True, via].append(node)
        block = frontier["block"][0].as_py()
        heap = sorted(
            zip(
                *(
                    frontier[name].to_pylist()
                    for name in ("steps", "origin", "is_via", "id")
                )
            )
        )
        while heap:
            steps, origin, is_via, vertex = heapq.heappop(heap)
            if (is_via, vertex) not in visited:
                visited[is_via, vertex] = is_via, vertex, steps, origin, block
                for neighbour in neighbours[is_via, vertex]:
                    heapq.heappush(heap, (steps + 1, origin, not is_via, neighbour))
        return pa.table(list(map(list, zip(*visited.values()))), schema=arrow_schema)

    return search, schema


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` to the end of its chain.

    ``outcome`` is 'rooted' if the chain ends at a node with no parent, which determines ``root``, ``root_label``
    (its ``label``) and ``depth``. It is 'broken' if a parent does not exist, and 'cycle' if the chain never ends.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. The unresolved node
    nearest the end of a chain always reaches it, so once an iteration resolves nothing, only cycles remain.
    """
    nodes = materialize(nodes)
    roots = nodes.where("parent IS NULL").selectExpr(
        "node",
        "'rooted' AS outcome",
        "node AS ancestor",
        "label AS root_label",
        "0L AS depth",
    )
    unresolved = nodes.where("parent IS NOT NULL").selectExpr(
        "node", "parent AS ancestor", "1L AS depth"
    )
    missing_parents = materialize(
        unresolved.selectExpr("ancestor AS node")
        .distinct()
        .join(nodes, "node", "left_anti")
    )
    resolved = [roots]
    while True:
        ancestors = union_all(
            [
                *resolved,
                missing_parents.withColumn("outcome", F.lit("broken")),
                unresolved,
            ]
        )
        pointers = unresolved.selectExpr(
            "node AS start", "ancestor AS node", "depth AS steps"
        )
        next_pointers = pointers.join(ancestors, "node").selectExpr(
            "start AS node",
            "outcome",
            "ancestor",
            "root_label",
            "steps + depth AS depth",
        )
        stored = store(next_pointers, settled=F.count("outcome"))
        resolved.append(stored.rows.where("outcome IS NOT NULL"))
        unresolved = stored.rows.where("outcome IS NULL")
        if stored.metrics["settled"] in (0, stored.count):
            break
    outcomes = union_all(
        [*resolved, unresolved.selectExpr("node", "'cycle' AS outcome")]
    )
    return outcomes.selectExpr(
        "node",
        "outcome",
        "ancestor AS root",
        "root_label",
        "CAST(depth AS INT) AS depth",
    )
