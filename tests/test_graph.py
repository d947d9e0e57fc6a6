import random
from collections import defaultdict

import pytest

from carryover.operators.graph import (
    find_bridging_links,
    resolve_parent_chains,
    connected_components,
    find_nearest_origins,
)
from tests.brute_force import resolve_root, shortest_path_lengths, build_adjacency
from tests.support import to_multiset

ID_ABOVE_DOUBLE_PRECISION = 2**60 + 1


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(450)
    ]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        spark.createDataFrame(edges + [(5, 5)], "node long, neighbour long")
    )
    for node, component in to_multiset(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    adjacency = build_adjacency([(node, edge) for edge in edges for node in edge])
    assert set(map(frozenset, nodes_by_component.values())) == {
        frozenset(shortest_path_lengths(node, adjacency)) for node in adjacency
    }


def test_graph_with_only_self_loops_returns_no_components(spark):
    assert (
        connected_components(
            spark.range(3).selectExpr("id AS node", "id AS neighbour")
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "links_per_task", [10_000, 25], ids=["a block per core", "many small blocks"]
)
def test_nearest_origin_minimizes_hops_then_origin_id(spark, links_per_task):
    rng = random.Random(5)
    links = {(rng.randrange(60), rng.randrange(45)) for _ in range(130)}
    links |= {(node + step, node) for node in range(100, 110) for step in (0, 1)} | {
        (200, 200),
        (201, 200),
    }
    links |= {(node + step, node) for node in range(1000, 1150) for step in (0, 1)}
    seeds = {
        1000: 1,
        1: 9,
        2: 8,
        100: ID_ABOVE_DOUBLE_PRECISION + 2,
        108: ID_ABOVE_DOUBLE_PRECISION,
        999: 4,
    }
    result_df = find_nearest_origins(
        find_bridging_links(
            spark.createDataFrame(sorted(links), "node long, via long")
        ),
        spark.createDataFrame(list(seeds.items()), "node long, origin long"),
        links_per_task,
    )
    candidates_by_node = defaultdict(list)
    adjacency = build_adjacency(links)
    for seed, origin in seeds.items():
        for node, hops in shortest_path_lengths(seed, adjacency).items():
            candidates_by_node[node].append((hops, origin))
    assert to_multiset(result_df, "node", "hops", "origin") == {
        (node, *min(candidates)): 1 for node, candidates in candidates_by_node.items()
    }


def test_parent_chains_resolve_to_root_missing_parent_or_cycle(spark):
    parents = {0: None, 100: 999, 200: 200, 300: 307, 400: None}
    for start, length in {0: 70, 100: 17, 200: 5, 300: 20}.items():
        parents |= {node: node - 1 for node in range(start + 1, start + length)}
    nodes_df = spark.createDataFrame(
        [(node, parent, f"n{node}") for node, parent in parents.items()],
        "node long, parent long, label string",
    )
    resolutions = {node: resolve_root(node, parents) for node in parents}
    expected = {
        (node, *resolution, None if resolution[1] is None else f"n{resolution[1]}"): 1
        for node, resolution in resolutions.items()
    }
    assert (
        to_multiset(
            resolve_parent_chains(nodes_df),
            "node",
            "outcome",
            "root",
            "depth",
            "root_label",
        )
        == expected
    )
