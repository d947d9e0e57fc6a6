"""Brute-force reference implementations used to verify the optimized algorithms."""

from collections import Counter, defaultdict


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target, 1):
            curr_row.append(
                min(
                    prev_row[j] + 1,
                    curr_row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def shortest_path_lengths(start, adjacency):
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_adjacency(edges):
    """Given (node, key) edges, map each node to all nodes that share a key with it, including itself."""
    nodes_by_key = defaultdict(set)
    adjacency = defaultdict(set)
    for node, key in edges:
        nodes_by_key[key].add(node)
    for node, key in edges:
        adjacency[node] |= nodes_by_key[key]
    return adjacency


def resolve_root(node, parents):
    """Follow a node's parent pointers and return (status, root, depth)."""
    for depth in range(len(parents) + 1):
        if node not in parents:
            return "broken", None, None
        if parents[node] is None:
            return "rooted", node, depth
        node = parents[node]
    return "cycle", None, None


def greedy_fixes(shipment_gaps, max_steps):
    """Return a greedy fix plan with the step number, gap, and newly unblocked and still blocked shipment counts."""
    gap_counts = Counter(gap for gaps in shipment_gaps for gap in gaps)
    blocked, plan = list(shipment_gaps), []
    while gap_counts and len(plan) < max_steps:
        best_gap = min(
            gap_counts, key=lambda gap: (-blocked.count({gap}), -gap_counts[gap], gap)
        )
        num_unblocked = blocked.count({best_gap})
        blocked = [gaps - {best_gap} for gaps in blocked if gaps != {best_gap}]
        plan.append((len(plan) + 1, *best_gap, num_unblocked, len(blocked)))
        del gap_counts[best_gap]
    return plan
