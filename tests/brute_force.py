"""Brute-force reference implementations of the graph algorithms, for small inputs."""

from collections import defaultdict


def find_reachable_nodes(start, adjacency):
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {target for node in frontier for target in adjacency[node]} - visited
        visited |= frontier
    return visited


def find_strongly_connected_components(edges) -> set[frozenset]:
    """Return the strongly connected components with at least two nodes."""
    forward = defaultdict(set)
    backward = defaultdict(set)
    for source, target in edges:
        forward[source].add(target)
        backward[target].add(source)
    components, unassigned = set(), set(forward)
    while unassigned:
        node = unassigned.pop()
        component = frozenset(
            find_reachable_nodes(node, forward) & find_reachable_nodes(node, backward)
        )
        components.add(component)
        unassigned -= component
    return {component for component in components if len(component) > 1}


def select_greedily(candidates):
    used_members, selected = set(), []
    for members in sorted(candidates):
        if used_members.isdisjoint(members):
            used_members.update(members)
            selected.append(members)
    return selected


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
