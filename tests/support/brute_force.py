"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, roots = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(adjacency):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                neighbour
                for node in frontier
                for neighbour in adjacency[node]
                if neighbour not in roots
            }
    return roots
