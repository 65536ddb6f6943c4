"""Brute-force reference implementations of the library's join-based algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between a and b, measured in code points."""
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


def within_one_edit(a: str, b: str) -> bool:
    """Return whether a and b differ by at most one edit or one adjacent transposition."""
    transpositions = (a[:n] + a[n + 1] + a[n] + a[n + 2 :] for n in range(len(a) - 1))
    return edit_distance(a, b) <= 1 or b in transpositions


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
            component = component | frontier
        unvisited -= component
        result.add(frozenset(component))
    return result


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    by_label = defaultdict(set)
    for member, label in pairs:
        by_label[label].add(member)
    return set(map(frozenset, by_label.values()))
