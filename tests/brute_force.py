"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections.abc import Callable, Hashable, Iterable


def distance_km(point_a: tuple, point_b: tuple) -> float:
    """Compute great-circle distance from unit vectors, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        phi, lam = math.radians(lat), math.radians(lon)
        return (
            math.cos(phi) * math.cos(lam),
            math.cos(phi) * math.sin(lam),
            math.sin(phi),
        )

    u = to_unit_vector(*point_a)
    v = to_unit_vector(*point_b)
    return 6371 * 2 * math.atan2(math.dist(u, v), math.dist(u, [-x for x in v]))


def groups(nodes: Iterable[Hashable], get_neighbours: Callable) -> list[set]:
    """Find the connected components of ``nodes`` using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in get_neighbours(node)
            } & unvisited
            unvisited -= frontier
            component = component | frontier
        components.append(component)
    return components


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]
