"""Load ordering for dependency graphs small enough to process in a single task."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import TypeVar

Table = TypeVar("Table", str, int)
Graph = Mapping[Table, Collection[Table]]


def build_parent_graph(edges: Iterable[tuple[Table, Table]]) -> Graph:
    """Build an adjacency list mapping each table to its parents from (table, parent) edges."""
    parents: dict[Table, list[Table]] = {}
    for table, parent in edges:
        parents.setdefault(table, []).append(parent)
        parents.setdefault(parent, [])
    return parents


def compute_load_groups(parents: Graph) -> dict[Table, tuple[Table, int]]:
    """Map each table to its component ID and 1-based load wave.

    Uses Kosaraju's algorithm to find strongly connected components in topological order, parents
    first. The component ID is the member that sorts first, or the table itself if it is not in a
    cycle. Every parent must be a key of `parents`.
    """
    children: dict[Table, list[Table]] = {table: [] for table in parents}
    for table, table_parents in parents.items():
        for parent in table_parents:
            children[parent].append(table)
    visited: set[Table] = set()
    postorder = [
        table for start in parents for table in _dfs_postorder(start, children, visited)
    ]

    load_groups: dict[Table, tuple[Table, int]] = {}
    assigned: set[Table] = set()
    for start in reversed(postorder):
        if component := list(_dfs_postorder(start, parents, assigned)):
            upstream = {parent for table in component for parent in parents[table]}
            parent_waves = (
                load_groups[parent][1] for parent in upstream if parent in load_groups
            )
            load_groups |= dict.fromkeys(
                component, (min(component), max(parent_waves, default=0) + 1)
            )
    return load_groups


def _dfs_postorder(start: Table, graph: Graph, visited: set[Table]) -> Iterator[Table]:
    """Yield unvisited tables reachable from `start` in DFS postorder, adding them to `visited`."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(graph[start]))]
    while stack:
        table, neighbors = stack[-1]
        next_table = next(
            (neighbor for neighbor in neighbors if neighbor not in visited), None
        )
        if next_table is None:
            stack.pop()
            yield table
        else:
            visited.add(next_table)
            stack.append((next_table, iter(graph[next_table])))
