"""Binary labelling of a graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by fewest true labels.

    A positive terminal capacity is a node's capacity from the source: the cost of labelling it false. A negative one
    gives its capacity to the sink: the cost of labelling it true. An edge ``(a, b, cost)`` adds its cost if the two
    labels differ.

    Flow is pushed from each node in turn along shortest augmenting paths. A node that still has excess when no path
    remains is on the source side, along with every node reachable from it, so later searches can skip those nodes.
    """
    excess = list(terminal_capacities)
    residual: list[Counter[int]] = [Counter() for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] += capacity
        residual[b][a] += capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _search(start, residual, excess, on_source_side)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _search(
    start: int,
    residual: list[Counter[int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS on the residual graph, returning the predecessors and the first node with sink capacity left, if any."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
