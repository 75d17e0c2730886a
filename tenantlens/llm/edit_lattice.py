"""Shortest paths through an edit lattice, using bidirectional Dijkstra search.

A lattice is a sequence of layers, each with the same `NUM_STATES` states. An edge either stays in
its layer or advances to the next. Cycles must have positive cost, and a node's outgoing edges must
have distinct labels, so that a label sequence identifies a unique path.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

NUM_STATES = 4


class Edge(NamedTuple):
    """An edge from state `source` to state `target`, which is in the next layer if `advances`."""

    label: str | int
    source: int
    target: int
    cost: int
    advances: bool = True


class Layer:
    """The edges that start at one lattice position, indexed by source and by target state."""

    def __init__(self, edges: Iterable[Edge]):
        self.leaving = [[] for _ in range(NUM_STATES)]
        self.entering = [[[] for _ in range(NUM_STATES)] for _advances in (False, True)]
        for edge in sorted(edges):
            self.leaving[edge.source].append(edge)
            self.entering[edge.advances][edge.target].append(edge)


def find_shortest_path(
    layers: Sequence[Layer], start: int, end: int
) -> list[Edge] | None:
    """Return the shortest path from state `start` in the first layer to `end` after the last.

    Cost ties are broken by lexicographic label order. Return None if no path exists.
    """

    def get_successors(node: int) -> Iterator[tuple[Edge, int]]:
        layer_index, state = divmod(node, NUM_STATES)
        if layer_index < len(layers):
            for edge in layers[layer_index].leaving[state]:
                yield edge, (layer_index + edge.advances) * NUM_STATES + edge.target

    def get_predecessors(node: int) -> Iterator[tuple[Edge, int]]:
        layer_index, state = divmod(node, NUM_STATES)
        for source_index in range(
            max(layer_index - 1, 0), min(layer_index + 1, len(layers))
        ):
            for edge in layers[source_index].entering[layer_index - source_index][
                state
            ]:
                yield edge, source_index * NUM_STATES + edge.source

    goal = len(layers) * NUM_STATES + end
    forward = _SearchFrontier(start, get_successors)
    reverse = _SearchFrontier(goal, get_predecessors)
    best_cost = _bidirectional_search(forward, reverse)
    if best_cost == math.inf:
        return None

    # Every shortest path is a forward half and a reverse half joined at a meeting node. Backtrack
    # through all forward halves to get the cost to the goal for every node on these paths.
    cost_from_start = forward.costs
    cost_to_goal = dict(reverse.costs)
    pending = [
        node
        for node in cost_from_start.keys() & cost_to_goal.keys()
        if cost_from_start[node] + cost_to_goal[node] == best_cost
    ]
    while pending:
        node = pending.pop()
        for edge, predecessor in get_predecessors(node):
            remaining_cost = cost_to_goal[node] + edge.cost
            if (
                cost_from_start.get(predecessor) == best_cost - remaining_cost
                and cost_to_goal.get(predecessor) != remaining_cost
            ):
                cost_to_goal[predecessor] = remaining_cost
                pending.append(predecessor)

    # Greedily take the smallest label to get the lexicographically first shortest path in linear time.
    path, node = [], start
    while node != goal:
        edge, node = next(
            (edge, successor)
            for edge, successor in get_successors(node)
            if cost_to_goal.get(successor) == cost_to_goal[node] - edge.cost
        )
        path.append(edge)
    return path


def passages(layers: Sequence[Layer]) -> list[list[int]]:
    """Return [start, end, cost] for the shortest path between each state pair, sorted by labels.

    This summary is sufficient to replace `layers` when searching a longer lattice.
    """
    paths = [
        find_shortest_path(layers, start, end)
        for start in range(NUM_STATES)
        for end in range(NUM_STATES)
    ]
    sorted_paths = sorted(
        filter(None, paths), key=lambda path: [edge.label for edge in path]
    )
    return [
        [path[0].source, path[-1].target, sum(edge.cost for edge in path)]
        for path in sorted_paths
    ]


def collapse_layers(summary: Iterable[Sequence[int]]) -> Layer:
    """Build a single layer equivalent to a sequence of layers from their `passages` summary."""
    return Layer(Edge(rank, *transition) for rank, transition in enumerate(summary))


class _SearchFrontier:
    """State for one search direction: a min-heap and the lowest known cost of each node."""

    def __init__(
        self, origin: int, neighbours: Callable[[int], Iterable[tuple[Edge, int]]]
    ):
        self.costs = {origin: 0}
        self._heap = [(0, origin)]
        self._neighbours = neighbours

    def radius(self) -> float:
        return self._heap[0][0] if self._heap else math.inf

    def settle_nearest(self) -> Iterator[int]:
        """Pop the lowest-cost node, relax its edges, and yield the neighbours that improved."""
        cost, node = heapq.heappop(self._heap)
        if cost == self.costs[node]:
            for edge, neighbour in self._neighbours(node):
                if cost + edge.cost < self.costs.get(neighbour, math.inf):
                    self.costs[neighbour] = cost + edge.cost
                    heapq.heappush(self._heap, (cost + edge.cost, neighbour))
                    yield neighbour


def _bidirectional_search(active: _SearchFrontier, opposite: _SearchFrontier) -> float:
    """Alternate the searches until no remaining path can tie the best one, and return its cost."""
    best_cost = 0 if active.costs == opposite.costs else math.inf
    while (
        lower_bound := active.radius() + opposite.radius()
    ) <= best_cost and lower_bound < math.inf:
        for node in active.settle_nearest():
            best_cost = min(
                best_cost, active.costs[node] + opposite.costs.get(node, math.inf)
            )
        active, opposite = opposite, active
    return best_cost
