"""Shortest paths through a small layered lattice using the auction algorithm (Bertsekas, 1991).

Each node has a price that never exceeds an outgoing arc's cost plus the price at the arc's head. A single path is
extended from the origin along *tight* arcs, where the two are equal. If the terminal node has no tight arc, its price
is raised until it does and the path contracts. Once the destination is reached, all shortest paths use only tight arcs.
"""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    cost: int
    head: int
    label: str = ""


# Each state's outgoing arcs into the next layer. Ties between equal-cost paths go to the earlier arc.
Layer = Sequence[Sequence[Arc]]


class AuctionSolver:
    """Shortest-path solver for one destination state after the last layer. Prices are reused across origins."""

    def __init__(self, layers: Sequence[Layer], destination: int):
        self._layers = layers
        states = range(len(layers[0]))
        # Initialize prices to a lower bound on path cost: the sum of each remaining layer's cheapest arc.
        self._prices = [[0 if state == destination else inf for state in states]]
        lower_bound = 0
        for layer in reversed(layers):
            lower_bound += min(arc.cost for arcs in layer for arc in arcs)
            self._prices.append([lower_bound] * len(states))
        self._prices.reverse()

    def shortest_path(self, origin: int) -> list[Arc] | None:
        """Return the shortest path as one arc per layer, breaking ties by arc order, or None if there is no path."""
        self._converge(origin)
        if self._prices[0][origin] == inf:
            return None
        path, state = [], origin
        for layer, prices, next_prices in zip(
            self._layers, self._prices, self._prices[1:]
        ):
            path.append(
                next(
                    arc
                    for arc in layer[state]
                    if arc.cost + next_prices[arc.head] == prices[state]
                )
            )
            state = path[-1].head
        return path

    def _converge(self, origin: int) -> None:
        """Run the auction, extending along the first tight arc. Later prices only rise, so earlier arcs stay slack."""
        prices, path = self._prices, [origin]
        while len(path) <= len(self._layers) and prices[0][origin] < inf:
            depth, state = len(path) - 1, path[-1]
            best_price, successor = inf, None
            for cost, head, _ in self._layers[depth][state]:
                if (candidate_price := cost + prices[depth + 1][head]) < best_price:
                    best_price, successor = candidate_price, head
            if prices[depth][state] == best_price:
                path.append(successor)
            else:
                prices[depth][state] = best_price
                if depth:
                    path.pop()


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse the layers into one whose arcs are the shortest paths through them, in tie-breaking order."""
    states = range(len(layers[0]))
    solvers = [AuctionSolver(layers, destination) for destination in states]

    def build_outgoing_arcs(origin: int) -> list[Arc]:
        def get_arc_indices(path: list[Arc]) -> list[int]:
            tails = [origin, *(arc.head for arc in path)]
            return [
                layer[tail].index(arc) for layer, tail, arc in zip(layers, tails, path)
            ]

        paths = filter(None, (solver.shortest_path(origin) for solver in solvers))
        return [
            Arc(sum(arc.cost for arc in path), path[-1].head)
            for path in sorted(paths, key=get_arc_indices)
        ]

    return [build_outgoing_arcs(origin) for origin in states]
