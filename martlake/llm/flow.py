"""Min-cost flow on small graphs with whole-number capacities."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Hashable


class FlowGraph:
    """Arcs with capacity and cost per unit; sends as much as fits, at the least total cost."""

    def __init__(self) -> None:
        self.out: dict[Hashable, list[int]] = {}
        self.to: list[Hashable] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def arc(self, start: Hashable, end: Hashable, capacity: int, cost: int = 0) -> int:
        """Add an arc and return its number; the next number is the way back."""
        for a, b, room, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.out.setdefault(a, []).append(len(self.to))
            self.to.append(b)
            self.room.append(room)
            self.cost.append(price)
        return len(self.to) - 2

    def flow(self, arc: int) -> int:
        return self.room[arc + 1]

    def cheapest_path(self, source: Hashable, sink: Hashable) -> list[int]:
        price, via, waiting = {source: 0}, {}, deque([source])
        while waiting:
            node = waiting.popleft()
            for arc in self.out.get(node, ()):
                total = price[node] + self.cost[arc]
                if self.room[arc] and total < price.get(self.to[arc], math.inf):
                    price[self.to[arc]], via[self.to[arc]] = total, arc
                    waiting.append(self.to[arc])
        path = []
        while sink in via:
            path.append(via[sink])
            sink = self.to[via[sink] ^ 1]
        return path

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Fill the cheapest path with room left until there is none."""
        while path := self.cheapest_path(source, sink):
            amount = min(self.room[arc] for arc in path)
            for arc in path:
                self.room[arc] -= amount
                self.room[arc ^ 1] += amount
